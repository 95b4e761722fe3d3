"""Bulk checks for table constraints. They report the violating rows instead of failing the load."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, NumericType

from ledgerwind.functions.columns import all_present
from ledgerwind.operators.joins import lookup_with_default, semi_join, anti_join


class Rule(NamedTuple):
    """A row-level constraint. It is violated only when ``broken`` is true, so a null result passes."""

    name: str
    column: str
    broken: Column


def check_not_null(column: str, name: str = "not_null") -> Rule:
    """Require the column to be non-null."""
    return Rule(name, column, col(column).isNull())


def check_predicate(column: str, condition: Column, name: str = "check") -> Rule:
    """Require ``condition`` to be true or null, like a SQL CHECK constraint."""
    return Rule(name, column, ~condition)


def check_length(column: str, max_length: int, name: str = "bounds") -> Rule:
    """Require the string to be at most ``max_length`` code points long."""
    return Rule(name, column, length(column) > max_length)


def check_type_bounds(
    column: str, data_type: NumericType, name: str = "bounds"
) -> Rule:
    """Require the value to fit ``data_type``. NaN and infinity are out of range for integer and decimal types."""
    value = col(column)
    may_overflow = value.isNotNull()
    if isinstance(data_type, DecimalType):
        # Decimal casts are slow, so only try them on values near or beyond the limit.
        may_overflow = (
            F.abs(value) >= 10.0 ** (data_type.precision - data_type.scale) / 2
        )
    return Rule(name, column, may_overflow & value.try_cast(data_type).isNull())


def check_parent_found(column: str, match_flag: str, name: str = "foreign_key") -> Rule:
    """Require a non-null foreign key to have a parent, using the ``match_flag`` column from ``joins.flag_matches``."""
    return Rule(name, column, col(column).isNotNull() & ~col(match_flag))


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that a row violates, or null if the row is valid."""
    return coalesce(*[when(rule.broken, rule.name) for rule in rules])


def find_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per violated rule, with ``column_name`` and ``rule`` columns added."""
    violations = [
        when(
            rule.broken,
            struct(lit(rule.column).alias("column_name"), lit(rule.name).alias("rule")),
        )
        for rule in rules
    ]
    invalid_df = rows.filter(first_violated_rule(rules).isNotNull())
    return invalid_df.select("*", inline(array(*violations))).filter(
        col("rule").isNotNull()
    )


def find_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    nulls_distinct: bool = True,
    **aggregations: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count`` and any extra ``aggregations``.

    Null keys are distinct in a relational table, but equal in a document store's index (``nulls_distinct=False``).
    """
    if nulls_distinct:
        rows = rows.filter(all_present(*keys))
    counts_df = rows.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return counts_df.filter(col("row_count") > 1)


def check_unique(
    rows: DataFrame, keys: Sequence[str], nulls_distinct: bool = True
) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    return semi_join(
        rows,
        find_duplicate_keys(rows, keys, nulls_distinct),
        keys,
        nulls_match=not nulls_distinct,
    )


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return orphaned child rows, whose foreign key columns are all non-null but match no parent."""
    return anti_join(child_df.filter(all_present(*keys)), parent_df, keys)


def check_delete_restrict(
    parent_df: DataFrame, child_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each parent's ``children`` count and a ``blocked`` flag, true if ON DELETE RESTRICT prevents its deletion."""
    counts_df = child_df.groupBy(*keys).agg(count("*").alias("children"))
    joined_df = lookup_with_default(parent_df, counts_df, keys, {"children": 0})
    return joined_df.withColumn("blocked", col("children") > 0)
