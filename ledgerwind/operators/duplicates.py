"""Primary key enforcement that flags a batch's duplicate rows instead of dropping them."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    when,
)

from ledgerwind.operators.cleaning import build_cast_expressions
from ledgerwind.operators.joins import lookup_join, salt_hot_keys
from ledgerwind.workspace import stored

# Number of rows a task can sort without spilling.
ROWS_PER_TASK = 1_000_000


def mark_duplicates(
    rows: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    size: int,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Set ``rule`` to ``duplicate`` where it is null, except on the first such row of each key not in ``target``.

    Rows are ordered by the target's non-key columns, cast to the target types, with nulls last. The input is evaluated
    and shuffled once, and the result is materialized. ``size`` (the approximate row count across both inputs) and
    ``hot_keys`` (from ``joins.find_hot_keys``) only affect partitioning.
    """
    if hot_keys is None:
        return stored(_mark_duplicates_in_groups(rows, target, keys, size))
    marked_df = stored(
        _mark_duplicates_in_groups(
            salt_hot_keys(rows, keys, hot_keys), target, keys, size, within=["_salt"]
        )
    )
    # Each salt bucket of a hot key leaves at most one candidate. Deduplicate these against each other and the target.
    is_candidate = col("_parts").isNotNull() & col("rule").isNull()
    candidates_df = marked_df.filter(is_candidate)
    cast_exprs = build_cast_expressions(rows, target.schema)
    typed_hot_keys_df = broadcast(
        hot_keys.select(*[cast_exprs[key].alias(key) for key in keys])
    )
    resolved_df = stored(
        _mark_duplicates_in_groups(
            candidates_df,
            lookup_join(target, typed_hot_keys_df, keys, "left_semi", nulls_match=True),
            keys,
        )
    )
    return (
        marked_df.filter(~is_candidate).unionByName(resolved_df).select(*rows.columns)
    )


def _mark_duplicates_in_groups(
    rows: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    size: int = 0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Mark duplicates per group. Each target key is unioned in as a row that sorts first, in bucket 0 if salted."""
    cast_exprs = build_cast_expressions(rows, target.schema)
    # Avoid shuffling a second copy of key columns that already have the target type.
    same_type_keys = {
        key for key in keys if rows.schema[key].dataType == target.schema[key].dataType
    }
    key_aliases = {
        key: key if key in same_type_keys else f"_typed_{key}" for key in keys
    }
    incoming_df = rows.withColumns(
        {name: cast_exprs[key] for key, name in key_aliases.items()}
    )
    target_keys_df = target.select(
        *[col(key).alias(name) for key, name in key_aliases.items()],
        *[lit(0).alias(name) for name in within],
        lit(True).alias("_stored"),
    )
    combined_df = incoming_df.unionByName(target_keys_df, allowMissingColumns=True)
    partition_columns = [*key_aliases.values(), *within]
    num_partitions = math.ceil(size / ROWS_PER_TASK)
    if num_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        combined_df = combined_df.repartition(num_partitions, *partition_columns)
    tiebreakers = [
        value.asc_nulls_last() for name, value in cast_exprs.items() if name not in keys
    ]
    window = Window.partitionBy(*partition_columns).orderBy(
        asc_nulls_last("_stored"), asc_nulls_first("rule"), *tiebreakers
    )
    rule = coalesce("rule", when(row_number().over(window) > 1, "duplicate"))
    return (
        combined_df.withColumn("rule", rule)
        .filter(col("_stored").isNull())
        .select(*rows.columns)
    )
