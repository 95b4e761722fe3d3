"""Load customers, products, orders and order lines, enforcing the schema's constraints."""

import functools
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import IntegerType

from ledgerwind.functions.dates import timestamp_ntz_literal
from ledgerwind.functions.numbers import line_amount, round_to_decimal
from ledgerwind.operators.changes import apply_defaults
from ledgerwind.operators.cleaning import conform_types
from ledgerwind.operators.constraints import (
    Rule,
    check_length,
    check_not_null,
    check_parent_found,
    check_predicate,
    check_type_bounds,
    first_violated_rule,
)
from ledgerwind.operators.joins import MAX_BROADCAST_ROWS, find_hot_keys, flag_matches
from ledgerwind.plans.orders.schema import (
    NAME_LENGTH,
    PRICE_TYPE,
    TABLES,
    TOTAL_TYPE,
    read_source,
)
from ledgerwind.sources.tables import AppendTable, write_table
from ledgerwind.workspace import run_concurrently, materialize, stored

AMOUNT_COLUMNS = {"orders": "total_amount", "order_lines": "line_total"}


def load_order_schema(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Load the source tables from the ``tables`` directory into a new order schema at ``target``."""
    return load_tables(
        target, **{table: read_source(spark, tables, table) for table in TABLES}
    )


def load_tables(
    target: str,
    *,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
) -> DataFrame:
    """Validate and write the four typed tables, parent tables first, and return :func:`load_summary`.

    Rows that violate a constraint are written as is to ``refused/<table>``, with the first violation in ``rule``.
    Rejections cascade to child rows. Customers, products and orders must each have unique IDs.
    """
    spark = orders.sparkSession
    customers, products = run_concurrently(
        spark,
        functools.partial(
            _validate_and_write, target, "customers", customers, name_rules()
        ),
        functools.partial(
            _validate_and_write, target, "products", products, product_rules()
        ),
    )
    orders = _validate_and_write(
        target, "orders", flag_parents(orders, customer=customers), order_rules()
    )
    lines = with_line_total(flag_parents(order_lines, order=orders, product=products))
    _validate_and_write(target, "order_lines", lines, line_rules())
    return load_summary(spark, target)


def load_summary(spark: SparkSession, target: str) -> DataFrame:
    """Return row counts and amounts per table and outcome (``loaded`` or the violated rule) from a load's output."""
    outcome_dfs = []
    for table, schema in TABLES.items():
        amount = col(AMOUNT_COLUMNS[table]) if table in AMOUNT_COLUMNS else lit(None)
        loaded = spark.read.schema(schema).parquet(f"{target}/{table}")
        rejected = spark.read.schema("rule string").parquet(f"{target}/refused/{table}")
        outcome_dfs.append(
            loaded.select(lit(table), lit("loaded"), amount.cast(TOTAL_TYPE))
        )
        outcome_dfs.append(
            rejected.select(lit(table), "rule", lit(None).cast(TOTAL_TYPE))
        )
    outcomes = functools.reduce(DataFrame.union, outcome_dfs).toDF(
        "table_name", "outcome", "amount"
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )


def append_order_batches(
    batches: Iterable[DataFrame], target: str, load_time: datetime | None = None
) -> DataFrame:
    """Append batches to the table at ``target`` and return the updated table.

    A missing ``sale_date`` column is filled with ``load_time`` (default: now in UTC). Explicit nulls are preserved.
    """
    defaults = {"sale_date": timestamp_ntz_literal(load_time or datetime.now(UTC))}
    orders = functools.reduce(
        DataFrame.unionByName, [apply_defaults(batch, defaults) for batch in batches]
    )
    table = AppendTable(orders.sparkSession, target, orders.schema)
    table.append(orders)
    return table.read()


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add or overwrite ``line_total``, computed from the quantity and unit price cast to their target types."""
    return lines.withColumn(
        "line_total", line_amount(_cast_quantity(), _round_price("unit_price"))
    )


def flag_parents(children: DataFrame, **parents: DataFrame) -> DataFrame:
    """Add a ``<parent>_found`` flag for each stored parent table, joining on the foreign key ``<parent>_id``.

    If a parent is too large to broadcast, the distinct child keys are anti-joined against it to find orphan keys.
    The full child rows are shuffled only if there are too many orphan keys to broadcast.
    """
    flagged = children
    for name, parent in parents.items():
        key, flag_column = f"{name}_id", f"{name}_found"
        if parent.count() <= MAX_BROADCAST_ROWS:
            flagged = flag_matches(
                flagged, broadcast(parent.select(key)), [key], flag_column
            )
            continue
        orphan_keys = stored(
            children.select(key)
            .dropna()
            .distinct()
            .join(parent.select(key), key, "left_anti")
        )
        if orphan_keys.count() <= MAX_BROADCAST_ROWS:
            flagged = flag_matches(flagged, broadcast(orphan_keys), [key], "_orphan")
        else:
            flagged = flag_matches(
                flagged, orphan_keys, [key], "_orphan", find_hot_keys(children, [key])
            )
        flagged = flagged.withColumn(
            flag_column, col(key).isNotNull() & ~col("_orphan")
        ).drop("_orphan")
    return flagged


def _validate_and_write(
    target: str, table: str, rows: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    checked_rows = materialize(rows.withColumn("rule", first_violated_rule(rules)))
    valid_rows = conform_types(checked_rows.filter(col("rule").isNull()), TABLES[table])
    written, _ = run_concurrently(
        rows.sparkSession,
        lambda: write_table(valid_rows, f"{target}/{table}"),
        lambda: write_table(
            checked_rows.filter(col("rule").isNotNull()), f"{target}/refused/{table}"
        ),
    )
    return written


def name_rules() -> list[Rule]:
    """Return the validation rules for a customer or product name."""
    return [check_not_null("name"), check_length("name", NAME_LENGTH)]


def product_rules() -> list[Rule]:
    """Return the validation rules for products."""
    return [
        *name_rules(),
        check_type_bounds("base_price", PRICE_TYPE),
        check_predicate("base_price", _round_price("base_price") > 0),
    ]


def order_rules() -> list[Rule]:
    """Return the validation rules for orders flagged by :func:`flag_parents`."""
    return [
        check_not_null("customer_id"),
        check_type_bounds("total_amount", TOTAL_TYPE),
        check_parent_found("customer_id", "customer_found"),
    ]


def line_rules() -> list[Rule]:
    """Return the validation rules for order lines that have ``line_total`` and the :func:`flag_parents` flags."""
    return [
        check_not_null("order_id"),
        check_not_null("product_id"),
        check_type_bounds("quantity", IntegerType()),
        check_type_bounds("unit_price", PRICE_TYPE),
        check_type_bounds("line_total", TOTAL_TYPE),
        check_predicate("quantity", _cast_quantity() > 0),
        check_predicate("unit_price", _round_price("unit_price") >= 0),
        check_parent_found("order_id", "order_found"),
        check_parent_found("product_id", "product_found"),
    ]


def _cast_quantity() -> Column:
    return col("quantity").try_cast("int")


def _round_price(column: str) -> Column:
    return round_to_decimal(column, PRICE_TYPE)
