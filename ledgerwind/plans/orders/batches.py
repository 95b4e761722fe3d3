"""Incremental batch loads into the order schema, enforcing primary and foreign key constraints.

Each table commits a numbered batch atomically and exactly once. Reruns are therefore idempotent: they resume
at the first table an interrupted run did not commit, and never write duplicate keys.
"""

import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from ledgerwind.operators.cleaning import conform_types
from ledgerwind.operators.constraints import (
    Rule,
    check_not_null,
    check_parent_found,
    first_violated_rule,
)
from ledgerwind.operators.duplicates import mark_duplicates
from ledgerwind.operators.joins import (
    broadcast_if_small,
    sample_key_stats,
    find_hot_keys,
    flag_matches,
)
from ledgerwind.plans.orders import load, reports, schema
from ledgerwind.sources.catalog import table_path
from ledgerwind.sources.tables import AppendTable, VersionedTable, write_table
from ledgerwind.workspace import run_concurrently, stored

TABLES = {
    **schema.TABLES,
    "order_lines": f"line_number bigint, {schema.TABLES['order_lines']}",
}
PRIMARY_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_lines": ["order_id", "line_number"],
}


class Batch(NamedTuple):
    """Unvalidated input rows for each table, and seed rows for the two lookup tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    channels: DataFrame
    payment_methods: DataFrame


def load_order_batch(
    spark: SparkSession, tables: str, batch: int, target: str
) -> DataFrame:
    """Append the source tables in the directory ``tables`` to the schema at ``target`` as batch number ``batch``."""
    append_batch(read_batch(spark, tables), batch, target)
    return batch_summary(spark, target)


def read_batch(spark: SparkSession, tables: str) -> Batch:
    """Read a directory of source tables into a batch, with the standard channels and payment methods."""
    source, column_mapping = schema.SOURCES["order_lines"]
    column_mapping = {
        **column_mapping,
        "l_linenumber": "line_number",
        "l_shipdate": "ship_date",
    }
    lines = (
        spark.read.parquet(table_path(tables, source))
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )
    parents = [
        schema.read_source(spark, tables, table)
        for table in ("customers", "products", "orders")
    ]
    return Batch(*parents, lines, schema.channels(spark), schema.payment_methods(spark))


def append_batch(batch: Batch, number: int, target: str) -> None:
    """Append a batch's valid rows with new keys, parent tables first. Foreign keys may reference earlier batches.

    Rejected rows are written to ``refused/<table>``, tagged with the first violated rule or as ``duplicate``.
    """
    spark = batch.orders.sparkSession
    append = functools.partial(_validate_and_append, target, number)
    customers, products, channels, methods = run_concurrently(
        spark,
        lambda: append("customers", batch.customers, load.name_rules()),
        lambda: append("products", batch.products, load.product_rules()),
        lambda: _lookup_table(spark, target, "channels", batch.channels).seed(
            batch.channels
        ),
        lambda: _lookup_table(
            spark, target, "payment_methods", batch.payment_methods
        ).seed(batch.payment_methods),
    )
    lookups = {"channel_key": channels, "method_key": methods}
    rules = load.order_rules()
    for key in lookups:
        rules = [check_not_null(key), *rules, check_parent_found(key, f"{key}_found")]

    def flag_order_parents(df: DataFrame) -> DataFrame:
        df = load.flag_parents(df, customer=customers)
        for key, lookup in lookups.items():
            df = flag_matches(df, lookup, [key], f"{key}_found")
        return df

    orders = append("orders", batch.orders, rules, flag_order_parents)
    flag_line_parents = functools.partial(
        load.flag_parents, order=orders, product=products
    )
    append(
        "order_lines",
        batch.order_lines,
        load.line_rules(),
        flag_line_parents,
        load.with_line_total,
    )


def batch_summary(spark: SparkSession, target: str) -> DataFrame:
    """Aggregate row counts and amounts from the stored tables by batch, table and outcome."""
    outcomes = []
    for name in TABLES:
        amount = (
            col(load.AMOUNT_COLUMNS[name]) if name in load.AMOUNT_COLUMNS else lit(None)
        )
        outcomes.append(
            stored_table(spark, target, name)
            .read()
            .select("batch", lit(name), lit("loaded"), amount)
        )
        outcomes.append(
            rejected_table(spark, target, name)
            .read()
            .select("batch", lit(name), "rule", lit(None))
        )
    all_outcomes = functools.reduce(DataFrame.union, outcomes).toDF(
        "batch", "table_name", "outcome", "amount"
    )
    return all_outcomes.groupBy("batch", "table_name", "outcome").agg(
        count("*").alias("row_count"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )


def publish_order_reports(spark: SparkSession, target: str) -> DataFrame:
    """Overwrite the five ``reports`` for the schema at ``target`` and return their metrics in one DataFrame."""
    _, products, orders, lines = (
        stored_table(spark, target, name).read().drop("batch") for name in TABLES
    )
    channels = broadcast_if_small(
        _lookup_table(spark, target, "channels", schema.channels(spark)).read()
    )
    methods = broadcast_if_small(
        _lookup_table(
            spark, target, "payment_methods", schema.payment_methods(spark)
        ).read()
    )
    subtotals = stored(reports.order_subtotals(orders), "order-subtotals")
    report_dfs = {
        "monthly_revenue": reports.monthly_revenue(subtotals),
        "monthly_avg_order_value": reports.monthly_avg_order_value(
            subtotals, subtotals=True
        ),
        "revenue_by_channel": reports.revenue_by_name(subtotals, channels),
        "revenue_by_payment_method": reports.revenue_by_name(subtotals, methods),
        "price_deviation": reports.price_deviation(lines, products),
    }
    reports_dir = f"{target}/reports"
    writes = [
        functools.partial(write_table, df, f"{reports_dir}/{name}", "overwrite")
        for name, df in report_dfs.items()
    ]
    *_, deviations = run_concurrently(spark, *writes)
    return reports.compute_report_metrics(subtotals, deviations, channels, methods)


def stored_table(spark: SparkSession, target: str, name: str) -> VersionedTable:
    """Return the named table from ``TABLES``, partitioned by the ``batch`` that loaded each row."""
    return VersionedTable(
        spark, f"{target}/{name}", f"{TABLES[name]}, batch int", partition_by="batch"
    )


def rejected_table(spark: SparkSession, target: str, name: str) -> VersionedTable:
    """Return the table of rows rejected from ``name``, with each input row serialized as JSON in ``offered``."""
    schema_ddl = "offered string, rule string, batch int"
    return VersionedTable(
        spark, f"{target}/refused/{name}", schema_ddl, "batch", compression="zstd"
    )


def _lookup_table(
    spark: SparkSession, target: str, name: str, template_df: DataFrame
) -> AppendTable:
    return AppendTable(spark, f"{target}/{name}", template_df.schema)


def _validate_and_append(
    target: str,
    number: int,
    name: str,
    offered: DataFrame,
    rules: Sequence[Rule],
    flag: Callable[[DataFrame], DataFrame] = lambda df: df,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Validate, deduplicate and append a batch to one table, and return the table's contents.

    Among valid rows sharing a new key, the first by the remaining columns (ascending, nulls last) is kept.
    ``flag`` looks up parent rows. Columns added by ``derive`` are recomputed to avoid shuffling them.
    """
    spark = offered.sparkSession
    keys = PRIMARY_KEYS[name]
    label = f"batch-{number}"
    table = stored_table(spark, target, name)
    if table.has_label(label):
        return table.read()
    flagged = flag(offered)
    enriched = derive(flagged)
    derived_cols = set(enriched.columns).difference(flagged.columns)
    validated = enriched.withColumn(
        "rule", first_violated_rule([*map(check_not_null, keys), *rules])
    ).drop(*derived_cols)
    existing = table.read().drop("batch", *derived_cols)
    key_stats = sample_key_stats(offered, keys)
    estimated_rows = key_stats.size + existing.count()
    classified = derive(
        mark_duplicates(
            validated,
            existing,
            keys,
            estimated_rows,
            find_hot_keys(offered, keys, key_stats),
        )
    )

    rejected = classified.filter(col("rule").isNotNull())
    row_json = to_json(struct(*enriched.columns)).alias("offered")
    rejected_table(spark, target, name).set_partition(
        number, rejected.select(row_json, "rule")
    )
    table.set_partition(
        number,
        conform_types(classified.filter(col("rule").isNull()), TABLES[name]),
        label=label,
    )
    return table.read()
