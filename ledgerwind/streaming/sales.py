"""Streaming job that ingests store sales files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.dates import parse_timestamp
from ledgerwind.functions.numbers import nan_to_null
from ledgerwind.operators.constraints import (
    check_not_null,
    check_predicate,
    first_violated_rule,
)
from ledgerwind.plans.sales.lines import DEFAULT_QUANTITY, check_sale_time, store_city
from ledgerwind.plans.sales.with_weather import quarantine_lines
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_stream
from ledgerwind.sources.tables import AppendTable
from ledgerwind.streaming.runner import Pace, start
from ledgerwind.workspace import cached, run_concurrently

SALES_SCHEMA = """
    sale_id bigint, customer_id bigint, product_id bigint, city string, quantity double, price double,
    sold_at timestamp_ntz"""


def ingested_sales_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of ingested sales, with one row per ``sale_id``."""
    return AppendTable(
        spark, f"{target}/arrived_sales", SALES_SCHEMA, ranged_by="sale_id"
    )


def ingest_sales(
    spark: SparkSession, landing: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Ingest the first valid line per sale from incoming CSV files and quarantine invalid lines.

    Missing quantities default to 1. Missing prices are not imputed, because no median is available on a stream.
    """
    rules = [
        check_not_null("sale_id", "no_sale_id"),
        check_not_null("price", "no_price"),
        check_predicate("price", col("price") > 0, "price_not_positive"),
        check_predicate("quantity", col("quantity") > 0, "quantity_not_positive"),
        check_sale_time(),
    ]
    lines_df = read_csv_stream(
        spark, landing, SCHEMAS["store_sales"], **pace.source_options()
    )
    cleaned_df = lines_df.withColumn("price", nan_to_null("price")).fillna(
        {"quantity": DEFAULT_QUANTITY}
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        checked_df = batch_df.withColumn("reason", first_violated_rule(rules))
        valid_df = checked_df.filter(col("reason").isNull())
        sales_df = valid_df.withColumns(
            {"city": store_city(), "sold_at": parse_timestamp("sold_at")}
        )
        with cached(checked_df):
            run_concurrently(
                spark,
                lambda: ingested_sales_table(spark, target).insert_if_absent(
                    sales_df, ["sale_id"], ["line_id"]
                ),
                lambda: quarantine_lines(checked_df, target),
            )

    return start(cleaned_df, process_batch, target, "sales", pace)
