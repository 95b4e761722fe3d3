"""Order jobs that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from ledgerwind.operators.cleaning import conform_types
from ledgerwind.plans.orders import batches, load, reports, schema
from ledgerwind.workspace import new_folder

# The first batch covers only dates before this year and omits this channel from the lookup table.
_SECOND_BATCH_YEAR, _LATER_CHANNEL = 1999, "5-LOW"


def order_schema_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the order schema and count, per table, the rows loaded and the rows rejected by each constraint."""
    return load.load_order_schema(spark, tables, new_folder(spark, "orders"))


def order_schema_append(spark: SparkSession, tables: str) -> DataFrame:
    """Load the early orders, then the full dataset, and count loaded, rejected and duplicate rows per batch."""
    return batches.batch_summary(spark, _load_two_batches(spark, tables))


def order_store_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run the same load as :func:`order_schema_append` and publish revenue and price reports from the stored tables."""
    return batches.publish_order_reports(spark, _load_two_batches(spark, tables))


def monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Return total order revenue per calendar month."""
    return reports.monthly_revenue(_read_typed_source(spark, tables, "orders"))


def monthly_avg_order_value(spark: SparkSession, tables: str) -> DataFrame:
    """Return the average order value per calendar month."""
    return reports.monthly_avg_order_value(_read_typed_source(spark, tables, "orders"))


def revenue_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Return order revenue per sales channel."""
    return reports.revenue_by_name(
        _read_typed_source(spark, tables, "orders"), schema.channels(spark)
    )


def revenue_by_payment_method(spark: SparkSession, tables: str) -> DataFrame:
    """Return order revenue per payment method."""
    return reports.revenue_by_name(
        _read_typed_source(spark, tables, "orders"), schema.payment_methods(spark)
    )


def price_deviation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the difference between each order line's unit price and its product's base price."""
    lines = conform_types(
        schema.read_source(spark, tables, "order_lines"),
        f"order_id bigint, product_id bigint, unit_price {schema.PRICE_TYPE.simpleString()}",
    )
    return reports.price_deviation(lines, _read_typed_source(spark, tables, "products"))


def _load_two_batches(spark: SparkSession, tables: str) -> str:
    target = new_folder(spark, "orders")
    full_batch = batches.read_batch(spark, tables)
    initial_batch = full_batch._replace(
        orders=full_batch.orders.filter(year("sale_date") < _SECOND_BATCH_YEAR),
        order_lines=full_batch.order_lines.filter(
            year("ship_date") < _SECOND_BATCH_YEAR
        ),
        channels=full_batch.channels.filter(col("channel_key") != _LATER_CHANNEL),
    )
    for batch_number, batch in enumerate((initial_batch, full_batch), start=1):
        batches.append_batch(batch, batch_number, target)
    return target


def _read_typed_source(spark: SparkSession, tables: str, table: str) -> DataFrame:
    return conform_types(schema.read_source(spark, tables, table), schema.TABLES[table])
