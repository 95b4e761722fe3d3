"""Sales jobs that run against a directory of source tables."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod

from ledgerwind.functions.numbers import nan_to_null
from ledgerwind.operators.cleaning import impute_median
from ledgerwind.operators.constraints import check_foreign_key
from ledgerwind.operators.medians import approximate_median
from ledgerwind.plans.sales import deliveries, lines, with_weather
from ledgerwind.sources.catalog import read_table, table_path
from ledgerwind.sources.csv import export_temp_csv
from ledgerwind.sources.weather_service import RecordedService
from ledgerwind.values import create_dataframe
from ledgerwind.workspace import new_folder

# Store lookup data and load timestamps for the two deliveries.
_DELIVERED_STORES = [
    (1, "Taldrith"),
    (2, "Orvenna"),
    (3, "Brimmolt"),
    (5, "Taldrith"),
    (6, "Orvenna"),
]
_DEFAULT_STORE_CITY = "Quessary"
_LOAD_TIMES = {
    1: datetime(2025, 6, 16, tzinfo=UTC),
    2: datetime(2025, 7, 1, tzinfo=UTC),
}


def store_sales_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing prices and quantities, drop rows where either is non-positive, and deduplicate."""
    cleaned_lines = lines.impute_and_filter_lines(_read_sales_lines(spark, tables))
    return lines.write_cleaned_sales(cleaned_lines, new_folder(spark, "cleaned-sales"))


def store_sales_approx_median_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Return each line's price before and after imputation with a single-pass approximate median."""
    original_price = nan_to_null("price")
    prices = _read_sales_lines(spark, tables).select(
        "line_id",
        original_price.alias("known_price"),
        original_price.isNull().alias("was_filled"),
        "price",
    )
    return impute_median(prices, "price", approximate_median)


def store_sales_check_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the check constraint and type bound violations for each sales line."""
    return lines.find_check_violations(_read_sales_lines(spark, tables))


def store_sales_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Return sales lines whose ``customer_id`` has no match in the customer table."""
    sales = _read_sales_lines(spark, tables).select("line_id", "sale_id", "customer_id")
    return check_foreign_key(
        sales, read_table(spark, tables, "customer_file"), ["customer_id"]
    )


def store_sales_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Return cleaned lines that fail load validation, with their rejection reason."""
    validated = with_weather.validate_lines(
        lines.impute_and_filter_lines(_read_sales_lines(spark, tables))
    )
    return validated.filter(col("reason").isNotNull()).select(
        "line_id", "sale_id", "reason"
    )


def store_sales_weather_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the sales file and return one row per sale, enriched with its city's current weather."""
    source = export_temp_csv(_read_sales_lines(spark, tables))
    weather_log = table_path(tables, "weather_responses")
    return with_weather.load_sales_file(
        spark, source, weather_log, new_folder(spark, "sales")
    )


def sales_deliveries_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load two deliveries (odd, then even line IDs) with weather as of each load time and return the sales table."""
    target = new_folder(spark, "sales")
    responses = read_table(spark, tables, "weather_responses")
    stores = deliveries.StoreLookup(
        create_dataframe(spark, _DELIVERED_STORES, deliveries.STORE_SCHEMA),
        _DEFAULT_STORE_CITY,
    )
    for delivery, load_time in _LOAD_TIMES.items():
        batch = (
            _read_sales_lines(spark, tables)
            .filter(pmod("line_id", 2) == delivery % 2)
            .orderBy("line_id")
        )
        source = export_temp_csv(
            batch.select(*lines.SALE_COLUMNS).toDF(*deliveries.HEADER.split(","))
        )
        service = RecordedService(responses.filter(col("fetched_at") < load_time))
        sales = deliveries.store_delivery(
            deliveries.read_delivery(spark, source), delivery, stores, service, target
        )
    return sales


def daily_sales_with_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily sales per city, joined with that day's weather."""
    responses = read_table(spark, tables, "weather_responses")
    return with_weather.daily_sales_with_weather(
        _read_sales_lines(spark, tables), responses
    )


def _read_sales_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "store_sales")
