"""Queries that backfill a streaming job from a folder of source tables and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerwind.plans.staff.store import import_employees, read_employees
from ledgerwind.plans.weather.daily import weather_collection
from ledgerwind.plans.weather.observations import (
    flatten_observations,
    observation_collection,
)
from ledgerwind.sources.catalog import read_table, table_path
from ledgerwind.sources.csv import write_csv
from ledgerwind.streaming import retail, sales, staff, weather
from ledgerwind.streaming.backfill import Job, backfill
from ledgerwind.workspace import new_folder


def stream_observation_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deduplicated observations ingested from the polled feed."""
    target = _backfill_weather(spark, tables, weather.ingest_observations, "fetched_at")
    return flatten_observations(observation_collection(spark, target).read()).select(
        "city_id", "obs_time", "city_name", "temp_c", "humidity_pct", "ingest_time"
    )


def stream_daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return exact daily temperature statistics for the polled feed."""
    target = _backfill_weather(spark, tables, weather.track_daily_stats, "fetched_at")
    return weather.read_daily_stats(spark, target)


def stream_daily_stats_bounded_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily temperature statistics using bounded state. Observations a day or more late may be dropped."""
    job = partial(
        weather.track_recent_daily_stats,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    target = _backfill_weather(spark, tables, job, "fetched_at")
    return weather.read_recent_daily_stats(spark, target)


def stream_current_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest report per city, replaying responses in log order rather than fetch order."""
    target = _backfill_weather(
        spark, tables, weather.track_current_conditions, "response_id"
    )
    return weather.read_current_conditions(spark, target)


def stream_daily_weather_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest weather per city and day, replaying responses in log order."""
    target = _backfill_weather(
        spark, tables, weather.track_daily_weather, "response_id"
    )
    return (
        weather_collection(spark, target)
        .read()
        .select(
            col("day").alias("weather_date"),
            "city",
            "temp_c",
            "humidity",
            "description",
            "fetched_at",
        )
    )


def stream_store_sales_load(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first valid line per sale, replaying sales files in ``line_id`` order."""
    target = new_folder(spark, "stream")
    backfill(
        read_table(spark, tables, "store_sales"),
        "line_id",
        sales.ingest_sales,
        target,
        deliver=lambda lines_df, landing: write_csv(lines_df, landing, mode="append"),
    )
    return sales.ingested_sales_table(spark, target).read()


def stream_staff_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the employee table after applying the stream of updates and deletes."""
    target = new_folder(spark, "stream")
    import_employees(spark, table_path(tables, "staff"), target)
    backfill(
        read_table(spark, tables, "staff_changes"),
        "change_id",
        staff.track_staff,
        target,
    )
    return read_employees(spark, target)


def stream_retail_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily totals per store and SKU, aggregated from batches that each contain late rows for all days."""
    target = new_folder(spark, "stream")
    sales_df = read_table(spark, tables, "retail_sales")
    backfill(
        sales_df.withColumn("arrival", F.hash(*sales_df.columns)),
        "arrival",
        retail.track_daily_sales,
        target,
    )
    return retail.read_daily_sales(spark, target)


def _backfill_weather(spark: SparkSession, tables: str, job: Job, arrival: str) -> str:
    target = new_folder(spark, "stream")
    backfill(read_table(spark, tables, "weather_responses"), arrival, job, target)
    return target
