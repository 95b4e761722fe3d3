"""Weather dashboard tables: the city list, latest conditions and per-city history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwind.operators.joins import find_hot_keys, lookup_join
from ledgerwind.operators.running import add_row_numbers
from ledgerwind.plans.weather.geo import (
    REPORT_ORDER,
    latest_reports,
    read_map_reports,
    get_tracked_cities,
)
from ledgerwind.sources.tables import write_table
from ledgerwind.workspace import run_concurrently


def refresh_dashboard(spark: SparkSession, reports: str, target: str) -> DataFrame:
    """Overwrite ``cities``, ``latest`` and ``history`` under ``target`` from the stored ``reports``.

    Makes no API calls. Returns the written history, with each city's list position and its latest report flagged.
    """
    reports_df = read_map_reports(spark, reports)

    def publish(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{target}/{name}", "overwrite")

    cities, latest, history = run_concurrently(
        spark,
        lambda: publish("cities", get_tracked_cities(reports_df)),
        lambda: publish("latest", latest_reports(reports_df)),
        lambda: publish(
            "history",
            add_row_numbers(reports_df, REPORT_ORDER, "position", keys=["city_name"]),
        ),
    )
    city_lookup = cities.withColumnRenamed("position", "city_position").join(
        latest.select("city_name", col("response_id").alias("latest_id")), "city_name"
    )
    return lookup_join(
        history,
        city_lookup,
        ["city_name"],
        hot_keys=find_hot_keys(history, ["city_name"]),
    ).select(
        *("city_name", "position", "city_position", "response_id"),
        (col("response_id") == col("latest_id")).alias("is_latest"),
        *("fetch_timestamp", "temperature", "condition", "lat", "lon"),
    )
