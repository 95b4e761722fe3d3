"""Ride reports that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.plans.rides import reports
from ledgerwind.plans.rides.trips import clean_trips, normalize_raw_trips
from ledgerwind.sources.catalog import read_table
from ledgerwind.sources.csv import export_temp_csv


def ride_trips_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Return valid trips with normalized labels and duration in minutes."""
    return clean_trips(read_table(spark, tables, "ride_trips"))


def ride_insights(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the trip file in one row: totals, payment metrics, top city and trip, and correlation."""
    return reports.trip_file_insights(
        spark, export_temp_csv(read_table(spark, tables, "ride_trips"))
    )


def ride_top_fares(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten valid trips with the highest fares."""
    return reports.top_fares(ride_trips_clean(spark, tables))


def ride_payment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the count, share and fares of valid trips by payment type."""
    return reports.payment_summary(ride_trips_clean(spark, tables))


def ride_city_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the count and fares of valid trips by city, ordered by descending trip count."""
    return reports.city_summary(ride_trips_clean(spark, tables))


def ride_top_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten pickup and top ten drop-off locations by valid trip count."""
    return reports.top_locations(ride_trips_clean(spark, tables))


def ride_raw_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return headline metrics for the raw trips, with formatted display strings."""
    return reports.headline_report(_read_raw_trips(spark, tables))


def ride_raw_breakdowns(spark: SparkSession, tables: str) -> DataFrame:
    """Return ranked counts of raw trips by location, city and payment type."""
    return reports.compute_breakdowns(_read_raw_trips(spark, tables))


def ride_raw_top_fares(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten raw trips with the highest fares, including rows that cleaning would drop."""
    return reports.top_fares(_read_raw_trips(spark, tables))


def _read_raw_trips(spark: SparkSession, tables: str) -> DataFrame:
    return normalize_raw_trips(read_table(spark, tables, "ride_trips"))
