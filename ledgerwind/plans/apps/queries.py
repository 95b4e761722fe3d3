"""App store report queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.plans.apps import reports
from ledgerwind.plans.apps.listings import (
    clean_listings,
    read_listing_file,
    cast_listings,
)
from ledgerwind.sources.catalog import read_table
from ledgerwind.sources.csv import export_temp_csv


def app_csv_typed_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the listings through CSV, casting ratings and reviews to numbers without dropping rows."""
    return read_listing_file(
        spark, export_temp_csv(read_table(spark, tables, "app_listings"))
    )


def app_listings_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid listings, with numeric installs and prices and normalized labels."""
    return clean_listings(cast_listings(read_table(spark, tables, "app_listings")))


def app_insights(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the listings CSV in one row: totals, free vs. paid, top category, best paid app and correlation."""
    return reports.listing_file_insights(
        spark, export_temp_csv(read_table(spark, tables, "app_listings"))
    )


def app_report_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the insights formatted for display, with thousands separators, percentages and ``n/a``."""
    return reports.format_insights(
        reports.compute_insights(app_listings_clean(spark, tables))
    )


def app_top_by_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most reviewed listings."""
    return reports.top_by_reviews(app_listings_clean(spark, tables))


def app_top_by_installs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most installed listings."""
    return reports.top_by_installs(app_listings_clean(spark, tables))


def app_top_paid_by_installs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most installed paid listings."""
    return reports.top_paid_by_installs(app_listings_clean(spark, tables))


def app_top_paid_by_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten highest-rated paid listings with at least 1000 reviews."""
    return reports.top_paid_by_rating(app_listings_clean(spark, tables))


def app_type_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compare free and paid apps by listing count, installs, their shares of the total and average rating."""
    return reports.type_summary(app_listings_clean(spark, tables))


def app_category_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the listing count, installs and average rating per category, sorted by installs descending."""
    return reports.category_summary(app_listings_clean(spark, tables))
