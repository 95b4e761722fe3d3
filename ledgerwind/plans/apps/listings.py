"""Read and clean app store listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwind.functions.columns import all_present
from ledgerwind.functions.numbers import (
    parse_count,
    parse_finite,
    parse_integer,
    parse_price,
)
from ledgerwind.functions.text import normalize_label
from ledgerwind.operators.cleaning import compute_once, normalize_missing
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_typed

LOWEST_RATING, HIGHEST_RATING = 0, 5


def cast_listings(raw_listings: DataFrame) -> DataFrame:
    """Cast ``rating`` and ``reviews`` in an all-string export to numbers. Empty and unparsable fields become null."""
    numeric_columns = {
        "rating": parse_finite("rating"),
        "reviews": parse_integer("reviews"),
    }
    return normalize_missing(raw_listings.withColumns(numeric_columns), missing=[""])


def read_listing_file(spark: SparkSession, source: str) -> DataFrame:
    """Read a listings CSV by column position, ignoring header names, and apply :func:`cast_listings`."""
    return cast_listings(read_csv_typed(spark, source, SCHEMAS["app_listings"]))


def clean_listings(listings: DataFrame) -> DataFrame:
    """Normalize typed listings, dropping those with a missing name or install count, or an out-of-range rating."""
    parsed = compute_once(
        listings, installs=parse_count("installs"), rating=col("rating")
    )
    is_valid_rating = col("rating").isNull() | col("rating").between(
        LOWEST_RATING, HIGHEST_RATING
    )
    return parsed.filter(all_present("app", "installs") & is_valid_rating).select(
        "app",
        normalize_label("category").alias("category"),
        normalize_label("app_type", capitalize=True).alias("app_type"),
        "installs",
        "reviews",
        "rating",
        parse_price("price").alias("price"),
    )
