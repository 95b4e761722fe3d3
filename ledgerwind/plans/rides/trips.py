"""Read and clean trip data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwind.functions.columns import all_present
from ledgerwind.functions.dates import duration_minutes
from ledgerwind.functions.numbers import finite
from ledgerwind.functions.text import normalize_label
from ledgerwind.operators.cleaning import normalize_missing
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_typed


def read_trip_file(spark: SparkSession, source: str) -> DataFrame:
    """Read a trip CSV, setting unparseable fields to null without dropping rows."""
    return read_csv_typed(spark, source, SCHEMAS["ride_trips"])


def normalize_raw_trips(raw_trips: DataFrame) -> DataFrame:
    """Replace empty strings and non-finite fares with null, keeping all rows."""
    return normalize_missing(raw_trips, missing=[""]).withColumn(
        "fare_amount", finite("fare_amount")
    )


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips that have an ID and a pickup time, and either no drop-off time or a non-negative fare."""
    passes_fare_check = col("drop_time").isNull() | (col("fare_amount") >= 0)
    return trips.filter(all_present("trip_id", "pickup_time") & passes_fare_check)


def clean_trips(raw_trips: DataFrame) -> DataFrame:
    """Keep valid trips, normalize city and payment labels, and add ``duration_min``."""
    return filter_valid_trips(normalize_raw_trips(raw_trips)).withColumns(
        {
            "city": normalize_label("city"),
            "payment_type": normalize_label("payment_type", capitalize=True),
            "duration_min": duration_minutes("pickup_time", "drop_time"),
        }
    )
