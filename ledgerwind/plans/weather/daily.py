"""Daily weather by city name: a table of all fetches and a collection of the latest per day and city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit
from pyspark.sql.types import DecimalType

from ledgerwind.functions.dates import utc_date, utc_midnight
from ledgerwind.operators.changes import upsert
from ledgerwind.operators.constraints import (
    check_length,
    check_type_bounds,
    first_violated_rule,
)
from ledgerwind.operators.ranking import latest_per_key
from ledgerwind.plans.weather.answers import (
    first_description,
    parse_responses,
    read_responses,
    route_responses,
    filter_valid,
)
from ledgerwind.sources.tables import AppendTable, VersionedTable
from ledgerwind.sources.weather_service import FETCH_ORDER

# Identifies the provider in stored documents.
SOURCE_TAG = "openweather"

CITY_LENGTH = 100
DESCRIPTION_LENGTH = 255
TEMPERATURE_TYPE = DecimalType(5, 2)
TABLE_SCHEMA = "weather_date date, city string, temp_c decimal(5,2), humidity int, description string"
COLLECTION_SCHEMA = """
    weather_date timestamp, city string, temp_c double, humidity int, description string,
    fetched_at timestamp, source string, response_id bigint, day date"""

_PAYLOAD_FIELDS = (
    "main struct<temp double, humidity int>, weather array<struct<description string>>"
)


def flatten_weather(
    responses: DataFrame, required_checks: dict[str, Column]
) -> DataFrame:
    """Flatten responses to lookups by name, using the requested city name and the UTC fetch date as ``day``.

    Rows that have no city or fail any of ``required_checks`` get a rejection ``reason``.
    """
    parsed = parse_responses(
        responses,
        "name",
        _PAYLOAD_FIELDS,
        {"no_city": col("city").isNotNull(), **required_checks},
    )
    return parsed.select(
        utc_date("fetched_at").alias("day"),
        "city",
        col("answer.main.temp").alias("temp_c"),
        "answer.main.humidity",
        first_description("answer.weather").alias("description"),
        *FETCH_ORDER,
        "http_status",
        "reason",
    )


def flatten_complete_weather(responses: DataFrame) -> DataFrame:
    """Apply :func:`flatten_weather`, requiring a non-null temperature, humidity and description."""
    required_checks = {
        "no_temperature": col("answer.main.temp").isNotNull(),
        "no_humidity": col("answer.main.humidity").isNotNull(),
        "no_description": first_description("answer.weather").isNotNull(),
    }
    return flatten_weather(responses, required_checks)


def get_latest_daily_weather(weather: DataFrame) -> DataFrame:
    """Return the latest valid flattened row per day and city."""
    return latest_per_key(
        filter_valid(weather).drop("http_status", "reason"),
        ["day", "city"],
        FETCH_ORDER,
    )


def weather_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the typed weather table, with one row per fetch."""
    return AppendTable(spark, f"{target}/weather", TABLE_SCHEMA)


def weather_collection(spark: SparkSession, target: str) -> VersionedTable:
    """Return the collection with one document per day and city. Fields added by other writers are preserved."""
    return VersionedTable(
        spark,
        f"{target}/daily",
        COLLECTION_SCHEMA,
        partition_by="day",
        open_schema=True,
    )


def append_daily_weather(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append a row for each valid response at ``source`` to the weather table and return the table.

    Failed requests and rows that violate the table's type constraints are recorded as rejected, with a reason.
    """
    required_checks = {
        "no_main": col("answer.main").isNotNull(),
        "no_conditions": array_size("answer.weather") > 0,
    }
    constraints = [
        check_length("city", CITY_LENGTH, "city_too_long"),
        check_length("description", DESCRIPTION_LENGTH, "description_too_long"),
        check_type_bounds("temp_c", TEMPERATURE_TYPE, "temperature_out_of_range"),
    ]
    flattened = flatten_weather(read_responses(spark, source), required_checks)
    validated = flattened.withColumn(
        "reason", coalesce("reason", first_violated_rule(constraints))
    )
    table = weather_table(spark, target)
    route_responses(
        validated.withColumnRenamed("day", "weather_date"), table.append, target
    )
    return table.read()


def merge_daily_weather(responses: DataFrame, target: str) -> None:
    """Upsert responses into the collection, keeping the latest fetch regardless of batch order."""
    collection = weather_collection(responses.sparkSession, target)

    def upsert_documents(weather: DataFrame) -> None:
        metadata_columns = {
            "weather_date": utc_midnight("fetched_at"),
            "source": lit(SOURCE_TAG),
        }
        documents = get_latest_daily_weather(weather).withColumns(metadata_columns)
        collection.merge(
            documents,
            lambda existing, batch: upsert(
                existing, batch, ["day", "city"], FETCH_ORDER
            ),
        )

    route_responses(flatten_complete_weather(responses), upsert_documents, target)


def upsert_daily_weather(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upsert the responses at ``source`` into the collection of daily documents and return the collection."""
    merge_daily_weather(read_responses(spark, source), target)
    return weather_collection(spark, target).read().drop("response_id", "day")
