"""Parse and validate weather API responses, and record the rejected ones."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    timestamp_seconds,
    trunc,
    when,
)

from ledgerwind.functions.dates import utc_date
from ledgerwind.operators.documents import parse_documents
from ledgerwind.sources.tables import AppendTable
from ledgerwind.sources.weather_service import HTTP_OK, RESPONSE_SCHEMA, LookupBy
from ledgerwind.workspace import cached, run_concurrently

COORD_TYPE = "struct<lon double, lat double>"
WIND_TYPE = "struct<speed double, deg int, gust double>"
CONDITIONS_TYPE = "array<struct<id int, main string, description string, icon string>>"

# Full payload schema. Jobs can declare a subset, and the parser skips the remaining fields.
PAYLOAD_SCHEMA = f"""
    id bigint, name string, dt bigint, coord {COORD_TYPE}, sys struct<country string>,
    main struct<temp double, feels_like double, pressure int, humidity int>, wind {WIND_TYPE},
    clouds struct<all int>, visibility int, weather {CONDITIONS_TYPE}, cod int"""

# Response bodies are excluded because error pages can echo the request, including the API key.
REJECTED_SCHEMA = "response_id bigint, fetched_at timestamp, city string, http_status int, reason string, week date"


def read_responses(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet log of responses."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(source)


def parse_responses(
    responses: DataFrame,
    lookup_by: LookupBy,
    schema: str,
    required_checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse responses of one lookup type, adding the payload as ``answer`` and a rejection ``reason``.

    The reason is ``no_answer``, ``http_error``, ``bad_body``, or the name of the first condition in
    ``required_checks`` that is false or null. It is null for a valid response.
    """
    is_http_ok = col("http_status") == HTTP_OK
    lookup_responses = responses.filter(col("lookup_by") == lookup_by).withColumn(
        "body", when(is_http_ok, col("body"))
    )
    checks = {
        "no_answer": col("http_status").isNotNull(),
        "http_error": is_http_ok,
        "bad_body": col("answer").isNotNull(),
        **(required_checks or {}),
    }
    reason = coalesce(
        *[when(~condition.eqNullSafe(True), name) for name, condition in checks.items()]
    )
    return (
        parse_documents(lookup_responses, "body", schema, "answer")
        .drop("body")
        .withColumn("reason", reason)
    )


def filter_valid(responses: DataFrame) -> DataFrame:
    """Return the parsed responses that passed all checks."""
    return responses.filter(col("reason").isNull())


def filter_rejected(responses: DataFrame) -> DataFrame:
    """Return the rejected responses, each with its reason."""
    return responses.filter(col("reason").isNotNull()).select(
        "response_id", "fetched_at", "city", "http_status", "reason"
    )


def rejected_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the rejected responses table under ``target``, partitioned by fetch week to limit each load's scan."""
    return AppendTable(
        spark, f"{target}/rejected", REJECTED_SCHEMA, partition_by="week"
    )


def route_responses(
    responses: DataFrame, write_valid: Callable[[DataFrame], None], target: str
) -> None:
    """Pass valid responses to ``write_valid`` and record each rejected response once under ``target``."""
    spark = responses.sparkSession
    fetch_date = utc_date(coalesce("fetched_at", timestamp_seconds(lit(0))))
    rejected = filter_rejected(responses).withColumn("week", trunc(fetch_date, "week"))
    with cached(responses):
        run_concurrently(
            spark,
            lambda: write_valid(filter_valid(responses)),
            lambda: rejected_table(spark, target).insert_if_absent(
                rejected, ["response_id"], ["fetched_at"]
            ),
        )


def first_description(conditions_column: str) -> Column:
    """Return the description of the first element in a weather array, or null if there is none."""
    return get(conditions_column, 0)["description"]
