"""Weather API lookups. Raw responses are always persisted before they are processed."""

import os
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerwind import settings
from ledgerwind.plans.locations.places import select_fetch_batch, location_table
from ledgerwind.plans.weather.answers import parse_responses
from ledgerwind.sources.csv import read_csv_typed
from ledgerwind.sources.tables import AppendTable
from ledgerwind.sources.weather_service import (
    RESPONSE_SCHEMA,
    HttpService,
    LookupBy,
    Service,
    build_weather_requests,
)
from ledgerwind.workspace import materialize

FailurePolicy = Literal["fail", "keep", "skip"]

API_KEY_VARIABLE = "WEATHER_API_KEY"


class LookupFailed(RuntimeError):
    """Raised when a lookup fails under the ``fail`` policy."""


def fetch_responses(
    locations_df: DataFrame, lookup_by: LookupBy, service: Service, landing: str
) -> DataFrame:
    """Call the service once per distinct location, append the raw responses to ``landing`` and return them.

    Responses are checkpointed first so that downstream steps and retries do not call the service again.
    """
    responses_df = materialize(service(build_weather_requests(locations_df, lookup_by)))
    AppendTable(locations_df.sparkSession, landing, RESPONSE_SCHEMA).append(
        responses_df
    )
    return responses_df


def create_http_service(spark: SparkSession, url: str) -> HttpService:
    """Create a client for ``url`` using the API key in ``WEATHER_API_KEY`` and the session's request limits."""
    return HttpService(
        url, os.environ[API_KEY_VARIABLE], **settings.weather_limits(spark)
    )


def fetch_locations(
    spark: SparkSession,
    locations: str,
    url: str,
    landing: str,
    quota: int | None = None,
) -> DataFrame:
    """Fetch live weather for the stored locations by coordinates and append the responses to ``landing``.

    All locations are fetched unless the service's per-run ``quota`` is given.
    """
    locations_df = location_table(spark, locations).read()
    batch_df = (
        locations_df if quota is None else select_fetch_batch(locations_df, quota)
    )
    return fetch_responses(
        batch_df.withColumnRenamed("city_name", "city"),
        "coord",
        create_http_service(spark, url),
        landing,
    )


def fetch_cities(
    spark: SparkSession,
    cities: str,
    url: str,
    landing: str,
    lookup_by: LookupBy = "name",
) -> DataFrame:
    """Fetch live weather for the listed cities by name or ID and append the responses to ``landing``.

    ``cities`` is the path to a CSV containing the city name, optionally followed by the service's city ID.
    """
    cities_df = read_csv_typed(spark, cities, "city string, city_id bigint")
    return fetch_responses(
        cities_df, lookup_by, create_http_service(spark, url), landing
    )


def lookup_by_city(
    cities_df: DataFrame,
    service: Service,
    landing: str,
    on_failure: FailurePolicy = "keep",
) -> DataFrame:
    """Return the current temperature, humidity and lookup ``outcome`` for each distinct ``city``.

    ``on_failure`` controls failed lookups: ``fail`` the job, ``keep`` the row with nulls, or ``skip`` the city.
    """
    if on_failure not in get_args(FailurePolicy):
        raise ValueError(f"on_failure must be one of {get_args(FailurePolicy)}")
    responses_df = fetch_responses(cities_df.select("city"), "name", service, landing)
    parsed_df = parse_responses(
        responses_df, "name", "main struct<temp double, humidity int>"
    )
    outcome = coalesce(
        "reason", when(col("answer.main").isNull(), "bad_body"), lit("ok")
    )
    results_df = parsed_df.select(
        "city",
        outcome.alias("outcome"),
        "http_status",
        col("answer.main.temp").alias("temperature"),
        "answer.main.humidity",
    )
    succeeded = col("outcome") == "ok"
    if on_failure == "fail" and (failure := results_df.filter(~succeeded).first()):
        raise LookupFailed(
            f"Looking up {failure.city!r} gave {failure.outcome}, status {failure.http_status}"
        )
    return results_df.filter(succeeded) if on_failure == "skip" else results_df
