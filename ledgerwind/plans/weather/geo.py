"""Ingest weather reports fetched by coordinates and build the weather map tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from ledgerwind.functions.columns import ColumnOrName, all_present
from ledgerwind.functions.geo import geojson_point
from ledgerwind.operators.joins import (
    find_hot_keys,
    find_hot_matches,
    lookup_join,
    lookup_with_default,
)
from ledgerwind.operators.ranking import latest_per_key
from ledgerwind.operators.running import add_row_numbers
from ledgerwind.operators.summaries import count_by_condition
from ledgerwind.plans.locations.places import location_table
from ledgerwind.plans.weather.answers import (
    PAYLOAD_SCHEMA,
    first_description,
    parse_responses,
    read_responses,
    filter_valid,
)
from ledgerwind.sources.tables import AppendTable
from ledgerwind.workspace import materialize

log = logging.getLogger(__name__)

# Display defaults for a missing city name or weather description.
UNKNOWN_CITY, UNKNOWN_CONDITION = "Unknown", "N/A"

REPORT_ORDER = ("fetch_timestamp", "response_id")
REPORT_SCHEMA = f"""
    {PAYLOAD_SCHEMA}, raw_answer string, response_id bigint, fetch_timestamp timestamp, city_name_clean string,
    geojson_location struct<type string, coordinates array<double>>"""

_POSITION = ("latitude", "longitude")
_MAP_FIELDS = """
    coord struct<lon double, lat double>, main struct<temp double>, weather array<struct<description string>>"""


def report_collection(spark: SparkSession, target: str) -> AppendTable:
    """Return the reports table. ``raw_answer`` preserves the response body, including fields not in the schema."""
    return AppendTable(spark, target, REPORT_SCHEMA)


def ingest_reports(
    spark: SparkSession, locations: str, source: str, target: str
) -> DataFrame:
    """Append an enriched report for each successful response matching a stored location and return all reports.

    ``source`` is the response log. Each response is joined to every location with exactly the same coordinates.
    """
    return store_reports(read_responses(spark, source), locations, target)


def store_reports(responses_df: DataFrame, locations: str, target: str) -> DataFrame:
    """Ingest the responses from a single fetch run. See :func:`ingest_reports`."""
    spark = responses_df.sparkSession
    locations_df = (
        location_table(spark, locations).read().select("city_name", *_POSITION)
    )
    table = report_collection(spark, target)
    if locations_df.isEmpty():
        log.warning("There are no locations at %s; nothing was loaded", locations)
        return table.read()

    responses_df = responses_df.filter(all_present(*_POSITION))
    parsed_df = parse_responses(
        responses_df.withColumn("raw_answer", col("body")), "coord", PAYLOAD_SCHEMA
    )
    hot_keys = find_hot_matches(responses_df, locations_df, _POSITION)
    joined_df = materialize(
        lookup_join(parsed_df, locations_df, _POSITION, "inner", hot_keys=hot_keys)
    )
    table.append(
        filter_valid(joined_df).select(
            "answer.*",
            "raw_answer",
            "response_id",
            col("fetched_at").alias("fetch_timestamp"),
            col("city_name").alias("city_name_clean"),
            geojson_point("answer.coord").alias("geojson_location"),
        )
    )
    counts = count_by_condition(
        joined_df, loaded=col("reason").isNull(), failed=col("reason").isNotNull()
    )
    log.info("Loaded %(loaded)d reports; %(failed)d calls failed", counts)
    return table.read()


def build_fetch_audit(locations: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Count the total, loaded and failed API calls for each location."""
    # No payload fields are needed here, but the parser requires a non-empty schema.
    parsed_df = parse_responses(responses_df, "coord", "dt bigint")
    counts_df = parsed_df.groupBy(*_POSITION).agg(
        count("*").alias("calls"),
        count_if(col("reason").isNull()).alias("loaded"),
        count("reason").alias("failed"),
    )
    default_counts = dict.fromkeys(("calls", "loaded", "failed"), 0)
    return _join_to_locations(locations, counts_df, default_counts).select(
        "city_name", *default_counts
    )


def parse_map_reports(responses_df: DataFrame) -> DataFrame:
    """Parse successful coordinate lookups into the map display columns and the requested coordinates."""
    valid_df = filter_valid(parse_responses(responses_df, "coord", _MAP_FIELDS))
    renamed_df = valid_df.withColumnsRenamed(
        {"city": "city_name_clean", "fetched_at": "fetch_timestamp"}
    )
    return renamed_df.select("*", "answer.*").select(
        *_map_display_columns(), *_POSITION
    )


def read_map_reports(spark: SparkSession, target: str) -> DataFrame:
    """Read the map display columns from the reports at ``target``, as input to the per-city views below."""
    return report_collection(spark, target).read().select(*_map_display_columns())


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each city, without filling missing fields from older reports."""
    return latest_per_key(reports.drop(*_POSITION), ["city_name"], REPORT_ORDER)


def current_conditions(reports: DataFrame) -> DataFrame:
    """Return :func:`latest_reports` with null city names replaced by ``UNKNOWN_CITY``."""
    return latest_reports(reports).fillna({"city_name": UNKNOWN_CITY})


def build_weather_map(locations: DataFrame, reports: DataFrame) -> DataFrame:
    """Return every location with its report count and latest conditions, if any."""
    conditions_df = reports.select(
        *_POSITION, *REPORT_ORDER, "temperature", "condition"
    )
    latest_df = latest_per_key(
        conditions_df, _POSITION, REPORT_ORDER, reports=count("*")
    )
    joined_df = _join_to_locations(
        locations, latest_df, {"reports": 0, "condition": UNKNOWN_CONDITION}
    )
    return joined_df.select(
        "city_name",
        *_POSITION,
        "reports",
        "fetch_timestamp",
        "temperature",
        "condition",
    )


def get_tracked_cities(reports: DataFrame) -> DataFrame:
    """Return the distinct city names that have a report, numbered by ``position`` in code point order."""
    return add_row_numbers(
        reports.select("city_name").dropna().distinct(), ["city_name"], "position"
    )


def get_temperature_history(reports: DataFrame, city: str | None = None) -> DataFrame:
    """Return each city's temperatures, numbered chronologically. Rows are sorted only when filtering by ``city``."""
    city_filter = (
        col("city_name").isNotNull() if city is None else col("city_name") == city
    )
    series_df = materialize(
        reports.filter(city_filter).select("city_name", *REPORT_ORDER, "temperature")
    )
    numbered_df = add_row_numbers(
        series_df, REPORT_ORDER, "position", keys=["city_name"]
    )
    history_df = numbered_df.select(
        "city_name", "position", "fetch_timestamp", "temperature"
    )
    return history_df if city is None else history_df.orderBy("position")


def _join_to_locations(
    locations: DataFrame, metrics_df: DataFrame, defaults: dict[str, object]
) -> DataFrame:
    """Join metrics to locations on coordinates. The join key can be heavily skewed, e.g. by a (0, 0) placeholder."""
    locations = materialize(locations.select("city_name", *_POSITION))
    return lookup_with_default(
        locations, metrics_df, _POSITION, defaults, find_hot_keys(locations, _POSITION)
    )


def _map_display_columns() -> list[ColumnOrName]:
    return [
        "response_id",
        col("city_name_clean").alias("city_name"),
        col("main.temp").alias("temperature"),
        coalesce(first_description("weather"), lit(UNKNOWN_CONDITION)).alias(
            "condition"
        ),
        "coord.lat",
        "coord.lon",
        "fetch_timestamp",
    ]
