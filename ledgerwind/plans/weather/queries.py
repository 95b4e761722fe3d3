"""Weather jobs that run against a directory of source tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get, max_by, struct

from ledgerwind import settings
from ledgerwind.functions.dates import period_label
from ledgerwind.functions.text import null_if_missing
from ledgerwind.plans.locations.places import append_locations, clean_locations
from ledgerwind.plans.weather import (
    answers,
    daily,
    dashboard,
    export,
    geo,
    lookup,
    observations,
)
from ledgerwind.sources.catalog import read_table, table_path
from ledgerwind.sources.weather_service import FETCH_ORDER, RecordedService
from ledgerwind.workspace import new_folder

_RESPONSES_TABLE = "weather_responses"
_SECOND_FETCH_RUN = datetime(2025, 6, 16, tzinfo=UTC)


def daily_weather_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append every valid lookup by name to the typed weather table and return the table."""
    return daily.append_daily_weather(
        spark, table_path(tables, _RESPONSES_TABLE), new_folder(spark, "weather")
    )


def daily_weather_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert one document per city and UTC day, using that day's latest complete response."""
    return daily.upsert_daily_weather(
        spark, table_path(tables, _RESPONSES_TABLE), new_folder(spark, "weather")
    )


def observation_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load deduplicated observations from the polled responses and return the table."""
    return observations.load_observations(
        spark, table_path(tables, _RESPONSES_TABLE), new_folder(spark, "observations")
    )


def observation_rejections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the polled responses that fail validation, with their rejection reasons."""
    return answers.filter_rejected(
        observations.parse_polled_responses(read_table(spark, tables, _RESPONSES_TABLE))
    )


def observation_daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each city's min, max and mean temperature per UTC day, latest day first."""
    stats_df = observations.compute_daily_temperature_stats(
        observations.deduplicate_readings(_load_readings(spark, tables))
    )
    return stats_df.orderBy("city_id", desc("day"), "city_name").withColumn(
        "day", period_label("day", "day")
    )


def observation_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return duplicate observation keys, with distinct temperature counts to identify conflicts."""
    return observations.find_key_conflicts(_load_readings(spark, tables))


def observation_export_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Export all readings to Extended JSON and read them back."""
    export_dir = new_folder(spark, "export")
    export.export_observations(_load_readings(spark, tables), export_dir)
    return export.read_observation_export(spark, export_dir)


def observation_collection_restore(spark: SparkSession, tables: str) -> DataFrame:
    """Store and back up the observations, restore them twice, and return one row per observation and condition."""
    base_dir = new_folder(spark, "observations")
    observations.store_observations(
        read_table(spark, tables, _RESPONSES_TABLE), f"{base_dir}/original"
    )
    export.export_collection(spark, f"{base_dir}/original", f"{base_dir}/backup")
    export.import_collection(spark, f"{base_dir}/backup", f"{base_dir}/restored")
    return observations.flatten_conditions(
        export.import_collection(spark, f"{base_dir}/backup", f"{base_dir}/restored")
    )


def weather_dashboard_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the dashboard after each of two fetch runs over the stored locations and return one row per report."""
    base_dir = new_folder(spark, "dashboard")
    responses_df = read_table(spark, tables, _RESPONSES_TABLE)
    append_locations(_load_locations(spark, tables), f"{base_dir}/locations")
    is_first_run = col("fetched_at") < _SECOND_FETCH_RUN
    for run_filter in (is_first_run, ~is_first_run):
        geo.store_reports(
            responses_df.filter(run_filter),
            f"{base_dir}/locations",
            f"{base_dir}/reports",
        )
        dashboard_df = dashboard.refresh_dashboard(
            spark, f"{base_dir}/reports", f"{base_dir}/views"
        )
    return dashboard_df


def live_weather_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """Fetch the raw response for every location, replaying the response log if no service URL is configured.

    The URL, lookup type and request limits come from the session config. Location files have no service IDs, so
    lookups by ID cover only locations whose name has an ID in the response log.
    """
    responses_df = read_table(spark, tables, _RESPONSES_TABLE)
    url = settings.weather_url(spark)
    lookup_by = settings.weather_lookup(spark)
    locations_df = _load_locations(spark, tables).withColumnRenamed("city_name", "city")
    if lookup_by == "id":
        latest_city_id = max_by("city_id", struct(*FETCH_ORDER)).alias("city_id")
        locations_df = locations_df.join(
            responses_df.dropna(subset="city_id").groupBy("city").agg(latest_city_id),
            "city",
        )
    service = (
        lookup.create_http_service(spark, url) if url else RecordedService(responses_df)
    )
    return lookup.fetch_responses(
        locations_df, lookup_by, service, new_folder(spark, "responses")
    )


def geo_weather_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every successful response that matches a stored location and return the reports."""
    base_dir = new_folder(spark, "geo")
    append_locations(_load_locations(spark, tables), f"{base_dir}/locations")
    reports_df = geo.ingest_reports(
        spark,
        f"{base_dir}/locations",
        table_path(tables, _RESPONSES_TABLE),
        f"{base_dir}/reports",
    )
    return reports_df.select(
        "city_name_clean",
        "response_id",
        "fetch_timestamp",
        col("name").alias("response_name"),
        col("main.temp").alias("temperature"),
        col("geojson_location.type").alias("geo_type"),
        get("geojson_location.coordinates", 0).alias("geo_x"),
        get("geojson_location.coordinates", 1).alias("geo_y"),
    )


def geo_fetch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count loaded and failed weather API calls per location."""
    return geo.build_fetch_audit(
        _load_locations(spark, tables), read_table(spark, tables, _RESPONSES_TABLE)
    )


def location_weather_map(spark: SparkSession, tables: str) -> DataFrame:
    """Return every location with its report count and latest conditions."""
    return geo.build_weather_map(
        _load_locations(spark, tables), _load_reports(spark, tables)
    )


def current_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest report for each city."""
    return geo.current_conditions(_load_reports(spark, tables))


def tracked_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cities that have a report, numbered alphabetically."""
    return geo.get_tracked_cities(_load_reports(spark, tables))


def city_temperature_history(
    spark: SparkSession, tables: str, city: str | None = None
) -> DataFrame:
    """Return the temperature time series for all cities, or only for ``city`` if given."""
    return geo.get_temperature_history(_load_reports(spark, tables), city)


def weather_lookup_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the current weather for each city name in the response log, keeping failed lookups."""
    cities_df = read_table(spark, tables, "city_file").select(
        null_if_missing("accent_city").alias("city")
    )
    service = RecordedService(read_table(spark, tables, _RESPONSES_TABLE))
    return lookup.lookup_by_city(cities_df, service, new_folder(spark, "answers"))


def _load_readings(spark: SparkSession, tables: str) -> DataFrame:
    return observations.extract_readings(read_table(spark, tables, _RESPONSES_TABLE))


def _load_reports(spark: SparkSession, tables: str) -> DataFrame:
    return geo.parse_map_reports(read_table(spark, tables, _RESPONSES_TABLE))


def _load_locations(spark: SparkSession, tables: str) -> DataFrame:
    return clean_locations(read_table(spark, tables, "city_file")).drop("source_file")
