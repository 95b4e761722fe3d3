"""Structured Streaming jobs that process weather service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.dates import utc_date
from ledgerwind.plans.weather.daily import merge_daily_weather
from ledgerwind.plans.weather.geo import UNKNOWN_CITY, latest_reports, parse_map_reports
from ledgerwind.plans.weather.observations import (
    KEY,
    extract_readings,
    store_observations,
    compute_stored_daily_stats,
)
from ledgerwind.sources.journal import JournaledTable
from ledgerwind.sources.tables import VersionedTable, get_partition_values
from ledgerwind.sources.weather_service import FETCH_ORDER, RESPONSE_SCHEMA
from ledgerwind.streaming.runner import Pace, read_landing, start, state_spread_over

ALLOWED_LATENESS = "24 hours"

STATS_SCHEMA = """
    city_id bigint, city_name string, day date, min_temp double, max_temp double, avg_temp double,
    samples bigint"""
RUNNING_STATS_SCHEMA = """
    city_id bigint, day date, min_temp double, max_temp double, temp_sum double, temp_count bigint,
    samples bigint"""
CONDITIONS_SCHEMA = """
    response_id bigint, city_name string, temperature double, condition string, lat double, lon double,
    fetch_timestamp timestamp"""


def ingest_observations(
    spark: SparkSession, landing: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Ingest and deduplicate observations, with no limit on how late a record or its duplicates may arrive.

    The stream is stateless: each micro-batch is deduplicated against the stored keys for the days it covers.
    """
    responses_df = read_landing(spark, landing, RESPONSE_SCHEMA, pace)
    return start(
        responses_df,
        lambda batch_df, _: store_observations(batch_df, target),
        target,
        "observations",
        pace,
    )


def track_daily_stats(
    spark: SparkSession, landing: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain exact daily temperature statistics by storing new observations and recomputing affected partitions."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        def recompute_partitions(incoming_df: DataFrame) -> None:
            stats_df = compute_stored_daily_stats(
                spark, target, get_partition_values(incoming_df, "day")
            )
            _stats_table(spark, target).replace_partitions(stats_df, label=batch_label)

        store_observations(batch_df, target, then=recompute_partitions)

    return start(
        read_landing(spark, landing, RESPONSE_SCHEMA, pace),
        process_batch,
        target,
        "daily-stats",
        pace,
    )


def read_daily_stats(spark: SparkSession, target: str) -> DataFrame:
    """Read the statistics written by :func:`track_daily_stats`."""
    return _stats_table(spark, target).read()


def track_recent_daily_stats(
    spark: SparkSession,
    landing: str,
    target: str,
    pace: Pace = Pace(),
    lateness: str = ALLOWED_LATENESS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain daily temperature statistics with bounded state, dropping observations later than ``lateness``.

    Raw observations are not stored. Each key stays in the state store until the watermark passes it. New
    observations are merged into daily running totals, so results for incomplete days are available immediately.
    """
    # Keep the first record per key; ``dropDuplicates`` would pick an arbitrary one within a batch. A batch has
    # one timestamp, even on replay, so a key is new if and only if all its records share the same batch time.
    readings_df = extract_readings(read_landing(spark, landing, RESPONSE_SCHEMA, pace))
    deduplicated_df = (
        readings_df.withColumn("batch_time", current_timestamp())
        # The initial watermark is the epoch, so clamp earlier event times to stop it from dropping them as late.
        .withColumn("event_time", greatest("obs_time", timestamp_seconds(lit(1))))
        .withWatermark("event_time", lateness)
        .groupBy(*KEY, "event_time")
        .agg(
            min_by("temp_c", struct(*FETCH_ORDER)).alias("temp_c"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        partial_stats_df = batch_df.filter("is_new").select(
            "city_id",
            utc_date("obs_time").alias("day"),
            *[
                col("temp_c").alias(name)
                for name in ("min_temp", "max_temp", "temp_sum")
            ],
            col("temp_c").isNotNull().cast("bigint").alias("temp_count"),
            lit(1).alias("samples"),
        )
        table = _running_table(spark, target)
        if table.has_label(batch_label):
            # Spark commits state as the batch is consumed, so an already merged batch must still be read in full.
            batch_df.count()
        else:
            table.merge(
                _merge_partial_stats(partial_stats_df),
                lambda old, new: _merge_partial_stats(old.unionByName(new)),
                batch_label,
            )

    with state_spread_over(spark, state_partitions):
        return start(deduplicated_df, process_batch, target, "recent-daily-stats", pace)


def read_recent_daily_stats(spark: SparkSession, target: str) -> DataFrame:
    """Read the statistics written by :func:`track_recent_daily_stats`."""
    avg_temp = try_divide("temp_sum", "temp_count").alias("avg_temp")
    return (
        _running_table(spark, target)
        .read()
        .select("city_id", "day", "min_temp", "max_temp", avg_temp, "samples")
    )


def track_current_conditions(
    spark: SparkSession, landing: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the latest report for each city. A late-arriving report never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        _conditions_table(spark, target).append(
            latest_reports(parse_map_reports(batch_df)), batch_label
        )

    return start(
        read_landing(spark, landing, RESPONSE_SCHEMA, pace),
        process_batch,
        target,
        "conditions",
        pace,
    )


def read_current_conditions(spark: SparkSession, target: str) -> DataFrame:
    """Read the reports written by :func:`track_current_conditions`."""
    return _conditions_table(spark, target).read().fillna({"city_name": UNKNOWN_CITY})


def track_daily_weather(
    spark: SparkSession, landing: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert one document per city and day from that day's latest fetch, regardless of arrival order."""
    responses_df = read_landing(spark, landing, RESPONSE_SCHEMA, pace)
    return start(
        responses_df,
        lambda batch_df, _: merge_daily_weather(batch_df, target),
        target,
        "daily-weather",
        pace,
    )


def _merge_partial_stats(partial_stats_df: DataFrame) -> DataFrame:
    return partial_stats_df.groupBy("city_id", "day").agg(
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        *[F.sum(name).alias(name) for name in ("temp_sum", "temp_count", "samples")],
    )


def _stats_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{target}/daily_stats", STATS_SCHEMA, partition_by="day"
    )


def _running_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{target}/running_stats", RUNNING_STATS_SCHEMA, partition_by="day"
    )


def _conditions_table(spark: SparkSession, target: str) -> JournaledTable:
    def upsert_reports(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return latest_reports(existing_df.unionByName(incoming_df))

    return JournaledTable(
        spark,
        f"{target}/conditions",
        CONDITIONS_SCHEMA,
        net=latest_reports,
        apply=upsert_reports,
    )
