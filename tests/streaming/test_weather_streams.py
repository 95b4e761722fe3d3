"""Tests for late data, state and triggers in the weather streams. All API responses are synthetic."""

from collections import defaultdict

import pytest

from ledgerwind.plans.weather.answers import rejected_table
from ledgerwind.plans.weather.sql import OBSERVATION_CTES
from ledgerwind.streaming import queries, weather
from ledgerwind.streaming.runner import Pace
from tests.support import response, collect_rows, run_sql, write_source

DAY = 86_400


def assert_only_late_observations_are_missing(stats_df, tables_dir):
    arrival_order_sql = f"""
        WITH {OBSERVATION_CTES}
        SELECT city_id, CAST(obs_time AS DATE), dt, temp_c FROM observations ORDER BY fetched_at, response_id"""
    temperatures_by_key = defaultdict(list)
    on_time_counts = defaultdict(int)
    max_event_time = float("-inf")
    for city_id, day, event_time, temperature in collect_rows(
        run_sql(arrival_order_sql, tables_dir), ordered=True
    ):
        temperatures_by_key[city_id, day].append(temperature)
        on_time_counts[city_id, day] += max_event_time - event_time < DAY
        max_event_time = max(max_event_time, event_time)

    stats_by_key = {
        (city_id, day): metrics for city_id, day, *metrics in collect_rows(stats_df)
    }
    assert set(stats_by_key) <= set(temperatures_by_key)
    for key, temperatures in temperatures_by_key.items():
        *metrics, sample_count = stats_by_key.get(key, [0])
        assert on_time_counts[key] <= sample_count <= len(temperatures)
        if sample_count == len(temperatures):
            non_null = [value for value in temperatures if value is not None]
            expected = (
                [min(non_null), max(non_null), sum(non_null) / len(non_null)]
                if non_null
                else [None] * 3
            )
            assert metrics == pytest.approx(expected)


def make_polled_response(response_id, epoch_seconds, temp_kelvin):
    return response(
        response_id,
        "id",
        "Orvenna",
        {"id": 1, "dt": epoch_seconds, "main": {"temp": temp_kelvin}},
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes response batches, runs the job after each and returns the target path."""

    def run_batches(job, *batches):
        for batch in batches:
            landing = write_source(
                spark, "weather_responses", batch, tmp_path / "landing"
            )
            job(spark, landing, str(tmp_path / "target")).awaitTermination()
        return str(tmp_path / "target")

    return run_batches


LATE_FEED = (
    [
        make_polled_response(2, DAY, 999),
        make_polled_response(1, DAY, 283.15),
        make_polled_response(3, 9 * DAY, 293.15),
    ],
    [
        make_polled_response(4, DAY, 999),
        make_polled_response(5, DAY + 1, 285.15),
        make_polled_response(6, 9 * DAY, 999),
        make_polled_response(7, 8 * DAY + 1, 303.15),
    ],
)


def test_exact_stats_include_late_data_and_drop_duplicates(spark, feed):
    stats_df = weather.read_daily_stats(
        spark, feed(weather.track_daily_stats, *LATE_FEED)
    )
    assert collect_rows(stats_df.select("avg_temp", "samples")) == [
        (11.0, 2),
        (20.0, 1),
        (30.0, 1),
    ]


def test_watermarked_stats_evict_expired_state_and_drop_only_late_data(spark, feed):
    target = feed(weather.track_recent_daily_stats, *LATE_FEED)
    stats_df = weather.read_recent_daily_stats(spark, target)
    assert collect_rows(stats_df.select("avg_temp", "samples")) == [
        (10.0, 1),
        (20.0, 1),
        (30.0, 1),
    ]
    assert (
        spark.read.format("statestore")
        .load(f"{target}/_checkpoints/recent-daily-stats")
        .count()
        == 2
    )


def test_watermarked_stats_on_full_tables(spark, tables):
    assert_only_late_observations_are_missing(
        queries.stream_daily_stats_bounded_lateness(spark, tables), tables
    )


def test_running_stream_rejects_malformed_responses_and_processes_new_files(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    target = str(tmp_path / "target")
    write_source(
        spark, "weather_responses", [response(1, "id", "Orvenna", "no object")], landing
    )
    query = weather.track_daily_stats(
        spark, str(landing), target, Pace("100 milliseconds", files_per_batch=1)
    )
    try:
        query.processAllAvailable()
        write_source(
            spark, "weather_responses", [make_polled_response(2, DAY, 283.15)], landing
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_rows(weather.read_daily_stats(spark, target).select("avg_temp")) == [
        (10.0,)
    ]
    assert collect_rows(
        rejected_table(spark, target).read().select("response_id", "reason")
    ) == [(1, "bad_body")]
