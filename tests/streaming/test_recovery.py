"""Tests that streams are idempotent when each micro-batch is written, interrupted and then replayed."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerwind.streaming import queries, retail, runner, sales, staff, weather
from tests.streaming.test_weather_streams import (
    assert_only_late_observations_are_missing,
)


@pytest.fixture
def replayed(monkeypatch):
    """Fail each run between its first batch's write and commit, then restart it. Return the replayed batch labels."""
    batch_labels = []

    def start_with_replay(stream_df, batch_handler, *args):
        def write_and_fail(batch_df, batch_label):
            batch_handler(batch_df, batch_label)
            batch_labels.append(batch_label)
            raise OSError("stopped after writing")

        with pytest.raises(StreamingQueryException, match="stopped after writing"):
            runner.start(stream_df, write_and_fail, *args).awaitTermination()
        return runner.start(stream_df, batch_handler, *args)

    for module in (retail, sales, staff, weather):
        monkeypatch.setattr(module, "start", start_with_replay)
    return batch_labels


@pytest.fixture
def nothing_left_behind(spark):
    """Fail the test if any batch, completed or interrupted, leaks checkpointed or cached RDDs."""

    def get_persisted_rdds():
        checkpoints = Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*")
        return {*checkpoints, *spark.sparkContext._jsc.getPersistentRDDs()}

    rdds_before = get_persisted_rdds()
    yield
    assert get_persisted_rdds() <= rdds_before


def test_replayed_batches_are_not_double_counted_with_watermark(
    spark, sample_tables, replayed, nothing_left_behind
):
    stats_df = queries.stream_daily_stats_bounded_lateness(spark, sample_tables)
    assert_only_late_observations_are_missing(stats_df, sample_tables)
    assert len(set(replayed)) == 3
