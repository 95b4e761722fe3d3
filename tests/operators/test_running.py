import random

import pytest
from pyspark.sql.functions import col, desc, lit

from ledgerwind.operators.running import (
    PARTITION_ID_COLUMN,
    running_count_if,
    running_max,
    running_min,
    add_row_numbers,
    aggregate_preceding_rows,
    range_partition_with_ids,
)
from ledgerwind.values import create_dataframe
from tests.support import final_plan, collect_rows

RNG = random.Random(3)
EVENTS = [
    (
        RNG.choice(["hot", "hot", None, f"key {RNG.randrange(30)}"]),
        event_time,
        RNG.choice([None, RNG.randrange(999)]),
    )
    for event_time in RNG.sample(range(10**12), 600)
]


@pytest.fixture
def events(spark):
    return create_dataframe(spark, EVENTS, "key string, moment bigint, value int")


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_match_brute_force_reference(events, request, split):
    if split:
        request.getfixturevalue("as_if_large")
    value_col = col("value")
    result_df = aggregate_preceding_rows(
        events,
        ["key"],
        [desc("moment")],
        big=running_count_if(value_col > 500),
        top=running_max(value_col),
        bottom=running_min(value_col),
    )
    expected = set()
    for key, event_time, value in EVENTS:
        preceding = [
            v for k, t, v in EVENTS if k == key and t > event_time and v is not None
        ]
        expected.add(
            (
                key,
                event_time,
                value,
                sum(v > 500 for v in preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )
    actual = collect_rows(result_df)
    assert len(actual) == len(EVENTS) and set(actual) == expected
    assert (PARTITION_ID_COLUMN in final_plan(result_df)) == split


def test_row_numbers_are_consecutive_across_partitions(events, as_if_large):
    numbered_df = add_row_numbers(events, ["moment"], "number").select(
        "number", "moment"
    )
    assert collect_rows(numbered_df) == list(
        enumerate(sorted(event_time for _, event_time, _ in EVENTS), start=1)
    )


def test_range_partitions_stay_balanced_with_single_hot_key(spark, as_if_large):
    partitioned_df = range_partition_with_ids(
        spark.range(8000).withColumn("key", lit("hot")), ["key", "id"]
    )
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                partitioned_df.groupBy(PARTITION_ID_COLUMN).count()
            )
        )
        < 1500
    )


def test_add_row_numbers_handles_empty_input(events):
    assert add_row_numbers(events.limit(0), ["moment"], "number").isEmpty()
