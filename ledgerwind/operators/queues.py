"""FIFO turn assignment for queues of any length whose members may expire before being served."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest

from ledgerwind.operators.joins import find_hot_keys, flag_matches
from ledgerwind.operators.running import (
    PARTITION_ID_COLUMN,
    running_max,
    add_row_numbers,
    aggregate_preceding_rows,
    range_partition_with_ids,
)
from ledgerwind.values import empty_dataframe
from ledgerwind.workspace import run_concurrently, materialize

# Maps (queue, partition ID) to the last turn assigned in preceding partitions. Missing entries default to 0.
PartitionOffsets = Mapping[tuple[int, int], int]


def assign_fifo_turns(members: DataFrame) -> DataFrame:
    """Assign each queue's turns 1, 2, 3, ... in FIFO order, skipping turns for which no member is waiting.

    ``members`` has four integer columns: ``queue``; ``member``, which increases with arrival time;
    ``first_turn``, the first turn after the member arrives; and ``last_turn``, the last turn before it
    expires, or null if it never does. Returns ``queue``, ``member`` and ``turn`` for each member assigned a turn.

    Queues without expiry have a closed-form solution using window functions. Only the rest are processed in Python.
    """
    columns = [
        col(name).cast("bigint")
        for name in ("queue", "member", "first_turn", "last_turn")
    ]
    # A member that arrives and expires between two consecutive turns cannot affect other assignments.
    is_eligible = coalesce("last_turn", "first_turn") >= col("first_turn")
    eligible = materialize(members.select(*columns).filter(is_eligible))
    queues_with_expiry = (
        eligible.filter(col("last_turn").isNotNull()).select("queue").distinct()
    )
    flagged = flag_matches(
        eligible,
        queues_with_expiry,
        ["queue"],
        "has_exits",
        find_hot_keys(eligible, ["queue"]),
    )
    assignments = run_concurrently(
        members.sparkSession,
        lambda: _assign_turns_without_expiry(flagged.filter(~col("has_exits"))),
        lambda: _assign_turns_with_expiry(flagged.filter("has_exits")),
    )
    return DataFrame.union(*assignments)


def _assign_turns_without_expiry(members: DataFrame) -> DataFrame:
    """Assign the n-th member turn n plus the number of skipped turns: the running maximum of ``first_turn - n``."""
    numbered = add_row_numbers(members, ["member"], "place", ["queue"])
    delay = col("first_turn") - col("place")
    with_max_delay = aggregate_preceding_rows(
        numbered, ["queue"], ["member"], lapsed=running_max(delay)
    )
    return with_max_delay.select(
        "queue", "member", (col("place") + greatest("lapsed", delay)).alias("turn")
    )


def _assign_turns_with_expiry(members: DataFrame) -> DataFrame:
    """Assign turns in queues whose members can expire, without sending a long queue through a single task.

    Each assignment depends on all earlier members, so queues are range-partitioned and processed in parallel from
    estimated offsets (the last turn assigned before each partition). Offsets are refined until they converge, at
    which point the result is exact. This usually takes a few iterations; each finalizes at least one more partition
    and only reprocesses those whose offset changed.
    """
    partitioned = range_partition_with_ids(members, ["queue", "member"])
    if partitioned.isEmpty():
        return empty_dataframe(
            members.sparkSession, "queue bigint, member bigint, turn bigint"
        )
    return (
        _assign_turns_per_partition(
            partitioned, _resolve_partition_offsets(partitioned)
        )
        .filter(col("turn").isNotNull())
        .drop(PARTITION_ID_COLUMN)
    )


def _resolve_partition_offsets(partitioned: DataFrame) -> PartitionOffsets:
    cross_partition_queues = _find_cross_partition_queues(partitioned)
    pending = cross_partition_rows = partitioned.filter(
        col("queue").isin(cross_partition_queues)
    )
    offsets, partition_stats = {}, {}
    while cross_partition_queues:
        summary = (
            _assign_turns_per_partition(pending, offsets)
            .groupBy("queue", PARTITION_ID_COLUMN)
            .agg(count("turn"), F.max("turn"))
        )
        partition_stats |= {
            (queue, partition_id): stats
            for queue, partition_id, *stats in summary.collect()
        }
        new_offsets = _refine_offsets(partition_stats, offsets)
        changed_partitions = {
            key[1]
            for key, offset in new_offsets.items()
            if offset != offsets.get(key, 0)
        }
        if not changed_partitions:
            break
        offsets, pending = new_offsets, cross_partition_rows.filter(
            col(PARTITION_ID_COLUMN).isin(changed_partitions)
        )
    return offsets


def _find_cross_partition_queues(partitioned: DataFrame) -> list[int]:
    """Return the queues that span a partition boundary. There are always fewer of these than partitions."""
    bounds = partitioned.groupBy(PARTITION_ID_COLUMN).agg(
        F.min("queue").alias("first"), F.max("queue").alias("last")
    )
    bounds = sorted(bounds.collect())
    return sorted(
        {
            current.first
            for previous, current in zip(bounds, bounds[1:])
            if previous.last == current.first
        }
    )


def _refine_offsets(
    stats: Mapping[tuple[int, int], list[int]], offsets: PartitionOffsets
) -> PartitionOffsets:
    """Re-estimate the offsets from each partition's assignment count and last turn under the current ``offsets``."""
    new_offsets, last_assigned = {}, {}
    for (queue, partition_id), (assigned_count, last_turn) in sorted(stats.items()):
        new_offsets[queue, partition_id] = last_assigned.get(queue, 0)
        last_assigned[queue] = new_offsets[queue, partition_id] + assigned_count
        # Once a partition has skipped a turn, a lower offset cannot reduce its last assigned turn.
        if (
            assigned_count
            and last_turn > offsets.get((queue, partition_id), 0) + assigned_count
        ):
            last_assigned[queue] = max(last_assigned[queue], last_turn)
    return new_offsets


def _assign_turns_per_partition(
    partitioned: DataFrame, offsets: PartitionOffsets
) -> DataFrame:
    def assign_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, last_assigned = None, 0
        for batch in batches:
            turns = []
            inputs = (
                batch[name].to_pylist()
                for name in ("queue", PARTITION_ID_COLUMN, "first_turn", "last_turn")
            )
            for queue, partition_id, first_turn, last_turn in zip(*inputs):
                if (queue, partition_id) != current_key:
                    current_key = (queue, partition_id)
                    last_assigned = offsets.get(current_key, 0)
                turn = max(last_assigned + 1, first_turn)
                if last_turn is None or turn <= last_turn:
                    last_assigned = turn
                    turns.append(turn)
                else:
                    turns.append(None)
            yield batch.select(["queue", PARTITION_ID_COLUMN, "member"]).append_column(
                "turn", pa.array(turns, pa.int64())
            )

    return partitioned.mapInArrow(
        assign_turns,
        f"queue bigint, {PARTITION_ID_COLUMN} int, member bigint, turn bigint",
    )
