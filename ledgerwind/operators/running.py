"""Running aggregates and row numbers within groups of any size.

A standard window sends each group to a single task, which fails for hot keys and for global row numbering.
Group sizes are therefore estimated first. Groups larger than ``settings.max_group_rows`` are range-partitioned
evenly by sort order; each partition is aggregated independently and merged with the totals of preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ledgerwind.functions.columns import ColumnOrName
from ledgerwind.operators.joins import find_hot_keys, lookup_join
from ledgerwind.values import create_dataframe
from ledgerwind.workspace import materialize

PARTITION_ID_COLUMN = "_slice"


class Accumulator(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_count_if(condition: Column) -> Accumulator:
    """Return an accumulator that counts the rows matching ``condition``."""
    return Accumulator(
        condition.cast("bigint"), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def running_max(value: Column) -> Accumulator:
    """Return an accumulator for the maximum non-null value, which is null if there is none."""
    return Accumulator(value, F.max, greatest)


def running_min(value: Column) -> Accumulator:
    """Return an accumulator for the minimum non-null value, which is null if there is none."""
    return Accumulator(value, F.min, least)


def range_partition_with_ids(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows into range partitions of similar size and add each row's partition ID as ``PARTITION_ID_COLUMN``.

    Range boundaries are sampled, so the result is checkpointed: every consumer, and every retry after
    an executor failure, must see the same partitions.
    """
    return materialize(
        _range_partition_and_sort(rows, order).withColumn(
            PARTITION_ID_COLUMN, spark_partition_id()
        )
    )


def aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **accumulators: Accumulator
) -> DataFrame:
    """Add a column per accumulator, aggregating the rows with the same key that precede each row in ``order``.

    ``order`` must be unique within a key, and null keys are treated as equal. ``rows`` is scanned more than once.
    """
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return _accumulate_over_window(rows, keys, order, accumulators)
    hot_rows = lookup_join(rows, hot_keys, keys, "left_semi", nulls_match=True)
    other_rows = lookup_join(rows, hot_keys, keys, "left_anti", nulls_match=True)
    return _accumulate_over_window(other_rows, keys, order, accumulators).union(
        _accumulate_across_partitions(hot_rows, keys, order, accumulators)
    )


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    output_column: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or globally if ``keys`` is empty. ``order`` must be unique."""
    if not keys:
        return add_row_numbers_by_block(
            _range_partition_and_sort(rows, order), spark_partition_id(), output_column
        )
    counted = aggregate_preceding_rows(
        rows, keys, order, **{output_column: running_count_if(lit(True))}
    )
    return counted.withColumn(output_column, col(output_column) + 1)


def add_row_numbers_by_block(
    rows: DataFrame, block: Column, output_column: str
) -> DataFrame:
    """Add 1-based row numbers, ordered by block and then by physical row order, without shuffling the rows.

    A ``block`` is a partition or a file split. Rows are numbered within each block and offset by the row count of
    preceding blocks. Only one row per block is collected and broadcast, comparable to the metadata Spark already
    holds for task planning.
    """
    with_ids = materialize(
        rows.withColumns(
            {"_block": block, output_column: monotonically_increasing_id()}
        )
    )
    block_stats = with_ids.groupBy("_block").agg(
        count("*").alias("size"), F.max(output_column).alias("last_id")
    )
    offsets, cumulative_count = [], 0
    for block_id, row_count, last_id in sorted(block_stats.collect()):
        cumulative_count += row_count
        offsets.append((block_id, cumulative_count - last_id))
    schema = StructType([with_ids.schema["_block"]]).add("_shift", "long")
    joined = with_ids.join(
        broadcast(create_dataframe(rows.sparkSession, offsets, schema)), "_block"
    )
    return joined.withColumn(output_column, col(output_column) + col("_shift")).drop(
        "_block", "_shift"
    )


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _accumulate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    accumulators: Mapping[str, Accumulator],
    initial_values: Column | None = None,
) -> DataFrame:
    """Compute running aggregates over a window per key, starting from the ``initial_values`` struct if given."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {}
    for name, acc in accumulators.items():
        initial_value = lit(None) if initial_values is None else initial_values[name]
        aggregates[name] = acc.merge(
            initial_value, acc.aggregate(acc.value).over(window)
        )
    return rows.withColumns(aggregates)


def _accumulate_across_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    accumulators: Mapping[str, Accumulator],
) -> DataFrame:
    partitioned = range_partition_with_ids(rows, [*keys, *order])
    partition_totals = partitioned.groupBy(*keys, PARTITION_ID_COLUMN).agg(
        *[acc.aggregate(acc.value).alias(name) for name, acc in accumulators.items()]
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = [
        acc.aggregate(col(name)).over(window).alias(name)
        for name, acc in accumulators.items()
    ]
    has_preceding = count("*").over(window) > 0
    initial_values = partition_totals.select(
        *keys,
        PARTITION_ID_COLUMN,
        when(has_preceding, struct(*preceding_totals)).alias("_carried")
    )
    # Only a partition's first key can also occur in an earlier partition, so this has at most one row per partition.
    initial_values = broadcast(initial_values.filter(col("_carried").isNotNull()))
    joined = lookup_join(
        partitioned, initial_values, [*keys, PARTITION_ID_COLUMN], nulls_match=True
    )
    return _accumulate_over_window(
        joined, [*keys, PARTITION_ID_COLUMN], order, accumulators, col("_carried")
    ).drop("_carried", PARTITION_ID_COLUMN)
