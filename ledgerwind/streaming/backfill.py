"""Backfill a streaming job's target by replaying a historical table through the job."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.sources import files

Job = Callable[[SparkSession, str, str], StreamingQuery]
Deliver = Callable[[DataFrame, str], None]

BATCHES = 3


def deliver_parquet(rows: DataFrame, landing: str) -> None:
    """Append rows to a landing folder as Parquet files."""
    files.writer(rows, landing, "append").parquet(landing)


def backfill(
    history_df: DataFrame,
    arrival_col: str,
    job: Job,
    target: str,
    num_batches: int = BATCHES,
    deliver: Deliver = deliver_parquet,
) -> None:
    """Replay all rows unchanged through ``job`` in ``num_batches`` similarly sized batches, ordered by ``arrival_col``.

    The job finishes each batch and resumes from its checkpoint for the next, so ordering does not depend on
    file modification times. Rows with a null ``arrival_col`` go in the first batch.
    """
    landing = f"{target}/landing"
    for batch_filter in batch_ranges(history_df, arrival_col, num_batches):
        deliver(history_df.filter(batch_filter), landing)
        job(history_df.sparkSession, landing, target).awaitTermination()


def batch_ranges(
    history_df: DataFrame, arrival_col: str, num_batches: int
) -> list[Column]:
    """Return filters that assign each row to exactly one batch. Range predicates let scans skip row groups."""
    sort_key = col(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        history_df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [lit(True)]
    inner_ranges = [
        (sort_key > lower) & (sort_key <= upper)
        for lower, upper in pairwise(boundaries)
    ]
    return [
        sort_key.isNull() | (sort_key <= boundaries[0]),
        *inner_ranges,
        sort_key > boundaries[-1],
    ]
