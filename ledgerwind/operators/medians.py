"""Exact and approximate medians over an entire column."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, rint, signum

from ledgerwind.functions.columns import ColumnOrName
from ledgerwind.functions.numbers import nan_to_null

# Doubles span about 2,100 powers of two on each side of zero, so a histogram has at most 135,000 bins.
_BINS_PER_DOUBLING = 32
_BINS_PER_REFINEMENT = 8192


def exact_median(rows: DataFrame, value: ColumnOrName) -> float | None:
    """Return the exact median of a column, averaging the two middle values, or ``None`` if it has no numbers.

    Spark's built-in ``median`` collects every distinct value in a single task. This function instead builds a
    histogram and refines the bin containing the median until the middle values are known. Only per-bin
    aggregates are shuffled or collected, regardless of row count and cardinality. It typically takes two scans
    and at most five, so ``rows`` should be cheap to rescan.
    """
    number = col("number")
    numbers = rows.select(nan_to_null(value).alias("number")).filter(number.isNotNull())
    bins = _collect_histogram(
        numbers, signum(number), rint(log2(F.abs(number)) * _BINS_PER_DOUBLING)
    )
    row_count = sum(b.size for b in bins)
    if row_count == 0:
        return None

    ranks = [(row_count - 1) // 2, row_count // 2]
    while True:
        bin_ranks = [_find_bin_for_rank(bins, rank) for rank in ranks]
        lower, upper = (_get_value_at_rank(*bin_rank) for bin_rank in bin_ranks)
        if lower is not None and upper is not None:
            return lower if lower == upper else lower / 2 + upper / 2
        # Adjacent ranks in different bins would be known from the bin edges, so both must be in this bin.
        median_bin = bin_ranks[0][0]
        ranks = [rank for _, rank in bin_ranks]
        normalized = (number - median_bin.low) / (median_bin.high - median_bin.low)
        bin_values = numbers.filter(number.between(median_bin.low, median_bin.high))
        bins = _collect_histogram(bin_values, floor(normalized * _BINS_PER_REFINEMENT))


def approximate_median(
    rows: DataFrame, value: ColumnOrName, rank_error: float = 2e-4
) -> float | None:
    """Approximate the median in a single scan, with a relative rank error of at most ``rank_error``."""
    quantiles = rows.select(nan_to_null(value).alias("number")).approxQuantile(
        "number", [0.5], rank_error
    )
    return quantiles[0] if quantiles else None


def _collect_histogram(numbers: DataFrame, *bin_keys: Column) -> list[Row]:
    bins = numbers.groupBy(*bin_keys).agg(
        count("*").alias("size"),
        F.min("number").alias("low"),
        F.max("number").alias("high"),
    )
    return sorted(bins.select("size", "low", "high").collect(), key=lambda b: b.low)


def _find_bin_for_rank(bins: list[Row], rank: int) -> tuple[Row, int]:
    """Return the bin containing the zero-based ``rank``, and the rank within that bin."""
    for candidate in bins:
        if rank < candidate.size:
            return candidate, rank
        rank -= candidate.size
    raise RuntimeError("The rows changed while their median was being found")


def _get_value_at_rank(bin_stats: Row, rank: int) -> float | None:
    if rank == 0 or bin_stats.low == bin_stats.high:
        return bin_stats.low
    return bin_stats.high if rank == bin_stats.size - 1 else None
