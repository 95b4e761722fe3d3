"""Aggregation helpers for reports: shares of a total, correlation, conditional counts and single-row summaries."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    first,
    stddev_pop,
    try_divide,
    when,
)

from ledgerwind.functions.columns import ColumnOrName, all_present, as_column
from ledgerwind.workspace import materialize


def add_share_of_total(df: DataFrame, **shares: str) -> DataFrame:
    """Add a column for each ``name=measure`` pair: the measure divided by its grand total, or by 1 if that is 0."""
    df = materialize(df)

    def get_total(measure: str) -> Column:
        return df.select(
            when(F.sum(measure) == 0, 1).otherwise(F.sum(measure))
        ).scalar()

    return df.withColumns(
        {name: col(measure) / get_total(measure) for name, measure in shares.items()}
    )


def safe_corr(x: ColumnOrName, y: ColumnOrName, min_rows: int = 3) -> Column:
    """Return an aggregate expression for the Pearson correlation over rows where both values are present.

    The result is null with fewer than ``min_rows`` pairs or if either column is constant, where Spark's ``corr``
    fails the job.
    """
    both_present = all_present(x, y)
    x = when(both_present, as_column(x))
    y = when(both_present, as_column(y))
    is_defined = (count(x) >= min_rows) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into a single row. Empty inputs yield nulls."""
    unioned = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def count_by_condition(df: DataFrame, **conditions: Column) -> dict[str, int]:
    """Count the rows matching each named condition in a single scan."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.agg(*counts).first().asDict()
