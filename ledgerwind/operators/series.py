"""Daily time series utilities: lag features, time-based train/test splits and forecast error metrics.

A series has at most one row per day, so each window partition is bounded by the number of days.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    date_sub,
    greatest,
    lag,
    lit,
    sqrt,
    unix_date,
    when,
)

from ledgerwind.functions.columns import ColumnOrName, as_column


def lag_names(num_lags: int) -> list[str]:
    """Return the column names ``lag_1`` (the most recent) through ``lag_<num_lags>``."""
    return [f"lag_{offset}" for offset in range(1, num_lags + 1)]


def add_lag_features(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    value_column: str,
    num_lags: int,
) -> DataFrame:
    """Add ``num_lags`` lag columns for each series. Lags are row-based: missing days are not filled."""
    window = Window.partitionBy(*keys).orderBy(date_column)
    lags = {
        name: lag(value_column, offset).over(window)
        for offset, name in enumerate(lag_names(num_lags), start=1)
    }
    return df.withColumns(lags)


def time_split(df: DataFrame, date_column: str, holdout_days: int) -> DataFrame:
    """Add ``cutoff_date`` and a ``split`` column that is ``train`` on or before the cutoff and ``test`` after it.

    The cutoff is ``holdout_days`` before the latest date. It is computed eagerly, since a subquery would rescan
    the input for every consumer of the result.
    """
    [epoch_day] = df.select(
        unix_date(date_sub(F.max(date_column), holdout_days))
    ).first()
    cutoff = date_from_unix_date(lit(epoch_day).cast("int"))
    split = when(col(date_column) <= col("cutoff_date"), "train").otherwise("test")
    return df.withColumn("cutoff_date", cutoff).withColumn("split", split)


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(F.pow(as_column(actual) - as_column(predicted), 2)))


def mape(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean absolute percentage error, as a fraction.

    The result can be extremely large if an actual value is 0.
    """
    error = F.abs(as_column(actual) - as_column(predicted))
    return avg(error / greatest(F.abs(actual), lit(sys.float_info.epsilon)))
