"""First, latest and top-k row selection. Each task reduces its rows map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from ledgerwind.functions.columns import ColumnOrName


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row in ``order`` for each key, plus any ``aggregates`` over the key's rows.

    Null keys are treated as equal.
    """
    return _select_row_per_key(rows, keys, order, min_by, aggregates)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row in ``order``."""
    return _select_row_per_key(rows, keys, order, max_by, aggregates)


def ranking_order(
    measures: Sequence[str], tiebreakers: Sequence[str] = ()
) -> list[Column]:
    """Build a sort order of ``measures`` descending, then ``tiebreakers`` ascending, with nulls always last."""
    return [*map(desc_nulls_last, measures), *map(asc_nulls_last, tiebreakers)]


def rank_first_k_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with a 1-based rank in a leading ``place`` column."""
    # With a single partition, monotonically_increasing_id is consecutive from 0.
    top_rows = rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_k_rows(rows: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` rows with the highest values in the ``by`` columns, with their rank in ``place``.

    The remaining columns break ties from left to right, so the result does not depend on physical row order.
    """
    return rank_first_k_rows(rows, _total_order(rows, by), k)


def top_row(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row that :func:`top_k_rows` would rank first, or an empty DataFrame for empty input."""
    return rows.orderBy(*_total_order(rows, by)).limit(1)


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows in ``order`` for each key, with a 1-based rank in ``place``.

    For ``k`` up to 1000, Spark applies the window group limit both before and after the shuffle, so each task
    shuffles at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def last_n_per_key(
    rows: DataFrame, keys: Sequence[str], time_column: str, n: int
) -> DataFrame:
    """Return the ``n`` most recent rows for each key; ``place`` is 1 for the latest."""
    return top_k_per_key(rows, keys, [desc(time_column)], n)


def _total_order(rows: DataFrame, by: Sequence[str]) -> list[Column]:
    return ranking_order(by, [name for name in rows.columns if name not in by])


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    selector: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        selector(struct(*value_columns), struct(*order)).alias("_picked"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return selected.select(
        *[name if name in keys else f"_picked.{name}" for name in rows.columns],
        *aggregates,
    )
