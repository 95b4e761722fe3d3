"""Skew-aware joins between a large DataFrame and a lookup table.

A lookup that grows with the data is only broadcast after a size check, so these must also work as shuffle joins.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping_id,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ledgerwind import settings
from ledgerwind.functions.columns import all_of, all_present, named

MAX_BROADCAST_ROWS = 200_000

# Keys beyond this limit are joined without salting, which gives the same result. Each has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
_SAMPLES_PER_HOT_KEY = 200
# Regardless of the group size limit, the sample must estimate a count of a million rows to within a few percent.
_MIN_SAMPLE_FRACTION = 0.001
_SALTED_TYPES = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)


class KeySampleStats(NamedTuple):
    """Sample-based estimates: the total row count (``size``) and the ``largest`` keys with their ``_rows`` counts."""

    size: int
    largest: DataFrame


def sample_key_stats(rows: DataFrame, keys: Sequence[str]) -> KeySampleStats:
    """Estimate the total row count and the key counts for :func:`find_hot_keys` in a single scan."""
    max_group_rows = settings.max_group_rows(rows.sparkSession)
    fraction = min(
        1.0, max(_SAMPLES_PER_HOT_KEY / max_group_rows, _MIN_SAMPLE_FRACTION)
    )
    grouped = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupingSets([list(keys), []], *keys)
    )
    counts = grouped.agg(
        (count("*") / fraction).alias("_rows"), (grouping_id() > 0).alias("_whole")
    )
    total_and_hot_keys = counts.filter(col("_whole") | (col("_rows") > max_group_rows))
    stats = (
        total_and_hot_keys.orderBy(desc("_whole"), desc("_rows"))
        .limit(1 + MAX_HOT_KEYS)
        .toArrow()
    )
    row_count = round(stats["_rows"][0].as_py()) if stats.num_rows else 0
    return KeySampleStats(
        row_count,
        rows.sparkSession.createDataFrame(stats[1:], counts.schema).drop("_whole"),
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], key_stats: KeySampleStats | None = None
) -> DataFrame | None:
    """Return the keys estimated to exceed ``settings.max_group_rows`` rows, or ``None`` if there are none.

    The result has a broadcast hint, and ``_parts`` holds the number of tasks each key needs. Counts are
    estimated from a random sample; they only affect how work is distributed, never the query result.
    Pass ``key_stats`` from :func:`sample_key_stats` to avoid scanning ``rows`` again.
    """
    max_group_rows = settings.max_group_rows(rows.sparkSession)
    if key_stats is not None:
        num_salts = least(ceil(col("_rows") / max_group_rows), lit(MAX_SALTS)).alias(
            "_parts"
        )
        return _collect_hot_keys(key_stats.largest.select(*keys, num_salts))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max_group_rows)
    num_salts = least(
        ceil(count("*") / (max_group_rows * fraction)), lit(MAX_SALTS)
    ).alias("_parts")
    return _collect_hot_keys(
        rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(num_salts)
    )


def find_hot_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Like :func:`find_hot_keys`, but for a many-to-many join: keys are sized by their join output row count."""
    counts = [
        df.groupBy(*keys).agg(count("*").alias(name))
        for name, df in (("_a", rows), ("_b", lookup))
    ]
    required_tasks = ceil(
        col("_a") / settings.max_group_rows(rows.sparkSession) * col("_b")
    )
    num_salts = least(required_tasks, "_a", lit(MAX_SALTS)).alias("_parts")
    return _collect_hot_keys(
        counts[0].join(counts[1], list(keys)).select(*keys, num_salts)
    )


def salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_parts``, the key's salt bucket count (null unless the key is hot), and ``_salt``, the row's bucket."""
    # Hashing the values spreads rows within a partition, and hashing the partition ID spreads duplicate rows.
    # Unlike a random salt, both are deterministic across task retries.
    hash_columns = [
        named(f.name) for f in rows.schema if isinstance(f.dataType, _SALTED_TYPES)
    ]
    num_salts = coalesce("_parts", lit(1))
    salt = when(
        num_salts > 1, pmod(xxhash64(spark_partition_id(), *hash_columns), num_salts)
    ).otherwise(0)
    return _equi_join(rows, hot_keys, keys).withColumn("_salt", salt)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow, materialized lookup table and add a broadcast hint if it is small enough.

    Without the hint, Spark starts shuffling the large side of a join before it knows the lookup's size.
    """
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys``, salting the ``hot_keys`` from :func:`find_hot_keys`.

    Adaptive query execution handles any remaining skew, but only if both sides come directly from a
    shuffle, which is not the case for a lookup just aggregated on the join keys. Null-safe equality
    partitions on different expressions, which forces the join to have its own shuffles.
    """
    if not nulls_match:
        lookup = lookup.filter(all_present(*keys))
    if hot_keys is None:
        return _equi_join(rows, lookup, keys, how)

    salted = salt_hot_keys(rows, keys, hot_keys)
    num_salts = coalesce("_parts", lit(1))
    replicated = _equi_join(lookup, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _equi_join(
        salted.drop("_parts"), replicated.drop("_parts"), [*keys, "_salt"], how
    ).drop("_salt")


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a narrow, materialized lookup, using a broadcast join if it is small and a salted shuffle otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return lookup_join(rows, broadcast(lookup), keys, how, nulls_match=nulls_match)
    return lookup_join(
        rows,
        lookup,
        keys,
        how,
        nulls_match=nulls_match,
        hot_keys=find_hot_keys(rows, keys),
    )


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``. Both sides may be skewed; ``rows`` is scanned twice."""
    lookup = other.select(*keys).distinct()
    return lookup_join(
        rows,
        lookup,
        keys,
        "left_semi",
        nulls_match=nulls_match,
        hot_keys=find_hot_keys(rows, keys),
    )


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows with no matching key in ``other``; the complement of :func:`semi_join`."""
    lookup = other.select(*keys).distinct()
    return lookup_join(
        rows,
        lookup,
        keys,
        "left_anti",
        nulls_match=nulls_match,
        hot_keys=find_hot_keys(rows, keys),
    )


def flag_matches(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose key exists in ``lookup``, which must have unique keys."""
    flagged = lookup_join(
        rows,
        lookup.select(*keys, lit(True).alias(flag_column)),
        keys,
        hot_keys=hot_keys,
    )
    return flagged.withColumn(flag_column, col(flag_column).isNotNull())


def lookup_with_default(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join to ``lookup`` and fill null or unmatched values from ``defaults``."""
    filled = {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    return lookup_join(rows, lookup, keys, hot_keys=hot_keys).withColumns(filled)


def _collect_hot_keys(counts: DataFrame) -> DataFrame | None:
    hot_keys = (
        counts.filter(col("_parts") > 1)
        .orderBy(desc("_parts"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        broadcast(counts.sparkSession.createDataFrame(hot_keys, counts.schema))
        if hot_keys.num_rows
        else None
    )


def _equi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
