"""Bulk inserts, updates and deletes. Each takes a target table and a DataFrame of changes and performs no writes.

The target has one row per key. Changes are also reduced to one row per key before they are applied, so hot keys
stay cheap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from ledgerwind.operators.ranking import first_per_key, latest_per_key
from ledgerwind.operators.running import add_row_numbers


def absent_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first batch row by ``order`` for each key not in ``target``. Key comparison is null-safe."""
    target_keys_df = target.select(*keys, lit(True).alias("_stored"))
    combined_df = batch.unionByName(target_keys_df, allowMissingColumns=True)
    deduplicated_df = first_per_key(
        combined_df, keys, order, _times_stored=count("_stored")
    )
    return deduplicated_df.filter(col("_times_stored") == 0).select(*batch.columns)


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Insert new keys and update existing ones with the latest row by ``order``.

    Columns in the batch are overwritten, even with null; columns only in ``target`` are preserved. A target
    row that is newer than the batch row is kept, so batches may arrive late or be replayed.
    """
    target_only_columns = [name for name in target.columns if name not in batch.columns]
    existing_df = target.withColumn("_incoming", lit(False))
    combined_df = existing_df.unionByName(
        batch.withColumn("_incoming", lit(True)), allowMissingColumns=True
    )
    preserved_values = {
        f"_stored_{name}": first(name, ignorenulls=True) for name in target_only_columns
    }
    latest_df = latest_per_key(
        combined_df, keys, [*order, "_incoming"], **preserved_values
    )
    merged_df = latest_df.withColumns(
        {name: col(f"_stored_{name}") for name in target_only_columns}
    )
    return merged_df.drop("_incoming", *preserved_values)


def compact_updates(
    changes: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's number of ``updates`` and the latest non-null value of each column as ``new_<column>``."""
    latest_values = [
        max_by(name, when(col(name).isNotNull(), col(order))).alias(f"new_{name}")
        for name in columns
    ]
    return changes.groupBy(*keys).agg(count("*").alias("updates"), *latest_values)


def compact_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Compact each key's changes, sequenced by ``order``, into one net change with the same effect on any table.

    ``change_type`` is ``create``, ``delete`` or ``update``. The latest create or delete supersedes all earlier
    changes, and each subsequent update sets its non-null ``columns``.
    """
    is_update = col("change_type") == "update"
    sort_key = struct(*order)

    def get_latest_update(name: str) -> Column:
        return F.max(
            when(
                is_update & col(name).isNotNull(),
                struct(sort_key.alias("moment"), name),
            )
        )

    def resolve_value(name: str) -> Column:
        update = col(f"_last_{name}")
        return when(is_update | (update["moment"] > sort_key), update[name]).otherwise(
            col(name)
        )

    updates = {f"_last_{name}": get_latest_update(name) for name in columns}
    base_df = latest_per_key(
        changes.withColumn("_overrides", ~is_update),
        keys,
        ["_overrides", *order],
        **updates,
    )
    return base_df.withColumns({name: resolve_value(name) for name in columns}).select(
        *changes.columns
    )


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
) -> DataFrame:
    """Apply partial updates in ``order``. Nulls leave values unchanged, and unmatched keys are ignored."""
    joined_df = target.join(
        compact_updates(changes, keys, order, columns).drop("updates"),
        list(keys),
        "left",
    )
    updated_values = {name: coalesce(f"new_{name}", name) for name in columns}
    return joined_df.withColumns(updated_values).select(*target.columns)


def delete_by_key(
    target: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the rows whose key appears in ``deletes``. Null and unmatched keys are ignored."""
    return target.join(
        deletes.select(*keys).distinct(), list(keys), "left_anti"
    ).select(*target.columns)


def assign_surrogate_keys(
    batch: DataFrame, target: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive surrogate keys by ``order``, starting after the maximum in ``target``, or at 1 if empty."""
    max_key = target.select(zeroifnull(F.max(key))).scalar()
    return add_row_numbers(batch.drop(key), order, key).withColumn(
        key, col(key) + max_key
    )


def apply_defaults(batch: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add default values for columns missing from the batch. Existing columns are unchanged, including their nulls."""
    return batch.withColumns(
        {name: value for name, value in defaults.items() if name not in batch.columns}
    )
