"""Parquet tables that persist between job runs. Each table supports one writer at a time.

Partitioned writes are rebalanced: Spark coalesces a small partition into one file and splits a large one across tasks.
"""

import bisect
import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from ledgerwind.functions.columns import Schema, as_schema
from ledgerwind.operators.changes import absent_rows
from ledgerwind.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from ledgerwind.sources import files
from ledgerwind.values import empty_dataframe
from ledgerwind.workspace import cached

# Consecutive IDs share a partition. Range numbers wrap around to cap the partition count when IDs are sparse.
IDS_PER_RANGE, MAX_RANGES = 1 << 20, 1024
_RANGE_COLUMN = "id_range"


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``rows`` as the entire table at ``path`` and read it back."""
    files.writer(rows, path, mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with a declared schema, created on first use.

    It can be partitioned either by a column or by ranges of the integer SQL expression ``ranged_by``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None
    ranged_by: str | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        folders = self._folders(partitions)
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.select(*as_schema(self.schema).names)

    def append(self, rows: DataFrame) -> None:
        """Cast ``rows`` to the table schema and append them."""
        rows = rows.select(
            *[col(f.name).cast(f.dataType) for f in as_schema(self.schema)]
        )
        if self._partition:
            rows = self._with_partition(rows).hint("rebalance", self._partition)
        files.writer(rows, self.path, "append").parquet(
            self.path, partitionBy=self._partition
        )

    def insert_if_absent(
        self, batch_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        """Insert the batch's first row by ``order`` for each key that is not already in the table.

        This is idempotent, even after a partial write. A row's key must determine its partition.
        ``batch_df`` is evaluated more than once.
        """
        self.append(
            absent_rows(
                self._rows_that_may_collide(batch_df, keys), batch_df, keys, order
            )
        )

    def seed(self, seed_df: DataFrame) -> DataFrame:
        """Insert missing rows from a small DataFrame, keyed on its first column, and return the full table."""
        missing_df = seed_df.join(self.read(), seed_df.columns[0], "left_anti")
        if not missing_df.isEmpty():
            self.append(missing_df.coalesce(1))
        return broadcast_if_small(self.read())

    @property
    def _partition(self) -> str | None:
        return _RANGE_COLUMN if self.ranged_by else self.partition_by

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if not self.ranged_by:
            return rows
        range_index = zeroifnull(
            call_function("div", expr(self.ranged_by), lit(IDS_PER_RANGE))
        )
        return rows.withColumn(_RANGE_COLUMN, pmod(range_index, MAX_RANGES))

    def _folders(self, partitions: Collection[str] | None) -> list[str]:
        if not self._partition:
            return files.glob(self.spark, self.path)
        _check_table_layout(self.spark, self.path, "part-*")
        partition_glob = "*" if partitions is None else "{" + ",".join(partitions) + "}"
        return files.glob(self.spark, f"{self.path}/{self._partition}={partition_glob}")

    def _rows_that_may_collide(
        self, batch_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read existing rows pruned to the batch's partitions and key range, or to its exact keys if it is small."""
        if not files.exists(self.spark, self.path):
            return self.read()
        first_key = col(keys[0])
        partition_col = col(self._partition) if self._partition else lit(None)
        row_count, min_key, max_key, partitions = (
            self._with_partition(batch_df)
            .agg(
                count("*"),
                F.min(first_key),
                F.max(first_key),
                collect_set(partition_col.cast("string")),
            )
            .first()
        )
        candidates_df = self.read(partitions).filter(
            first_key.between(min_key, max_key) | first_key.isNull()
        )
        if row_count > MAX_BROADCAST_ROWS:
            return candidates_df
        return lookup_join(
            candidates_df,
            broadcast(batch_df.select(*keys)),
            keys,
            "left_semi",
            nulls_match=True,
        )


class Commit(NamedTuple):
    """A committed write: its ``version``, each partition's ``current`` version, and writer metadata in ``notes``."""

    number: int
    version: str
    current: Mapping[str, str]
    notes: Mapping[str, int]


@dataclass(frozen=True)
class VersionedTable:
    """A partitioned Parquet table with atomic overwrites of one or more partitions.

    Each write creates new ``<partition>=<value>/version=<version>`` folders, then publishes ``_commits/<number>``,
    a manifest of every partition's version. Readers need only the latest commit, so they never see a partial write
    or list the history. A write may carry a ``label`` as an idempotency key, such as a streaming batch ID;
    repeating a labelled write is a no-op.

    ``open_schema`` enables schema evolution, preserving columns beyond the declared ones. ``compression`` overrides
    the session's Parquet codec.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str
    open_schema: bool = False
    compression: str | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        folders = [
            folder
            for value, folder in self.folders().items()
            if partitions is None or value in partitions
        ]
        empty_df = empty_dataframe(self.spark, self.schema)
        if not folders:
            return empty_df
        reader = self.spark.read.option("basePath", self.path)
        reader = (
            reader.option("mergeSchema", True)
            if self.open_schema
            else reader.schema(self.schema)
        )
        return empty_df.unionByName(
            reader.parquet(*folders).drop("version"), allowMissingColumns=True
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions_to_clear: Collection[str] = (),
        label: str = "",
    ) -> None:
        """Overwrite the partitions present in ``rows``, plus ``partitions_to_clear`` even if they get no new rows."""
        self._commit(
            rows.hint("rebalance", self.partition_by), partitions_to_clear, label, {}
        )

    def set_partition(
        self,
        value: int,
        rows: DataFrame,
        partitions_to_clear: Collection[str] = (),
        label: str = "",
        **notes: int,
    ) -> None:
        """Overwrite partition ``value`` with ``rows`` and record ``notes`` in the same commit."""
        self._commit(
            rows.withColumn(self.partition_by, lit(value)),
            {str(value), *partitions_to_clear},
            label,
            notes,
        )

    def add_partition(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new partition, using the commit number as the partition value."""
        self.set_partition(self.last_commit().number + 1, rows)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, batch_df)``, without reading any others."""
        if self.has_label(label):
            return
        with cached(batch_df):
            affected_partitions = get_partition_values(batch_df, self.partition_by)
            if affected_partitions:
                self.replace_partitions(
                    merge_fn(self.read(affected_partitions), batch_df),
                    affected_partitions,
                    label,
                )

    def folders(self) -> dict[str, str]:
        """Map each partition value to the folder of its current version."""
        return {
            value: self._folder(value, version)
            for value, version in self.last_commit().current.items()
        }

    def last_commit(self) -> Commit:
        """Return the latest commit, or commit 0 if none exists. Numbering has no gaps, allowing a binary search."""
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        commit_number = (
            bisect.bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=lambda n: not self._is_committed(n),
            )
            - 1
        )
        if commit_number:
            return self._read_commit(commit_number)
        _check_table_layout(self.spark, self.path, "_commits/*_*")
        return Commit(0, "", {}, {})

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        if not re.fullmatch(r"[A-Za-z0-9-]*", label):
            raise ValueError(
                f"A label may only have letters, digits and hyphens: {label!r}"
            )
        for marker_path in (
            files.glob(self.spark, f"{self.path}/_labels/{label}/*") if label else []
        ):
            version = marker_path.rpartition("/")[2]
            commit_number = int(version.partition("_")[0])
            if (
                self._is_committed(commit_number)
                and self._read_commit(commit_number).version == version
            ):
                return True
        return False

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which a retention job may delete while no writer is active."""
        current_versions = self.last_commit().current.items()
        return [
            folder
            for folder in files.glob(self.spark, self._folder("*", "*"))
            if _parse_partition_path(folder) not in current_versions
        ]

    def _commit(
        self,
        rows: DataFrame,
        partitions_to_clear: Collection[str],
        label: str,
        notes: Mapping[str, int],
    ) -> None:
        if self.has_label(label):
            return
        previous_commit = self.last_commit()
        commit_number = previous_commit.number + 1
        # The random suffix isolates the files of an interrupted attempt from those of its retry.
        version = f"{commit_number:012d}_{uuid.uuid4().hex[:12]}"
        writer = files.writer(
            rows.withColumn("version", lit(version)), self.path, "append"
        )
        writer.parquet(
            self.path,
            partitionBy=[self.partition_by, "version"],
            compression=self.compression,
        )

        current_versions = {
            value: existing_version
            for value, existing_version in previous_commit.current.items()
            if value not in partitions_to_clear
        }
        current_versions.update(
            map(
                _parse_partition_path,
                files.glob(self.spark, self._folder("*", version)),
            )
        )
        if label:
            files.make_file(self.spark, f"{self.path}/_labels/{label}/{version}")
        commit = Commit(
            commit_number, version, current_versions, {**previous_commit.notes, **notes}
        )
        files.publish_file(
            self.spark,
            f"{self.path}/_commits/{commit_number}",
            json.dumps(commit._asdict()).encode(),
        )

    def _folder(self, value: str, version: str) -> str:
        return f"{self.path}/{self.partition_by}={value}/version={version}"

    def _is_committed(self, commit_number: int) -> bool:
        return files.exists(self.spark, f"{self.path}/_commits/{commit_number}")

    def _read_commit(self, commit_number: int) -> Commit:
        return Commit(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/_commits/{commit_number}")
            )
        )


def content_fingerprint(rows: DataFrame) -> str:
    """Return a content hash for use as a write label, independent of row order and file layout."""
    row_count, hash_sum = rows.agg(
        count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20,0)"))
    ).first()
    return f"rows-{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def get_partition_values(rows: DataFrame, partition_col: str) -> list[str]:
    """Collect the distinct partition values in ``rows``. Tables are partitioned by date, so the result is small."""
    return [
        row[0]
        for row in rows.select(partition_col)
        .distinct()
        .select(col(partition_col).cast("string"))
        .collect()
    ]


def _parse_partition_path(folder: str) -> tuple[str, ...]:
    """Extract the partition value and version from a folder path."""
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[-2:])


def _check_table_layout(spark: SparkSession, path: str, incompatible_glob: str) -> None:
    """Rows that are stored in another layout would be overlooked, and then loaded a second time."""
    if files.exists(spark, f"{path}/{incompatible_glob}"):
        raise ValueError(
            f"The table at {path} has another layout than this job writes; load into a new target"
        )
