"""Helpers for streaming files from a landing folder and processing them in micro-batches."""

import functools
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.columns import Schema
from ledgerwind.sources import files

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an ``interval`` such as ``"30 minutes"``, the query runs until stopped; otherwise it processes all
    available files and terminates. ``files_per_batch`` limits the size of a micro-batch, oldest files first.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def source_options(self) -> dict[str, int]:
        """Return the reader options for a file stream source."""
        return (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )


def read_landing(
    spark: SparkSession, landing: str, schema: Schema, trigger_config: Pace
) -> DataFrame:
    """Read the Parquet files arriving in ``landing`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .options(**trigger_config.source_options())
        .parquet(landing)
    )


@contextmanager
def state_spread_over(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Set the state partition count for queries started in this context, unless their checkpoint already fixes it.

    Spark takes the count from the shuffle partition setting, which is sized for full tables. Streaming state is
    much smaller, and every state partition is checkpointed after every batch.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, partitions or original_partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    target: str,
    name: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, label)`` per micro-batch. Replayed batches keep their label.

    The query fails if its checkpoint has been replaced, since it would reprocess files already loaded into ``target``.
    """
    checkpoint_dir = f"{target}/_checkpoints/{name}"
    get_query_id = functools.cache(
        lambda: _register_query_id(
            stream_df.sparkSession, checkpoint_dir, f"{target}/_streams/{name}"
        )
    )
    writer = (
        stream_df.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}")
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, f"{name}-{get_query_id()[:8]}-{batch_id}"
            )
        )
    )
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).start()


def _register_query_id(
    spark: SparkSession, checkpoint_dir: str, registry_dir: str
) -> str:
    """Return the checkpoint's query ID. Record it in ``registry_dir`` on first use and raise if it later changes."""
    query_id = json.loads(files.read_text(spark, f"{checkpoint_dir}/metadata"))["id"]
    marker_paths = files.glob(spark, f"{registry_dir}/*")
    if not marker_paths:
        files.make_file(spark, f"{registry_dir}/{query_id}")
    elif not marker_paths[0].endswith(query_id):
        raise RuntimeError(
            f"The checkpoint {checkpoint_dir} is not the one that built this table. Restore it, or use a new target. "
            f"If the landing folder holds only files that were never loaded, remove {registry_dir} to carry on."
        )
    return query_id
