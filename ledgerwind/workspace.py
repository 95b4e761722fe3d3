"""Job execution helpers for checkpointing, caching, code distribution and concurrency.

Intermediate data is written to storage shared by all executors, so it survives executor loss.
"""

import functools
import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if

from ledgerwind.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder().name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that multiple steps can reuse the result."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_unless(rows: DataFrame, reject_condition: Column) -> DataFrame | None:
    """Like :func:`materialize`, but return ``None`` if any row matches ``reject_condition`` (checked in the same pass)."""
    observed_df = rows.observe("unwanted", count_if(reject_condition))
    materialized_df = materialize(observed_df)
    # An ``Observation`` would make the session unserializable, and some MLlib models send it to their tasks.
    match_count = (
        observed_df._jdf.queryExecution().observedMetrics().apply("unwanted").getLong(0)
    )
    return None if match_count else materialized_df


def stored(rows: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write ``rows`` as Parquet in the shared directory and read the result back.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and gives the planner accurate size statistics.
    """
    path = new_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    This suits micro-batches: their lineage is short, and a long-running stream must not accumulate temporary files.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    # If the library was loaded from an archive, it has already been distributed via --py-files.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_path = f"{new_folder(spark, package_dir.name)}.zip"
    files.make_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.glob(spark, archive_path)[0])
    _contexts_with_library.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ledgerwind-", ignore_cleanup_errors=True)
