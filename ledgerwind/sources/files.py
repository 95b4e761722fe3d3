"""File system helpers that work with any path or URI Spark can read."""

import contextlib
import secrets
import urllib.parse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".part-", "._SUCCESS")


def writer(rows: DataFrame, path: str, mode: str) -> DataFrameWriter:
    """Return a writer for ``path`` in the given save mode that is safe to retry after a killed run."""
    if mode == "overwrite":
        _check_safe_to_overwrite(rows.sparkSession, path)
    # Randomize the attempt ID, which is otherwise always 0. Hadoop stages task files under it and commits
    # everything it finds there, including files left by a run that was killed before it could clean up.
    return rows.write.mode(mode).option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return bool(glob(spark, pattern))


def has_data(spark: SparkSession, pattern: str) -> bool:
    """Return whether Spark finds any input files at a path or glob pattern."""
    return exists(spark, pattern) and bool(spark.read.text(pattern).inputFiles())


def total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or []
    )


def read_text(spark: SparkSession, address: str) -> str:
    """Read a small file into a string."""
    fs, path = _get_fs_and_path(spark, address)
    with contextlib.closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_bytes(spark: SparkSession, pattern: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of the first Spark input file at a path or glob pattern."""
    input_files = (
        spark.read.text(pattern).inputFiles() if exists(spark, pattern) else []
    )
    if not input_files:
        return b""
    fs, path = _get_fs_and_path(spark, urllib.parse.unquote(min(input_files)))
    with contextlib.closing(fs.open(path)) as stream:
        return bytes(stream.readNBytes(count))


def make_file(spark: SparkSession, address: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, address)
    with contextlib.closing(fs.create(path, False)) as stream:
        stream.write(content)


def publish_file(spark: SparkSession, address: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{address}.{secrets.token_hex(6)}.draft"
    make_file(spark, temp_path, content)
    fs, path = _get_fs_and_path(spark, address)
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, temp_path)[1], path):
        raise FileExistsError(f"{address} was written by another job")


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains non-Spark output, since overwriting a mistyped path would delete unrelated files."""
    fs, directory = _get_fs_and_path(spark, path)
    for status in fs.listStatus(directory) if fs.exists(directory) else []:
        name = status.getPath().getName()
        if not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"Not overwriting {path}: {name} is not part of an earlier output"
            )


def _get_fs_and_path(spark: SparkSession, address: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(address)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
