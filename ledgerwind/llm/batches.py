"""Helpers for running vectorized code in Spark tasks with bounded memory.

Arrow batches are sliced by byte size, so a task's memory use is a small multiple of the slice size or of its
longest text, whichever is larger. A default byte limit per batch is applied if the session does not set one.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from ledgerwind.functions.columns import ColumnOrName, as_column
from ledgerwind.workspace import ship_library

SLICE_SIZE = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size to limit JVM and Python memory use."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array into slices of about ``size`` bytes or elements, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy()) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string array to a list of UTF-8 byte strings, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    values: ColumnOrName,
    return_type: str,
    size: int = SLICE_SIZE,
    streamed: bool = False,
) -> Column:
    """Apply ``function`` to a string or array column as an Arrow UDF, one slice at a time.

    Set ``streamed`` to also return results per slice when the output is much larger than the input. A streamed
    UDF needs a dedicated Python worker, whereas other UDFs share one.
    """
    prepare_workers(SparkSession.active())

    def iterator_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(batch[row_slice])
            for batch in _iter_with_memory_release(batches)
            for row_slice in iter_slices(batch, size)
        )

    def scalar_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(iterator_udf(iter([batch]))))

    # Mark as nondeterministic, or Catalyst would inline the UDF into every filter on its result and run it twice.
    return arrow_udf(
        iterator_udf if streamed else scalar_udf, return_type
    ).asNondeterministic()(values)


def map_texts(
    function: Callable[[list[bytes]], pa.Array],
    text_col: ColumnOrName,
    return_type: str,
    **options,
) -> Column:
    """Like :func:`map_slices`, but pass ``function`` lists of UTF-8 byte strings, treating nulls as empty."""
    return map_slices(
        lambda texts: function(to_utf8_bytes(texts)),
        as_column(text_col).cast("string"),
        return_type,
        **options,
    )


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: function(_iter_with_memory_release(batches)), schema
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[np.ndarray]:
    """Rebatch integer columns into matrices of about ``size`` rows. Input must be sorted by the first column.

    Each matrix has shape ``(columns, rows)``. Rows with the same key in the first column stay in the same matrix.
    """
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        row_count += batch.num_rows
        if row_count >= size:
            columns = np.hstack(buffer)
            last_group_start = np.searchsorted(columns[0], columns[0, -1])
            if last_group_start:
                yield columns[:, :last_group_start]
            buffer = [columns[:, last_group_start:]]
            row_count = row_count - last_group_start
    if row_count:
        yield np.hstack(buffer)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, overwriting any column with the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_with_memory_release[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Release unused memory to the OS after each batch. Reused workers would otherwise stay at peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
