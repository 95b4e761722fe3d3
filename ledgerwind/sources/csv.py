"""Read and write CSV files with headers.

Commas, quotes, line breaks, leading and trailing spaces, and empty strings are preserved on a round trip.

Multiline CSV files are not splittable, so by default each file is read by a single task and large inputs are
repartitioned for downstream processing. For very large files without multiline fields, disable
``settings.CSV_LINE_BREAKS`` so that Spark can split them.

If every file's header ends in CRLF, lines may end in either CRLF or LF, and only a lone CR at the very end of a
field can be lost. Otherwise, and in streaming reads, each file's first line ending is used as its line separator
and is normalized to LF inside fields.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    first,
    left,
    length,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerwind import settings
from ledgerwind.functions.columns import Schema, as_schema, named
from ledgerwind.functions.text import NULL_MARKERS
from ledgerwind.operators.cleaning import normalize_missing, parse_columns, parse_text
from ledgerwind.operators.running import add_row_numbers_by_block
from ledgerwind.sources import files
from ledgerwind.workspace import new_folder

_DIALECT = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_INFERRED_TYPES = (LongType(), DoubleType())
_HEADER_BYTES = 1 << 16


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files, each with a header."""
    files.writer(df, path, mode).options(**_DIALECT, **_TIME_FORMATS).csv(path)


def export_temp_csv(df: DataFrame) -> str:
    """Export ``df`` unchanged to a new shared directory and return its path."""
    path = new_folder(df.sparkSession, "csv")
    write_csv(df, path)
    return path


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, trimming leading and trailing spaces from the header names.

    All files must have the same header; a mismatch fails the read instead of misaligning columns.
    """
    return _repartition_by_size(_read_with_header(spark, path), path)


def read_csv_typed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files, applying ``schema`` by position. Values that cannot be parsed become null."""
    raw_df = _read_csv(spark, path, schema=_to_string_schema(schema))
    return parse_columns(_repartition_by_size(raw_df, path), schema)


def read_csv_stream(
    spark: SparkSession, path: str, schema: Schema, **options
) -> DataFrame:
    """Stream CSV files as they arrive in a directory, parsing them like :func:`read_csv_typed`.

    A header that does not match the schema's column names and order fails the stream instead of misaligning columns.
    """
    reader = spark.readStream.schema(_to_string_schema(schema)).options(
        **_read_options(spark), enforceSchema=False, **options
    )
    return parse_columns(reader.csv(path), schema)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    date_columns: Sequence[str] = (),
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read CSV files, inferring the narrowest type that fits all values in each column.

    Unlike in Spark's schema inference, ``null_markers`` become null and do not prevent a column from being numeric.
    """
    normalized_df = normalize_missing(read_csv_strings(spark, path), null_markers)
    missing_columns = set(date_columns) - set(normalized_df.columns)
    if missing_columns:
        raise ValueError(
            f"{path} has no column named {', '.join(sorted(missing_columns))}"
        )
    column_types = {
        **_infer_types(normalized_df.drop(*date_columns)),
        **dict.fromkeys(date_columns, DateType()),
    }
    return parse_columns(
        normalized_df,
        StructType(
            [StructField(name, column_types[name]) for name in normalized_df.columns]
        ),
    )


def read_csv_with_lineage(spark: SparkSession, path: str) -> DataFrame:
    """Read fields as strings and add lineage columns, for jobs that depend on row order or the source file.

    Unless the input already has these columns, ``source_file`` is the file name and ``line_id``
    is the row number across all files, ordered by path.
    """
    df = _read_with_header(spark, path)
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    if "line_id" in df.columns:
        return _repartition_by_size(
            df.withColumn("line_id", F.col("line_id").cast("bigint")), path
        )
    numbered_df = add_row_numbers_by_block(
        df, struct("_metadata.file_path", "_metadata.file_block_start"), "line_id"
    )
    return _repartition_by_size(numbered_df, path, len(df.inputFiles()))


def _read_with_header(spark: SparkSession, path: str) -> DataFrame:
    raw_df = _read_csv(spark, path, enforceSchema=False)
    return raw_df.select(
        *[named(name).alias(name.strip(" ")) for name in raw_df.columns]
    )


def _repartition_by_size(
    df: DataFrame, path: str, file_count: int | None = None
) -> DataFrame:
    """Repartition non-splittable input to match the parallelism of a splittable read."""
    spark = df.sparkSession
    if not settings.csv_line_breaks(spark):
        return df
    num_partitions = (
        files.total_size(spark, path)
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > (file_count or len(df.inputFiles()))
        else df
    )


def _read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    reader = spark.read.options(**_read_options(spark))
    if settings.csv_line_breaks(spark) and _all_headers_end_in_crlf(spark, path):
        # If Spark auto-detected CRLF, it would normalize it to LF inside fields and merge lines ending in a bare LF.
        return _strip_carriage_returns(reader.csv(path, lineSep="\n", **options))
    return reader.csv(path, **options)


def _all_headers_end_in_crlf(spark: SparkSession, path: str) -> bool:
    """Return whether every file's header ends in CRLF.

    Checking the first file is usually enough; otherwise, fall back to a splittable scan of all files.
    """
    if not re.match(
        rb"[^\r\n]*\r\n", files.read_first_bytes(spark, path, _HEADER_BYTES)
    ):
        return False
    lines_df = spark.read.text(path, lineSep="\n")
    if len(lines_df.inputFiles()) == 1:
        return True
    first_blocks = lines_df.filter(F.col("_metadata.file_block_start") == 0).groupBy(
        "_metadata.file_path"
    )
    return (
        first_blocks.agg(first(F.col("value").rlike(r"\A[^\r]*\r\z")).alias("crlf"))
        .filter(~F.col("crlf"))
        .isEmpty()
    )


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the trailing CR from each row's last field and drop blank rows left by splitting CRLF lines on LF."""
    cols = list(map(named, df.columns))
    next_cols = [*cols[1:], lit(None)]

    def strip_trailing_cr(name: str, next_col: Column) -> Column:
        col = named(name)
        stripped = nullif(left(col, length(col) - 1), lit(""))
        return (
            when(next_col.isNull() & col.endswith("\r"), stripped)
            .otherwise(col)
            .alias(name.removesuffix("\r"))
        )

    is_blank = cols[0].eqNullSafe("\r") & coalesce(*next_cols).isNull()
    return df.filter(~is_blank).select(*map(strip_trailing_cr, df.columns, next_cols))


def _read_options(spark: SparkSession) -> dict[str, object]:
    # Spark maps unquoted empty fields to ``nullValue``, then to null. Use a sentinel because the default
    # (an empty string) would also turn quoted empty strings into null.
    return {
        **_DIALECT,
        "nullValue": "\0no value\0",
        "multiLine": settings.csv_line_breaks(spark),
    }


def _to_string_schema(schema: Schema) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in as_schema(schema).names]
    )


def _infer_types(df: DataFrame) -> dict[str, DataType]:
    def all_parse_as(name: str, data_type: DataType) -> Column:
        return bool_and(
            when(
                named(name).isNotNull(), parse_text(named(name), data_type).isNotNull()
            )
        )

    if not df.columns:
        return {}
    type_checks_df = df.agg(
        *[
            array(*[all_parse_as(name, data_type) for data_type in _INFERRED_TYPES])
            for name in df.columns
        ]
    )
    return {
        name: next(
            (
                data_type
                for data_type, is_parseable in zip(_INFERRED_TYPES, type_checks)
                if is_parseable
            ),
            StringType(),
        )
        for name, type_checks in zip(df.columns, type_checks_df.first())
    }
