"""Read and write collections as Extended JSON, the export format of document stores."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    trim,
    when,
)

from ledgerwind.functions.columns import Schema, named
from ledgerwind.functions.extended_json import encode_extended_json
from ledgerwind.operators.documents import parse_extended_documents
from ledgerwind.operators.joins import size_aware_join
from ledgerwind.operators.running import running_count_if, aggregate_preceding_rows
from ledgerwind.sources import files
from ledgerwind.workspace import materialize, materialize_unless, stored

# Matches text up to and including the next brace outside a string literal. JSON strings never span lines.
_UP_TO_BRACE = r'(?:[^"{}]++|"(?:[^"\\]++|\\.)*+"?)*+[{}]?'


def document_sink(
    documents: DataFrame,
    path: str,
    mode: str = "errorifexists",
    iso_dates: Collection[str] = (),
) -> None:
    """Write one document per line, encoding dates as epoch milliseconds, or as ISO strings for ``iso_dates`` fields."""
    encoded_cols = [
        encode_extended_json(named(f.name), f.dataType, f.name, iso_dates).alias(f.name)
        for f in documents.schema
    ]
    files.writer(documents.select(*encoded_cols), path, mode).option(
        "timeZone", "UTC"
    ).json(path)


def read_extended_json(
    spark: SparkSession, path: str, schema: Schema, materialized: bool = False
) -> DataFrame:
    """Read documents into ``schema``, decoding object IDs, dates and numbers.

    Each file may be JSON Lines or a single JSON array. Spark splits both on line boundaries, so neither is loaded
    whole. Any other content fails the read, so that an incomplete export is not mistaken for a complete one.

    Set ``materialized`` when reusing the result: the documents are parsed eagerly and checkpointed.
    For JSON Lines input, that pass also confirms there are no arrays, avoiding a separate scan.
    """
    if (
        materialized
        and (documents := _try_read_json_lines(spark, path, schema)) is not None
    ):
        return documents
    parsed_df = parse_extended_documents(
        _read_raw_documents(spark, path), "text", schema, "document"
    )
    parse_error = raise_error(
        concat(lit("Found something other than a JSON document in "), "file")
    )
    documents = parsed_df.select(
        coalesce("document", parse_error).alias("document")
    ).select("document.*")
    return materialize(documents) if materialized else documents


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(path).select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return lines_df.toDF("file", "block", "text").filter(col("text").rlike(r"\S"))


def _try_read_json_lines(
    spark: SparkSession, path: str, schema: Schema
) -> DataFrame | None:
    """Return materialized documents for valid JSON Lines, else ``None``. Skip parsing if input starts with ``[``."""
    if files.read_first_bytes(spark, path, 100).lstrip().startswith(b"["):
        return None
    trimmed = trim("text")
    object_text = when(trimmed.startswith("{") & trimmed.endswith("}"), trimmed).alias(
        "text"
    )
    parsed_df = parse_extended_documents(
        _read_lines(spark, path).select(object_text), "text", schema, "document"
    )
    documents = materialize_unless(
        parsed_df.select("document"), col("document").isNull()
    )
    return None if documents is None else documents.select("document.*")


def _read_raw_documents(spark: SparkSession, path: str) -> DataFrame:
    lines_df = _read_lines(spark, path)
    array_files_df = stored(
        lines_df.filter(col("text").rlike(r"^\s*\[")).select("file").distinct(),
        "array-files",
    )
    if array_files_df.isEmpty():
        return lines_df.drop("block")
    json_lines_df = size_aware_join(
        lines_df, array_files_df, ["file"], "left_anti"
    ).drop("block")
    numbered_df = lines_df.withColumn("line", monotonically_increasing_id())
    return json_lines_df.union(
        _split_array_elements(
            size_aware_join(numbered_df, array_files_df, ["file"], "left_semi")
        )
    )


def _split_array_elements(lines_df: DataFrame) -> DataFrame:
    """Return one row per array element by splitting after each brace and regrouping until the braces balance.

    Text that lacks the required leading ``[`` or comma, and is not the end of the array, becomes an empty string.
    """
    fragments = regexp_extract_all(concat("text", lit("\n")), lit(_UP_TO_BRACE), 0)
    fragments_df = lines_df.select(
        "file",
        "block",
        "line",
        posexplode(array_remove(fragments, "")).alias("place", "text"),
    )
    order_cols = ["block", "line", "place"]
    text = col("text")
    opens_object = text.endswith("{")
    closes_object = text.endswith("}")
    brace_counts_df = aggregate_preceding_rows(
        stored(fragments_df),
        ["file"],
        order_cols,
        opened=running_count_if(opens_object),
        closed=running_count_if(closes_object),
    )
    ends_element = closes_object & (col("opened") == col("closed") + 1)
    numbered_df = aggregate_preceding_rows(
        brace_counts_df, ["file"], order_cols, element=running_count_if(ends_element)
    )

    element_text = array_join(
        sort_array(collect_list(struct(*order_cols, "text")))["text"], ""
    )
    elements_df = numbered_df.groupBy("file", "element").agg(element_text.alias("text"))
    is_first = col("element") == 0
    is_array_end = when(is_first, text.rlike(r"^\s*\[\s*\]\s*$")).otherwise(
        text.rlike(r"^\s*\]\s*$")
    )
    after_bracket, after_comma = (
        regexp_extract(text, rf"(?s)^\s*{delimiter}(.*)", 1)
        for delimiter in (r"\[", ",")
    )
    return elements_df.filter(~is_array_end).select(
        "file", when(is_first, after_bracket).otherwise(after_comma).alias("text")
    )
