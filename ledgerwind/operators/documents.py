"""Operators for parsing, querying and updating collections of nested documents."""

import functools
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    max_by,
    regexp_extract,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from ledgerwind.functions.columns import (
    ColumnOrName,
    Schema,
    as_column,
    as_schema,
    named,
)
from ledgerwind.functions.extended_json import (
    normalize_extended_json,
    decode_extended_json,
    get_wire_type,
)
from ledgerwind.functions.json import from_variant, has_ambiguous_string
from ledgerwind.operators.cleaning import compute_once
from ledgerwind.operators.joins import find_hot_keys, lookup_join, semi_join
from ledgerwind.operators.running import add_row_numbers
from ledgerwind.workspace import materialize

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_END_SENTINEL_FIELD = f"closed_{uuid.uuid4().hex}"


def parse_documents(
    rows: DataFrame, text: ColumnOrName, schema: Schema, into: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``into``, which is null unless the text is exactly one JSON object.

    Missing and mistyped fields are null, and duplicate keys take the last value; the session is configured to parse
    variants the same way. Valid documents are parsed once; only corrupt or ambiguous ones are reparsed.
    """
    schema = as_schema(schema)
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # Spark stops parsing at the first complete value, so wrap the text in an envelope to detect trailing content.
    # There is none if the envelope's second and last field is the sentinel, whose random name the input cannot forge.
    wrapped_json = concat(
        lit('{"content":'), text, lit(f',"{_END_SENTINEL_FIELD}":true}}')
    )
    envelope_type = (
        StructType()
        .add("content", schema)
        .add(_END_SENTINEL_FIELD, "boolean")
        .add("flawed", "string")
    )
    rows = compute_once(
        rows, _envelope=from_json(wrapped_json, envelope_type, _STRICT_JSON_OPTIONS)
    )

    content, sentinel, corrupt_record = (
        col("_envelope")[name] for name in envelope_type.names
    )
    # A single-element ``transform`` binds the variant to a lambda variable, so it is not reparsed for each field.
    reparsed = transform(
        array(try_parse_json(text)), lambda variant: from_variant(variant, schema)
    )[0]
    document = when(
        corrupt_record.isNotNull() | has_ambiguous_string(content, schema), reparsed
    ).otherwise(content)
    is_single_value = sentinel & (array_size(json_object_keys(wrapped_json)) == 2)
    return compute_once(rows, **{into: when(is_single_value, document)}).drop(
        "_envelope"
    )


def parse_extended_documents(
    rows: DataFrame, text: ColumnOrName, schema: Schema, into: str
) -> DataFrame:
    """Parse Extended JSON like :func:`parse_documents`, unwrapping object IDs, dates and numbers."""
    schema = as_schema(schema)
    # Pass a named column: the parser references its input several times and would duplicate an inline expression.
    normalized_df = rows.withColumn(
        "_simplified", normalize_extended_json(as_column(text), schema)
    )
    parsed_df = parse_documents(
        normalized_df, "_simplified", get_wire_type(schema), into
    ).drop("_simplified")
    return parsed_df.withColumn(into, decode_extended_json(col(into), schema))


def flatten_documents(documents: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path."""

    def iter_leaf_columns(
        value: Column, data_type: DataType, path: str
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_columns(
                    value[field.name], field.dataType, path + separator + field.name
                )
        else:
            yield value.alias(path)

    return documents.select(
        *[
            leaf
            for f in documents.schema
            for leaf in iter_leaf_columns(named(f.name), f.dataType, f.name)
        ]
    )


def explode_document_leaves(
    documents: DataFrame, key: str, document_column: str
) -> DataFrame:
    """Explode arbitrary variant documents into one row per leaf, with its ``key``, dotted ``path``, ``kind`` and value.

    Extended JSON object IDs and integers count as leaves, as do empty objects and arrays. Each pass expands one
    level of nesting.
    """
    value = col("value")
    fields = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    indexed_items = transform(
        items,
        lambda item, i: struct(i.cast("string").alias("key"), item.alias("value")),
    )
    children = coalesce(map_entries(fields), indexed_items)
    variant_type = col("shape")

    def unwrap_string(*wrapper_keys: str) -> Column:
        entry = when(array_size("children") == 1, get("children", 0))
        return when(
            entry.key.isin(*wrapper_keys)
            & (schema_of_variant(entry.value) == "STRING"),
            entry.value.cast("string"),
        )

    digits = regexp_extract(
        unwrap_string("$numberInt", "$numberLong"), r"^-?[0-9]+\z", 0
    )
    integer = when(variant_type == "BIGINT", value.try_cast("bigint")).otherwise(
        digits.try_cast("bigint")
    )
    text = when(variant_type.isin("STRING", "BOOLEAN"), value.cast("string")).otherwise(
        unwrap_string("$oid")
    )
    number = when(variant_type.rlike("^(DECIMAL|DOUBLE)"), value.try_cast("double"))
    kind_conditions = {
        "text": variant_type == "STRING",
        "boolean": variant_type == "BOOLEAN",
        "null": variant_type == "VOID",
        "object_id": col("text_value").isNotNull(),
        "integer": col("integer_value").isNotNull(),
        "number": col("number_value").isNotNull(),
        "empty": array_size("children") == 0,
    }
    value_columns = {
        "text_value": text,
        "integer_value": integer,
        "number_value": number,
    }

    roots_df = documents.select(
        key, lit(None).cast("string").alias("path"), col(document_column).alias("value")
    )
    branches_df = roots_df.withColumn("children", children)
    leaf_dfs = []
    while not leaf_dfs or not branches_df.isEmpty():
        level_df = branches_df.select(key, "path", explode("children").alias("child"))
        level_df = level_df.select(
            key, concat_ws(".", "path", "child.key").alias("path"), "child.value"
        )
        level_df = level_df.withColumns(
            {"children": children, "shape": schema_of_variant(value)}
        ).withColumns(value_columns)
        kind = coalesce(
            *[when(condition, name) for name, condition in kind_conditions.items()]
        ).alias("kind")
        level_df = materialize(
            level_df.select(key, "path", kind, *value_columns, "children")
        )
        branches_df = level_df.filter(col("kind").isNull())
        leaf_dfs.append(level_df.filter(col("kind").isNotNull()).drop("children"))
    return functools.reduce(DataFrame.union, leaf_dfs)


def append_documents(collection: DataFrame, batch: DataFrame) -> DataFrame:
    """Append documents of any schema without deduplicating. Missing fields, including nested ones, become null."""
    return collection.unionByName(batch, allowMissingColumns=True)


def match_any_path(
    documents: DataFrame, lookup_df: DataFrame, key: str, paths: Mapping[str, str]
) -> DataFrame:
    """Return each document once per distinct ``key`` value in ``lookup_df`` that it contains at any of ``paths``.

    Adds the value as ``matched_value`` and the labels of the matching paths as ``matched_paths``.
    """
    path_value = explode(array_distinct(array(*paths.values())))
    candidates_df = documents.withColumn("matched_value", path_value).filter(
        col("matched_value").isNotNull()
    )
    matched_df = semi_join(
        candidates_df,
        lookup_df.select(col(key).alias("matched_value")),
        ["matched_value"],
    )
    labels = [
        when(col(path) == col("matched_value"), label) for label, path in paths.items()
    ]
    return matched_df.withColumn("matched_paths", array_compact(array(*labels)))


def set_field(
    documents: DataFrame, updates: DataFrame, doc_id: str, path: str
) -> DataFrame:
    """Set ``path`` to ``value`` in the documents listed in ``updates``, creating missing parent structs.

    ``updates`` must have one row per ``doc_id``. The added ``updated`` column flags the matched documents.
    """

    def set_nested_value(
        current: Column, data_type: DataType, path_parts: list[str]
    ) -> Column:
        if not path_parts:
            return col("_value").cast(data_type)
        empty_struct = struct(
            *[lit(None).cast(field.dataType).alias(field.name) for field in data_type]
        )
        child_value = set_nested_value(
            current[path_parts[0]], data_type[path_parts[0]].dataType, path_parts[1:]
        )
        return coalesce(current, empty_struct).withField(path_parts[0], child_value)

    root, *path_parts = path.split(".")
    updated_root = set_nested_value(
        col(root), documents.schema[root].dataType, path_parts
    )
    values_df = updates.select(
        doc_id, col("value").alias("_value"), lit(True).alias("updated")
    )
    joined_df = documents.join(values_df, doc_id, "left").withColumn(
        "updated", col("updated").isNotNull()
    )
    return joined_df.withColumn(
        root, when(col("updated"), updated_root).otherwise(col(root))
    ).drop("_value")


def update_first_match(
    documents: DataFrame,
    changes: DataFrame,
    *,
    key: str,
    doc_id: str,
    order: str,
    path: str,
    eligible: Column,
) -> DataFrame:
    """For each change, set ``path`` to its ``value`` in the first ``eligible`` document with a matching ``key``.

    Documents are ordered by the unique ``doc_id`` and changes by ``order``, so the latest change takes precedence.
    """
    first_matches_df = (
        documents.filter(eligible).groupBy(key).agg(F.min(doc_id).alias(doc_id))
    )
    latest_values_df = changes.groupBy(key).agg(max_by("value", order).alias("value"))
    return set_field(
        documents, first_matches_df.join(latest_values_df, key), doc_id, path
    )


def delete_first_match(
    documents: DataFrame, deletes: DataFrame, *, key: str, doc_id: str
) -> DataFrame:
    """Remove one document with a matching ``key`` per row in ``deletes``, in order of the unique ``doc_id``.

    ``documents`` is scanned more than once.
    """
    delete_counts_df = deletes.groupBy(key).agg(count("*").alias("_quota"))
    keys_df = documents.select(doc_id, key).dropna()
    candidates_df = materialize(
        lookup_join(
            keys_df,
            delete_counts_df,
            [key],
            "inner",
            hot_keys=find_hot_keys(keys_df, [key]),
        )
    )
    to_delete_df = add_row_numbers(candidates_df, [doc_id], "_turn", keys=[key]).filter(
        col("_turn") <= col("_quota")
    )
    return documents.join(to_delete_df.select(doc_id), doc_id, "left_anti")
