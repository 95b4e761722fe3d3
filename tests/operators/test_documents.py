from datetime import UTC, datetime

from pyspark.sql.functions import col, when

from ledgerwind.operators import documents
from ledgerwind.values import create_dataframe
from tests.support import final_plan, collect_rows

SCHEMA = "n int, text string, items array<struct<label string>>"
NULL_RECORD = dict.fromkeys(["n", "text", "items"])

# The malformed and type-mismatched inputs are synthetic.
PARSE_CASES = {
    '{"n": 1, "text": "a", "items": [{"label": "b"}]}': {
        "n": 1,
        "text": "a",
        "items": [{"label": "b"}],
    },
    "\n{}\n": NULL_RECORD,
    '{"n": "1", "text": 1, "items": {}}': NULL_RECORD,
    '{"n": 1.0, "text": {"a": 1}}': NULL_RECORD,
    '{"n": 2147483648, "text": true}': NULL_RECORD,
    '{"text": "12"}': {**NULL_RECORD, "text": "12"},
    '{"text": "[x]"}': {**NULL_RECORD, "text": "[x]"},
    '{"items": [{"label": "a"}, 5]}': {**NULL_RECORD, "items": [{"label": "a"}, None]},
    '{"items": [{"label": 5}]}': {**NULL_RECORD, "items": [{"label": None}]},
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            '"a"',
            '[{"n": 1}]',
            '{"n": 1',
            '{"n": 1} x',
            '{"n": 1}}',
            "{'n': 1}",
        ]
    ),
}


def parse(spark, parser, json_strings, schema):
    parsed_df = parser(
        create_dataframe(spark, [(text,) for text in json_strings], "raw string"),
        "raw",
        schema,
        "doc",
    )
    return [doc for (doc,) in collect_rows(parsed_df.select("doc"), ordered=True)]


def test_parses_only_valid_json_objects_and_nulls_type_mismatches(spark):
    assert (
        dict(
            zip(
                PARSE_CASES,
                parse(spark, documents.parse_documents, PARSE_CASES, SCHEMA),
            )
        )
        == PARSE_CASES
    )


def test_unwraps_extended_json_without_changing_string_values(spark):
    json_strings = [
        '{"_id": {"$oid": "ab"}, "n": {"$numberLong": "-9007199254740993"}, "at": {"$date": "1970-01-01T00:00:01Z"}}',
        '{"_id": "ab", "n": { "$numberInt" : "007" }, "at": {"$date": {"$numberLong": "1000"}}}',
        r'{"n": {"$numberInt": "x"}, "at": {"$date": 1000}, "note": "{\"$numberInt\":\"7\"}"}',
    ]
    expected_ts = datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC)
    assert parse(
        spark,
        documents.parse_extended_documents,
        json_strings,
        "_id string, n long, at timestamp, note string",
    ) == [
        {"_id": "ab", "n": -(2**53) - 1, "at": expected_ts, "note": None},
        {"_id": None, "n": 7, "at": expected_ts, "note": None},
        {"_id": None, "n": None, "at": expected_ts, "note": '{"$numberInt":"7"}'},
    ]


def test_field_filters_do_not_reparse_json(spark):
    parsed_df = documents.parse_documents(
        spark.range(3), col("id").cast("string"), SCHEMA, "doc"
    )
    assert (
        final_plan(
            parsed_df.filter("doc.n > 0 AND doc.text = 'a'").select("doc.*")
        ).count("from_json")
        == 1
    )


def test_appends_different_schemas_and_flattens_to_dotted_columns(spark):
    existing_df = create_dataframe(
        spark, [(1, {"id": 5})], "doc int, patient struct<id int>"
    )
    new_df = create_dataframe(
        spark, [(2, {"name": "A"}, 6)], "doc int, patient struct<name string>, id int"
    )
    flattened_df = documents.flatten_documents(
        documents.append_documents(existing_df, new_df)
    )
    assert flattened_df.columns == ["doc", "patient.id", "patient.name", "id"]
    assert collect_rows(flattened_df) == [(1, 5, None, None), (2, None, "A", 6)]


def test_updates_only_first_eligible_match_and_creates_parent_struct(spark):
    existing_rows = [
        (1, 9, None),
        (2, 9, None),
        (3, 9, None),
        (4, 8, {"date": "May", "status": "old"}),
        (5, None, None),
    ]
    updated_df = documents.update_first_match(
        create_dataframe(
            spark,
            existing_rows,
            "doc int, key int, visit struct<date string, status string>",
        ),
        create_dataframe(
            spark,
            [(2, 9, "b"), (1, 9, "a"), (3, 8, None), (4, None, "c")],
            "at int, key int, value string",
        ),
        key="key",
        doc_id="doc",
        order="at",
        path="visit.status",
        eligible=col("doc") > 1,
    )
    assert collect_rows(updated_df.drop("key")) == [
        (1, None, False),
        (2, {"date": None, "status": "b"}, True),
        (3, None, False),
        (4, {"date": "May", "status": None}, True),
        (5, None, False),
    ]


def test_each_delete_removes_one_document_when_key_spans_partitions(spark, as_if_large):
    existing_df = spark.range(200).withColumn(
        "key", when(col("id") < 198, 1).when(col("id") == 198, 2)
    )
    deletes_df = create_dataframe(
        spark, [(1,)] * 150 + [(2,), (2,), (3,), (None,)], "key int"
    )
    remaining_df = documents.delete_first_match(
        existing_df, deletes_df, key="key", doc_id="id"
    )
    assert [doc_id for doc_id, _ in collect_rows(remaining_df)] == [
        *range(150, 198),
        199,
    ]


def test_unwraps_extended_json_numbers_once_per_row(spark):
    json_expr = (
        """IF(id = 0, NULL, concat('{"n": {"$numberLong": "', id, '"}}')) AS text"""
    )
    parsed_df = documents.parse_extended_documents(
        spark.range(3).selectExpr(json_expr), "text", "n long", "document"
    )
    assert final_plan(parsed_df).count("Int|Long|Double") == 1
    assert parsed_df.columns == ["text", "document"]
    assert collect_rows(parsed_df.select("document")) == [
        ({"n": 1},),
        ({"n": 2},),
        (None,),
    ]
