import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from ledgerwind.sources.extended_json import read_extended_json, document_sink
from ledgerwind.values import create_dataframe
from tests.support import collect_rows

SCHEMA = "_id string, seen timestamp, visits array<struct<count int, at timestamp>>, speed double"
TIMESTAMP = datetime(1970, 1, 1, 0, 0, 2, 5000, tzinfo=UTC)
ROW = ("ab12", TIMESTAMP, [{"count": 3, "at": TIMESTAMP}], 2.5)
DOCUMENT = {
    "_id": {"$oid": "ab12"},
    "seen": {"$date": "1970-01-01T00:00:02.005Z"},
    "visits": [
        {"count": {"$numberInt": "3"}, "at": {"$date": {"$numberLong": "2005"}}}
    ],
    "speed": 2.5,
}


def test_documents_round_trip_with_type_wrappers(spark, tmp_path):
    rows = [ROW, (None,) * 4]
    document_sink(
        create_dataframe(spark, rows, SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        iso_dates=["seen"],
    )
    [output_file] = (tmp_path / "out").glob("*.json")
    assert [json.loads(line) for line in output_file.read_text().splitlines()] == [
        DOCUMENT,
        {},
    ]
    assert (
        collect_rows(read_extended_json(spark, str(tmp_path / "out"), SCHEMA)) == rows
    )


def test_reads_json_lines_and_arrays_from_same_directory(spark, tmp_path):
    (tmp_path / "lines.json").write_text(
        f"{json.dumps(DOCUMENT)}\n\n{json.dumps(DOCUMENT)}\n"
    )
    (tmp_path / "pretty array.json").write_text(json.dumps([DOCUMENT] * 3, indent=2))
    (tmp_path / "compact.json").write_text(json.dumps([DOCUMENT] * 4))
    (tmp_path / "empty.json").write_text("[]")
    assert collect_rows(read_extended_json(spark, str(tmp_path), SCHEMA)) == [ROW] * 9


def test_read_fails_on_truncated_export(spark, tmp_path):
    # The corrupt input is synthetic.
    (tmp_path / "lines.json").write_text(json.dumps(DOCUMENT)[:-9])
    with pytest.raises(SparkRuntimeException, match="lines.json"):
        read_extended_json(spark, str(tmp_path), SCHEMA).collect()


def test_single_array_is_split_into_multiple_partitions(
    spark, as_if_large, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    object_ids = [f'{number:02} }} ], {{ " \\' for number in range(40)] + [
        "long " * 50_000 + "\n" * 20_000
    ]
    documents = [{**DOCUMENT, "_id": {"$oid": object_id}} for object_id in object_ids]
    (tmp_path / "array.json").write_text(json.dumps(documents, indent=1))
    df = read_extended_json(spark, str(tmp_path), SCHEMA)
    assert collect_rows(df) == [(object_id, *ROW[1:]) for object_id in object_ids]
    assert df.select(spark_partition_id()).distinct().count() > 4


# The corrupt inputs are synthetic.
@pytest.mark.parametrize(
    "text", ["[{},\n{}", '[{},\n{"speed":', "[{}\n{}]", "[{}, 7]", "[{}]\n{}"]
)
def test_read_fails_on_malformed_array(spark, tmp_path, text):
    (tmp_path / "array.json").write_text(text)
    with pytest.raises(SparkRuntimeException, match="array.json"):
        read_extended_json(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize(
    "texts, count",
    [
        ([""], 0),
        (["DOC\n\n DOC \r\n", "DOC"], 3),
        (["DOC\n\tDOC\t"], 2),
        (["[DOC,\nDOC]", "DOC"], 3),
        (["DOC", "[\nDOC, DOC\n,\nDOC\n]", "[]"], 4),
    ],
)
def test_materialized_scan_reads_all_documents_in_any_layout(
    spark, tmp_path, texts, count
):
    for index, text in enumerate(texts):
        (tmp_path / f"file {index}.json").write_text(
            text.replace("DOC", json.dumps(DOCUMENT))
        )
    assert (
        collect_rows(
            read_extended_json(spark, str(tmp_path), SCHEMA, materialized=True)
        )
        == [ROW] * count
    )


# The corrupt inputs are synthetic.
@pytest.mark.parametrize("text", ['{}\n{"speed":', "{}\n{} {}", "{}\nnull", "{}\n[{}]"])
def test_materialized_scan_fails_on_malformed_input(spark, tmp_path, text):
    (tmp_path / "damaged.json").write_text(text)
    with pytest.raises(SparkRuntimeException, match="damaged.json"):
        read_extended_json(spark, str(tmp_path), SCHEMA, materialized=True)
