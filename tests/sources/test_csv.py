import random
from datetime import UTC, date, datetime

import pytest

from ledgerwind import settings
from ledgerwind.sources import csv
from ledgerwind.values import create_dataframe
from tests.awkward_tables import INFINITY, STRINGS
from tests.support import final_plan, collect_rows


def test_round_trip_preserves_edge_case_values(spark):
    typed_values = (
        2**63 - 1,
        -INFINITY,
        0.1 + 0.2,
        date(1500, 1, 2),
        datetime(2025, 11, 2, 9, 30, 0, 1, tzinfo=UTC),
    )
    df = create_dataframe(
        spark,
        [(text, *typed_values, datetime(2025, 3, 9, 2, 30)) for text in STRINGS]
        + [(None,) * 7],
        "name string, n bigint, low double, sum double, day date, instant timestamp, clock timestamp_ntz",
    )
    assert collect_rows(
        csv.read_csv_typed(spark, csv.export_temp_csv(df), df.schema)
    ) == collect_rows(df)


def test_round_trip_preserves_special_characters(spark):
    rng, characters = random.Random(1), '"",\\\n\r\t\0\ufeff #a'
    rows = [
        tuple("".join(rng.choices(characters, k=rng.randrange(6))) for _ in "ab")
        for _ in range(5000)
    ]
    path = csv.export_temp_csv(
        create_dataframe(spark, rows, "first string, last string")
    )
    assert collect_rows(csv.read_csv_strings(spark, path)) == sorted(rows)


def test_keeps_rows_with_malformed_values_or_wrong_field_count(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'any,old,header\nx,"1,204",2.5\ny,7\nz,8,oops,extra\n'
    )
    typed_df = csv.read_csv_typed(
        spark, str(tmp_path), "app string, reviews bigint, rating double"
    )
    assert collect_rows(typed_df) == [("x", None, 2.5), ("y", 7, None), ("z", 8, None)]


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,pay,joined,team ,blank\n1,5,2024-02-29,7,\nNA,2.5,2023-02-29, x,NaN\n"
    )
    inferred_df = csv.read_csv_inferred(spark, str(tmp_path), date_columns=["joined"])
    assert (
        inferred_df.schema.simpleString()
        == "struct<id:bigint,pay:double,joined:date,team:string,blank:string>"
    )
    assert collect_rows(inferred_df) == [
        (1, 5.0, date(2024, 2, 29), "7", None),
        (None, 2.5, None, " x", None),
    ]
    with pytest.raises(ValueError, match="left"):
        csv.read_csv_inferred(spark, str(tmp_path), date_columns=["left"])


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'id,name\r\n1,"a\r\nb"\r\n2,c\r\n'.encode("utf-8-sig")
    )
    df = csv.read_csv_strings(spark, str(tmp_path))
    assert (df.columns, collect_rows(df)) == (
        ["id", "name"],
        [("1", "a\r\nb"), ("2", "c")],
    )


def test_preserves_embedded_line_breaks_in_crlf_file(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', ",", "\r\n", "\n", "\ra", " ", "a"]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "ab")
        for _ in range(5000)
    ]

    def quote_field(text):
        return text if text.isalpha() else '"' + text.replace('"', '""') + '"'

    content = "".join(
        ",".join(map(quote_field, row)) + "\r\n" for row in [("first", "last"), *rows]
    )
    (tmp_path / "100% of a+b.csv").write_bytes(content.encode())
    assert collect_rows(csv.read_csv_strings(spark, str(tmp_path))) == sorted(rows)
    assert collect_rows(
        csv.read_csv_typed(spark, str(tmp_path), "first string, last string")
    ) == sorted(rows)


@pytest.mark.parametrize(
    "ends",
    [("\r\n", "\r\n"), ("\r\n", "\n"), ("\n", "\r\n"), ("\r\n", "\r"), ("\r", "\r")],
)
def test_line_endings_are_excluded_from_field_values(spark, tmp_path, ends):
    for name, line_ending in zip("ab", ends):
        (tmp_path / f"{name}.csv").write_bytes(
            line_ending.join(["id,name", '1,"x"', "", "2,y", "3,", ""]).encode()
        )
    expected = [row for row in [("1", "x"), ("2", "y"), ("3", None)] for _ in ends]
    assert collect_rows(csv.read_csv_strings(spark, str(tmp_path))) == expected


def test_reads_lf_rows_appended_to_crlf_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,name\r\n1\r\n,\r\n3,y\n4,z")
    df = csv.read_csv_with_lineage(spark, str(tmp_path)).select("line_id", "id", "name")
    assert collect_rows(df) == [
        (1, "1", None),
        (2, None, None),
        (3, "3", "y"),
        (4, "4", "z"),
    ]


def test_overwrite_rejects_target_that_is_not_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            csv.write_csv(spark.range(1), str(target), "overwrite")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("lat,lon\n1,2\n")
    (tmp_path / "b.csv").write_text("lon,lat\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv.read_csv_strings(spark, str(tmp_path)).write.format("noop").mode(
            "append"
        ).save()


@pytest.mark.parametrize("line_breaks", ["true", "false"])
def test_line_ids_follow_read_order_across_file_splits(
    spark, tmp_path, configure, line_breaks
):
    configure(
        {
            settings.CSV_LINE_BREAKS: line_breaks,
            "spark.sql.files.maxPartitionBytes": "300",
        }
    )
    expected = [(str(n), "a.csv" if n <= 50 else "b.csv", n) for n in range(1, 401)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "n\n" + "".join(f"{n}\n" for n, file, _ in expected if file == name)
        )
    assert collect_rows(csv.read_csv_with_lineage(spark, str(tmp_path))) == sorted(
        expected
    )
    df = csv.read_csv_strings(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() > 2 and ("Exchange" not in final_plan(df)) == (
        line_breaks == "false"
    )


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "large.csv").write_text(
        "number\n" + "".join(f"{number}\n" for number in range(1, 1500))
    )
    df = csv.read_csv_with_lineage(spark, str(tmp_path))
    assert (
        df.rdd.getNumPartitions()
        == csv.read_csv_strings(spark, str(tmp_path)).rdd.getNumPartitions()
        == 6
    )
    assert collect_rows(df.select("line_id", "number")) == [
        (number, str(number)) for number in range(1, 1500)
    ]
