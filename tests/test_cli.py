from datetime import date

import pytest

from ledgerwind import cli
from ledgerwind.streaming.retail import read_daily_sales
from tests.support import employee, collect_rows, write_source


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_query_parses_typed_options_and_writes_result(spark, tmp_path):
    write_source(spark, "staff", [employee(0), employee(1)], tmp_path / "staff.parquet")
    output = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "staff_directory",
            "--tables",
            str(tmp_path),
            "--employee-id",
            "0",
            "--output",
            output,
        ]
    )
    assert collect_rows(
        spark.read.parquet(output).select("employee_id", "department_name")
    ) == [(0, "Sales")]


@pytest.mark.parametrize(
    ("output_format", "written"),
    [
        ("csv", "Junior Associate,45000.0,1"),
        ("extended-json", '"total_employees":{"$numberLong":"1"}'),
    ],
)
def test_query_exports_result_in_text_formats(spark, tmp_path, output_format, written):
    write_source(spark, "staff", [employee(0)], tmp_path / "staff.parquet")
    output = tmp_path / "result"
    cli.main(
        [
            "query",
            "salary_by_role",
            "--tables",
            str(tmp_path),
            "--output",
            str(output),
            "--format",
            output_format,
        ]
    )
    assert written in "".join(part.read_text() for part in output.glob("part-*"))


def test_job_prints_result(tmp_path, capsys):
    (tmp_path / "in.csv").write_text("customer_id,name,email,age,city\n1,,,30,\n")
    cli.main(
        [
            "job",
            "clean_customer_file",
            "--source",
            str(tmp_path / "in.csv"),
            "--target",
            str(tmp_path / "out"),
        ]
    )
    assert "abc@mail.example" in capsys.readouterr().out


def test_stream_processes_all_available_input(spark, tmp_path):
    sale = {"sale_date": date(2025, 1, 1), "store_id": "s", "sku": "k", "qty": 2}
    for _ in range(2):
        landing = write_source(spark, "retail_sales", [sale], tmp_path / "landing")
    target = str(tmp_path / "target")
    cli.main(
        [
            "stream",
            "track_daily_sales",
            "--landing",
            landing,
            "--target",
            target,
            "--files-per-batch",
            "1",
        ]
    )
    assert collect_rows(read_daily_sales(spark, target).select("qty")) == [(4,)]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "load_locations", "--source", "places"])
    assert "--target" in capsys.readouterr().err
