"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerwind.functions.columns import as_schema
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.values import create_dataframe


def named_rows(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_source_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling omitted columns with null."""
    schema = as_schema(SCHEMAS[table_name])
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_source(
    spark: SparkSession, table_name: str, rows: Sequence[dict], output_dir: Path
) -> str:
    """Append source table rows to a Parquet directory and return its path."""
    make_source_df(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
        str(output_dir)
    )
    return str(output_dir)


def response(
    number: int,
    lookup_by: str,
    city: str,
    body: object,
    status: int | None = 200,
    hour: int = 0,
) -> dict:
    """Build a fake weather API response, fetched ``hour`` hours after 2025-06-01 00:00 UTC."""
    return {
        "response_id": number,
        "fetched_at": datetime(2025, 6, 1, tzinfo=UTC) + timedelta(hours=hour),
        "lookup_by": lookup_by,
        "city": city,
        "http_status": status,
        "body": json.dumps(body),
    }


def employee(number: int) -> dict:
    """Build a fake employee record with role and department codes set to 1."""
    return {
        "employee_id": number,
        "first_name": "Ana",
        "last_name": "Test",
        "email": f"{number}@staff.example",
        "hire_date": date(2025, 1, 1),
        "role_code": 1,
        "department_code": 1,
    }


def collect_rows(result: DataFrame | pa.Table, ordered: bool = False) -> list[tuple]:
    """Collect rows as tuples, preserving their order if ``ordered`` is true and sorting them otherwise."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = list(zip(*[column.to_pylist() for column in table.columns]))
    return rows if ordered else sorted(rows, key=_sort_key)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against a directory of source tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, tolerating floating-point error caused by summation order."""
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, tables_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual, ordered), collect_rows(expected, ordered))


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: tuple) -> list:
    def get_value_sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (1, str(value))
        if isinstance(value, float):
            return (0, float(f"{value:.9g}"))
        return (0, str(value) if isinstance(value, dict | list) else value)

    return [get_value_sort_key(value) for value in row]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and count the shuffle records written by its Spark jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and count the input records that its Spark jobs read from tables and files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
