"""Tests for late-arriving and conflicting rows in the retail, sales and staff streams."""

import shutil
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from ledgerwind.plans.sales.with_weather import quarantine_table
from ledgerwind.plans.staff.store import import_employees, read_employees
from ledgerwind.sources.csv import write_csv
from ledgerwind.streaming import retail, sales, staff
from tests.support import employee, collect_rows, make_source_df, write_source


def test_late_retail_row_updates_daily_total_without_rewriting_other_weeks(
    spark, tmp_path
):
    january_sale = {
        "sale_date": date(2025, 1, 1),
        "store_id": "s",
        "sku": "k",
        "qty": 2,
        "unit_price": 1.5,
    }
    june_sale = {**january_sale, "sale_date": date(2025, 6, 1)}
    target = str(tmp_path / "target")
    file_snapshots = []
    for batch in (
        [january_sale, june_sale],
        [
            january_sale,
            {**january_sale, "unit_price": None, "promo": 1},
            {**june_sale, "qty": -1},
        ],
    ):
        landing = write_source(spark, "retail_sales", batch, tmp_path / "landing")
        retail.track_daily_sales(spark, landing, target).awaitTermination()
        file_snapshots.append(set(retail.read_daily_sales(spark, target).inputFiles()))

    totals_df = retail.read_daily_sales(spark, target).drop("store_id", "sku")
    assert collect_rows(totals_df) == [
        (date(2025, 1, 1), 6, 6.0, 1),
        (date(2025, 6, 1), 2, 3.0, 0),
    ]
    assert len(file_snapshots[0] & file_snapshots[1]) == 1


def test_sale_id_deduplication_ignores_quarantined_rows(spark, tmp_path):
    sale = {"sale_id": 1, "sold_at": "2025-06-01 12:00:00"}
    landing = str(tmp_path / "landing")
    target = str(tmp_path / "target")
    for line_id, price in enumerate([None, 5.0, 6.0]):
        write_csv(
            make_source_df(
                spark, "store_sales", [{**sale, "line_id": line_id, "price": price}]
            ),
            landing,
            "append",
        )
        sales.ingest_sales(spark, landing, target).awaitTermination()

    ingested_df = sales.ingested_sales_table(spark, target).read()
    assert collect_rows(ingested_df.select("city", "quantity", "price")) == [
        ("Orvenna", 1.0, 5.0)
    ]
    assert collect_rows(
        quarantine_table(spark, target).read().select("line_id", "reason")
    ) == [(0, "no_price")]


def test_update_does_not_restore_deleted_employee(spark, tmp_path):
    target = str(tmp_path / "target")
    import_employees(
        spark,
        write_source(
            spark, "staff", [employee(n) for n in range(3)], tmp_path / "staff"
        ),
        target,
    )
    updates = [
        {"change_id": n + 1, "change_type": "update", "employee_id": n, "role_code": 4}
        for n in (0, 1)
    ]
    for batch in (
        [{"change_id": 0, "change_type": "delete", "employee_id": 0}],
        updates,
    ):
        landing = write_source(spark, "staff_changes", batch, tmp_path / "landing")
        staff.track_staff(spark, landing, target).awaitTermination()
    assert collect_rows(
        read_employees(spark, target).select("employee_id", "role_code")
    ) == [(1, 4), (2, 1)]


def test_stream_fails_on_checkpoint_mismatch(spark, tmp_path):
    sale = {"sale_date": date(2025, 1, 1), "store_id": "s", "sku": "k", "qty": 2}
    target = tmp_path / "target"
    landing = write_source(spark, "retail_sales", [sale], tmp_path / "landing")
    retail.track_daily_sales(spark, landing, str(target)).awaitTermination()
    restored_target = shutil.copytree(
        target, tmp_path / "restored", ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(
        StreamingQueryException, match="not the one that built this table"
    ):
        retail.track_daily_sales(
            spark, landing, str(restored_target)
        ).awaitTermination()
    assert collect_rows(
        retail.read_daily_sales(spark, str(restored_target)).select("qty")
    ) == [(2,)]


def test_sales_stream_fails_on_csv_header_mismatch(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    header = "sale_id,customer_id,product_id,store_code,quantity,price,sold_at"
    (tmp_path / "landing" / "sales.csv").write_text(
        f"{header}\n1,1,1,1,1,5,2025-06-01 12:00:00\n"
    )
    with pytest.raises(StreamingQueryException, match="CSV header"):
        sales.ingest_sales(
            spark, str(tmp_path / "landing"), str(tmp_path / "target")
        ).awaitTermination()
    assert quarantine_table(spark, str(tmp_path / "target")).read().isEmpty()
