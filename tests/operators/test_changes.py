import pytest
from pyspark.sql.functions import lit

from ledgerwind.operators import changes
from ledgerwind.values import create_dataframe
from tests.support import collect_rows

SCHEMA = "id int, moment int, value string"


@pytest.fixture
def target(spark):
    return create_dataframe(
        spark, [(1, 5, "old"), (2, 5, "old"), (None, 5, "old")], SCHEMA
    )


@pytest.fixture
def batch(spark):
    rows = [
        (1, 6, "new"),
        (1, 7, None),
        (2, 4, "late"),
        (3, 9, "second"),
        (3, 8, "first"),
        (None, 6, "new"),
    ]
    return create_dataframe(spark, rows, SCHEMA)


def test_absent_rows_returns_first_row_per_new_key(target, batch):
    assert collect_rows(changes.absent_rows(target, batch, ["id"], ["moment"])) == [
        (3, 8, "first")
    ]


def test_upsert_writes_nulls_ignores_late_rows_and_keeps_other_columns(target, batch):
    merged = changes.upsert(
        target.withColumn("note", lit("kept")), batch, ["id"], ["moment"]
    )
    expected = [
        (1, 7, None, "kept"),
        (2, 5, "old", "kept"),
        (3, 9, "second", None),
        (None, 6, "new", "kept"),
    ]
    assert collect_rows(merged) == expected
    assert collect_rows(changes.upsert(merged, batch, ["id"], ["moment"])) == expected


def test_partial_update_skips_nulls_and_unknown_keys(target, batch):
    updated = changes.update_by_key(target, batch, ["id"], "moment", ["value"])
    assert collect_rows(updated) == [(1, 5, "new"), (2, 5, "late"), (None, 5, "old")]


def test_delete_by_key_ignores_null_keys(target, batch):
    assert collect_rows(changes.delete_by_key(target, batch, ["id"])) == [
        (None, 5, "old")
    ]


@pytest.mark.parametrize(("stored", "first_key"), [(3, 3), (0, 1)])
def test_surrogate_keys_start_after_max_existing_key(target, batch, stored, first_key):
    keyed = changes.assign_surrogate_keys(
        batch.filter("id = 3"), target.limit(stored), "id", ["moment"]
    )
    assert collect_rows(keyed.select("id", "value")) == [
        (first_key, "first"),
        (first_key + 1, "second"),
    ]


def test_defaults_fill_omitted_columns_only(batch):
    filled = changes.apply_defaults(
        batch.filter("moment = 7"), {"value": lit("default"), "active": lit(True)}
    )
    assert collect_rows(filled) == [(1, 7, None, True)]
