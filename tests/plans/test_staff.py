"""Tests for applying changes to the persisted staff table. All employee data is synthetic."""

import pytest

from ledgerwind.plans.staff import organisation, reports, store
from ledgerwind.sources import files
from tests.support import employee, collect_rows, make_source_df, write_source

STAFF = [employee(0), employee(10)]
CHANGES = [
    {"change_id": 1, "change_type": "update", "employee_id": 11, "role_code": 5},
    {**employee(77), "change_id": 2, "change_type": "create", "role_code": 9},
    {**employee(77), "change_id": 3, "change_type": "create"},
    {**employee(10), "change_id": 4, "change_type": "create"},
    {
        "change_id": 5,
        "change_type": "update",
        "employee_id": 0,
        "role_code": 2,
        "department_code": 9,
    },
    {"change_id": 6, "change_type": "delete", "employee_id": 10},
    {"change_id": 7, "change_type": "delete", "employee_id": 10},
]


@pytest.fixture
def target(spark, tmp_path):
    store.import_employees(
        spark,
        write_source(spark, "staff", STAFF, tmp_path / "staff"),
        str(tmp_path / "target"),
    )
    return str(tmp_path / "target")


@pytest.fixture
def changes(spark, tmp_path):
    return write_source(spark, "staff_changes", CHANGES, tmp_path / "changes")


def test_failed_batch_leaves_table_unchanged_and_retries_are_idempotent(
    spark, target, changes, monkeypatch
):
    def fail_commit(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "make_file", fail_commit)
        store.apply_staff_changes(spark, changes, target, label="june")
    assert collect_rows(store.read_employees(spark, target)) == collect_rows(
        make_source_df(spark, "staff", STAFF)
    )

    for _ in range(2):
        updated_df = store.apply_staff_changes(spark, changes, target, label="june")
    assert collect_rows(updated_df.select("employee_id", "email", "role_code")) == [
        (0, "0@staff.example", 1),
        (11, "77@staff.example", 5),
    ]
    rejected_df = (
        store.rejected_changes_table(spark, target)
        .read()
        .select("change_id", "outcome")
    )
    assert collect_rows(rejected_df) == [
        (2, "foreign_key"),
        (4, "duplicate_email"),
        (5, "refused"),
        (7, "no_match"),
    ]


def test_seed_organisation_is_idempotent(spark, tmp_path):
    for _ in range(2):
        seeded = organisation.seed_organisation(spark, str(tmp_path))
    assert (collect_rows(seeded.roles), collect_rows(seeded.departments)) == (
        organisation.ROLES,
        organisation.DEPARTMENTS,
    )


def test_directory_filters_by_employee_id_zero(spark):
    staff_df = make_source_df(spark, "staff", STAFF)
    standard_org = organisation.standard_organisation(spark)
    assert collect_rows(
        reports.employee_directory(staff_df, standard_org, employee_id=0).select(
            "employee_id"
        )
    ) == [(0,)]


def test_unlabelled_batch_is_deduplicated_by_content(spark, target, changes):
    first, second = (
        collect_rows(store.apply_staff_changes(spark, changes, target))
        for _ in range(2)
    )
    assert (
        first == second
        and store.rejected_changes_table(spark, target).read().count() == 4
    )
