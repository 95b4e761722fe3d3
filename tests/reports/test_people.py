"""Tests for staff and customer reports. All personal data is synthetic."""

from math import nan

from ledgerwind.plans.people import queries as people
from ledgerwind.plans.staff import queries as staff
from tests.support import employee, named_rows

STAFF = [employee(1), {**employee(2), "role_code": None}, employee(3)]
CHANGES = named_rows(
    "change_id change_type employee_id role_code department_code",
    (1, "delete", 1, None, None),
    (2, "update", 1, 5, 2),
    (3, "update", 1, None, 3),
    (4, "update", 1, 6, 4),
    (5, "update", 2, None, 1),
    (6, "update", 9, None, None),
    (7, "update", 9, 0, None),
    (8, "update", None, 1, None),
    (9, "delete", 1, None, None),
    (10, "delete", None, None, None),
    (11, "create", 3, 2, 2),
)


def test_change_audit_uses_first_matching_outcome(report):
    assert report(staff.staff_change_audit, staff=STAFF, staff_changes=CHANGES) == [
        ("delete", "applied", 1, 1),
        ("delete", "no_match", 2, 1),
        ("update", "applied", 3, 2),
        ("update", "no_fields", 1, 1),
        ("update", "no_match", 2, 1),
        ("update", "refused", 1, 1),
    ]


def test_partial_updates_set_each_column_independently(report):
    expected = [(1, 1, 5, 1, 3, 2), (2, None, None, 1, 1, 1)]
    assert (
        report(staff.staff_partial_update, staff=STAFF, staff_changes=CHANGES)
        == expected
    )


def test_hire_validation_counts_code_points_and_allows_empty_strings(report):
    hires = [
        {
            "first_name": "😀" * 50,
            "last_name": "",
            "email": "e" * 100,
            "role_code": None,
            "department_code": 5,
        },
        {"first_name": "n" * 50 + " ", "last_name": None, "role_code": 0},
        {"email": "e" * 101, "hire_date": None, "department_code": 6},
        {"change_type": "update", "email": None},
    ]
    changes = [
        {**employee(n), "change_id": n, "change_type": "create", **hire}
        for n, hire in enumerate(hires)
    ]
    assert report(staff.staff_hire_violations, staff_changes=changes) == [
        (1, "first_name", "too_long"),
        (1, "last_name", "not_null"),
        (1, "role_code", "foreign_key"),
        (2, "department_code", "foreign_key"),
        (2, "email", "too_long"),
        (2, "hire_date", "not_null"),
    ]


def test_top_earners_break_ties_by_id_and_require_department(report):
    directors = [
        {**employee(n), "role_code": 5, "department_code": code}
        for n, code in ((20, None), (21, 5))
    ]
    juniors = [
        (n + 2, n, "Ana", "Test", "Junior Associate", "Sales", 45000) for n in range(9)
    ]
    actual = report(
        staff.top_earners, staff=[*map(employee, reversed(range(12))), *directors]
    )
    assert actual == [(1, 21, "Ana", "Test", "Director", "Finance", 120000), *juniors]


def test_cleaning_audit_counts_distinct_rows(report):
    customers = named_rows(
        "customer_id name email age city",
        (1, "NA", "a@b.c", 20.0, "Orvenna"),
        (1, None, "a@b.c", 20.0, "Orvenna"),
        (2, "na", "a@b.", 0.0, ""),
        (3, "Ana", "null", nan, "N/A"),
        (4, "Ana", "a@b.c@d", 31.0, " "),
    )
    assert report(people.customer_cleaning_audit, customer_file=customers) == [
        (5, 4, 2, 2, 1, 2, 25.5)
    ]
    assert report(people.customer_cleaning_audit, customer_file=[]) == [
        (0, 0, 0, 0, 0, 0, None)
    ]
