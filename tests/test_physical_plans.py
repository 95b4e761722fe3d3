"""Tests for physical plan optimizations that keep reports efficient on large inputs."""

import re

import pytest

from ledgerwind.cli import get_named_queries
from tests.support import final_plan


@pytest.fixture
def plan_of(spark, awkward_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda query_name, **options: final_plan(
        get_named_queries()[query_name](spark, awkward_tables, **options)
    )


def test_filters_are_pushed_down_to_scan(spark, awkward_tables, plan_of):
    employee_id = (
        get_named_queries()["staff_directory"](spark, awkward_tables)
        .first()
        .employee_id
    )
    assert f"EqualTo(employee_id,{employee_id})" in plan_of(
        "staff_directory", employee_id=employee_id
    )
    assert "EqualTo(lookup_by,coord)" in plan_of("current_conditions")
