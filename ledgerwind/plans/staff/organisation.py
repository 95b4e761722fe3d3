"""Role and department lookup tables referenced by employees."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ledgerwind.sources.tables import AppendTable
from ledgerwind.values import create_dataframe
from ledgerwind.workspace import run_concurrently

# Seed data: the standard roles with their annual salaries, and the standard departments.
ROLES = [
    (1, "Junior Associate", Decimal(45000)),
    (2, "Analyst", Decimal(60000)),
    (3, "Senior Analyst", Decimal(75000)),
    (4, "Manager", Decimal(90000)),
    (5, "Director", Decimal(120000)),
]
DEPARTMENTS = [
    (1, "Sales"),
    (2, "Marketing"),
    (3, "Engineering"),
    (4, "Human Resources"),
    (5, "Finance"),
]

ROLE_SCHEMA = "role_code int, title string, salary decimal(10,2)"
DEPARTMENT_SCHEMA = "department_code int, department_name string"
CODES = ("role_code", "department_code")


class Organisation(NamedTuple):
    """The lookup tables referenced by the employee foreign keys in ``CODES``."""

    roles: DataFrame
    departments: DataFrame


def standard_organisation(spark: SparkSession) -> Organisation:
    """Return the standard roles and departments, with broadcast hints because both tables are small."""
    return Organisation(
        broadcast(create_dataframe(spark, ROLES, ROLE_SCHEMA)),
        broadcast(create_dataframe(spark, DEPARTMENTS, DEPARTMENT_SCHEMA)),
    )


def seed_organisation(spark: SparkSession, target: str) -> Organisation:
    """Insert any standard roles and departments missing from ``target`` and return the full tables."""
    roles, departments = run_concurrently(
        spark,
        lambda: _seed_table(AppendTable(spark, f"{target}/roles", ROLE_SCHEMA), ROLES),
        lambda: _seed_table(
            AppendTable(spark, f"{target}/departments", DEPARTMENT_SCHEMA), DEPARTMENTS
        ),
    )
    return Organisation(roles, departments)


def _seed_table(table: AppendTable, rows: list[tuple]) -> DataFrame:
    return table.seed(create_dataframe(table.spark, rows, table.schema))
