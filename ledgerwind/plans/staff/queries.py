"""Staff jobs that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.plans.staff import replay, reports, requests, store
from ledgerwind.plans.staff.organisation import standard_organisation
from ledgerwind.sources.catalog import read_table, table_path
from ledgerwind.streaming.backfill import BATCHES, batch_ranges
from ledgerwind.workspace import new_folder


def staff_changes_apply(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the requested hires, updates and deletes and return the employee table."""
    target = new_folder(spark, "staff")
    store.import_employees(spark, table_path(tables, "staff"), target)
    return store.apply_staff_changes(spark, table_path(tables, "staff_changes"), target)


def staff_requests_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay all requests in strict order across batches and return employees with their role and department."""
    target = new_folder(spark, "staff")
    changes = _read_changes(spark, tables)
    store.import_employees(spark, table_path(tables, "staff"), target)
    for batch_filter in batch_ranges(changes, "change_id", BATCHES):
        replay.replay_batch(changes.filter(batch_filter), target)
    return replay.publish_staff_reports(spark, target)


def staff_hire_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hire request's outcome and, if accepted, its new employee id."""
    validated = requests.validate_hires(
        _read_changes(spark, tables),
        _read_staff(spark, tables),
        standard_organisation(spark),
    )
    return validated.select("change_id", "outcome", "employee_id")


def staff_hire_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Return all not-null, length and foreign key violations for each hire request."""
    return requests.find_hire_violations(
        _read_changes(spark, tables), standard_organisation(spark)
    )


def staff_partial_update(spark: SparkSession, tables: str) -> DataFrame:
    """Return the old and new role and department of each updated employee."""
    return requests.preview_updates(
        _read_changes(spark, tables),
        _read_staff(spark, tables),
        standard_organisation(spark),
    )


def staff_change_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the outcomes of validating updates and deletes against the stored employees."""
    return requests.audit_changes(
        _read_changes(spark, tables),
        _read_staff(spark, tables),
        standard_organisation(spark),
    )


def staff_directory(
    spark: SparkSession, tables: str, employee_id: int | None = None
) -> DataFrame:
    """Return employees with role title, department and salary, optionally filtered by ``employee_id``."""
    return reports.employee_directory(
        _read_staff(spark, tables), standard_organisation(spark), employee_id
    )


def salary_by_role(spark: SparkSession, tables: str) -> DataFrame:
    """Return the average salary and headcount per role title."""
    return reports.salary_by_role(
        _read_staff(spark, tables), standard_organisation(spark)
    )


def top_earners(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten highest-paid employees."""
    return reports.top_earners(_read_staff(spark, tables), standard_organisation(spark))


def staff_delete_restrict(spark: SparkSession, tables: str) -> DataFrame:
    """Flag roles and departments that cannot be deleted because employees reference them."""
    return reports.delete_restrictions(
        _read_staff(spark, tables), standard_organisation(spark)
    )


def _read_staff(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "staff")


def _read_changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "staff_changes")
