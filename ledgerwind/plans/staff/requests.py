"""Validate hire, update and delete requests and assign each an outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from ledgerwind.operators.changes import (
    absent_rows,
    assign_surrogate_keys,
    compact_updates,
)
from ledgerwind.operators.constraints import (
    Rule,
    check_length,
    check_not_null,
    check_parent_found,
    first_violated_rule,
    find_violations,
)
from ledgerwind.operators.joins import find_hot_keys, flag_matches, lookup_join
from ledgerwind.plans.staff.organisation import CODES, Organisation

REQUIRED_COLUMNS = ("first_name", "last_name", "email", "hire_date")
MAX_LENGTHS = {"first_name": 50, "last_name": 50, "email": 100}

ACCEPTED, APPLIED = "accepted", "applied"


def filter_by_change_type(changes: DataFrame, change_type: str) -> DataFrame:
    """Return the requests of one type: ``create``, ``update`` or ``delete``."""
    return changes.filter(col("change_type") == change_type)


def is_successful() -> Column:
    """Return a predicate matching validated requests that were accepted or applied."""
    return col("outcome").isin(ACCEPTED, APPLIED)


def find_hire_violations(changes: DataFrame, organisation: Organisation) -> DataFrame:
    """Return all constraint violations for each hire request, by column."""
    hires = _flag_known_codes(filter_by_change_type(changes, "create"), organisation)
    return find_violations(hires, _hire_rules()).select(
        "change_id", "column_name", "rule"
    )


def check_hire_constraints(changes: DataFrame, organisation: Organisation) -> DataFrame:
    """Return hires with their first violated constraint in ``broken``, dropping any supplied employee id."""
    hires = _flag_known_codes(
        filter_by_change_type(changes, "create").drop("employee_id"), organisation
    )
    return hires.withColumn("broken", first_violated_rule(_hire_rules()))


def check_code_references(changes: DataFrame, organisation: Organisation) -> DataFrame:
    """Check foreign keys, setting ``broken`` on requests that reference an unknown role or department."""
    return _flag_known_codes(changes, organisation).withColumn(
        "broken", first_violated_rule(_code_rules())
    )


def validate_hires(
    changes: DataFrame, staff: DataFrame, organisation: Organisation
) -> DataFrame:
    """Return hires with their ``outcome``, assigning accepted ones the next ``employee_id`` in request order.

    Only the first otherwise valid hire per e-mail address is accepted, provided no employee already uses it.
    """
    hires = check_hire_constraints(changes, organisation)
    valid_hires = hires.filter(col("broken").isNull()).select("change_id", "email")
    accepted = absent_rows(staff, valid_hires, ["email"], ["change_id"]).select(
        "change_id"
    )
    hires_with_ids = hires.join(
        assign_surrogate_keys(accepted, staff, "employee_id", ["change_id"]),
        "change_id",
        "left",
    )
    outcome = coalesce(
        "broken", when(col("employee_id").isNull(), "duplicate_email"), lit(ACCEPTED)
    )
    return hires_with_ids.select(*changes.columns, outcome.alias("outcome"))


def validate_updates(
    changes: DataFrame, staff: DataFrame, organisation: Organisation
) -> DataFrame:
    """Return updates with their ``outcome``. The whole update is rejected if any code is unknown."""
    update_requests = filter_by_change_type(changes, "update")
    updates = _flag_known_codes(update_requests, organisation)
    updates = flag_matches(
        updates,
        staff,
        ["employee_id"],
        "employed",
        find_hot_keys(update_requests, ["employee_id"]),
    )
    outcome = (
        when(coalesce(*CODES).isNull(), "no_fields")
        .when(~col("employed"), "no_match")
        .when(first_violated_rule(_code_rules()).isNotNull(), "refused")
        .otherwise(APPLIED)
    )
    return updates.select(*changes.columns, outcome.alias("outcome"))


def validate_deletes(changes: DataFrame, staff: DataFrame) -> DataFrame:
    """Return deletes with their ``outcome``. Only the first delete for an existing employee is applied."""
    deletes = filter_by_change_type(changes, "delete")
    first_deletes = deletes.groupBy("employee_id").agg(
        F.min("change_id").alias("first_delete")
    )
    matched_deletes = first_deletes.join(staff, "employee_id", "left_semi")
    joined = lookup_join(
        deletes,
        matched_deletes,
        ["employee_id"],
        hot_keys=find_hot_keys(deletes, ["employee_id"]),
    )
    outcome = when(col("change_id") == col("first_delete"), APPLIED).otherwise(
        "no_match"
    )
    return joined.select(*changes.columns, outcome.alias("outcome"))


def filter_valid_updates(changes: DataFrame, organisation: Organisation) -> DataFrame:
    """Return updates that set at least one code and no unknown codes, whether or not the employee exists."""
    updates = _flag_known_codes(
        filter_by_change_type(changes, "update").filter(coalesce(*CODES).isNotNull()),
        organisation,
    )
    return updates.filter(first_violated_rule(_code_rules()).isNull()).select(
        *changes.columns
    )


def preview_updates(
    changes: DataFrame, staff: DataFrame, organisation: Organisation
) -> DataFrame:
    """Return the old and new codes and the update count for each employee with valid updates."""
    net_updates = compact_updates(
        filter_valid_updates(changes, organisation), ["employee_id"], "change_id", CODES
    )
    before_after_columns = [
        column
        for code in CODES
        for column in (
            col(code).alias(f"old_{code}"),
            coalesce(f"new_{code}", code).alias(code),
        )
    ]
    return staff.join(net_updates, "employee_id").select(
        "employee_id", *before_after_columns, col("updates").alias("updates_applied")
    )


def audit_changes(
    changes: DataFrame, staff: DataFrame, organisation: Organisation
) -> DataFrame:
    """Validate updates and deletes against stored ``staff``; count requests and distinct employees per outcome."""
    validated = validate_updates(changes, staff, organisation).union(
        validate_deletes(changes, staff)
    )
    return validated.groupBy("change_type", "outcome").agg(
        count("*").alias("requests"), count_distinct("employee_id").alias("employees")
    )


def _flag_known_codes(changes: DataFrame, organisation: Organisation) -> DataFrame:
    for code, parent_df in zip(CODES, organisation):
        changes = flag_matches(changes, parent_df, [code], f"{code}_found")
    return changes


def _code_rules() -> list[Rule]:
    return [check_parent_found(code, f"{code}_found") for code in CODES]


def _hire_rules() -> list[Rule]:
    return [
        *map(check_not_null, REQUIRED_COLUMNS),
        *[
            check_length(column, max_length, "too_long")
            for column, max_length in MAX_LENGTHS.items()
        ],
        *_code_rules(),
    ]
