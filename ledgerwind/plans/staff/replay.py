"""Replay batches of hires, updates and deletes in strict request order without reusing employee ids.

Every hire request consumes an id, so ids can be assigned by row number, which also identifies the delete that
would end each employment. E-mail uniqueness over time is then resolved iteratively: each pass finds the next
owner of every address.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerwind.operators.joins import lookup_join
from ledgerwind.operators.ranking import first_per_key
from ledgerwind.operators.running import add_row_numbers
from ledgerwind.plans.staff import reports
from ledgerwind.plans.staff.organisation import Organisation, seed_organisation
from ledgerwind.plans.staff.requests import (
    ACCEPTED,
    APPLIED,
    check_code_references,
    check_hire_constraints,
    filter_by_change_type,
    is_successful,
)
from ledgerwind.plans.staff.store import (
    employee_table,
    merge_changes,
    read_employees,
    rejected_changes_table,
)
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.tables import content_fingerprint, write_table
from ledgerwind.workspace import run_concurrently, materialize, stored


def replay_staff_requests(spark: SparkSession, changes: str, target: str) -> DataFrame:
    """Apply the Parquet requests at ``changes`` in order to the staff directory ``target``; return its employees."""
    replay_batch(spark.read.schema(SCHEMAS["staff_changes"]).parquet(changes), target)
    return read_employees(spark, target)


def replay_batch(changes: DataFrame, target: str) -> None:
    """Apply a batch idempotently and record its rejected requests.

    The last allocated id is saved in the same commit as the batch.
    """
    spark = changes.sparkSession
    label = f"{content_fingerprint(changes)}-in-order"
    layers = employee_table(spark, target).layers
    if layers.has_label(label):
        return
    staff = read_employees(spark, target)
    max_ids = {
        layers.last_commit().notes.get("last_id"),
        staff.agg(F.max("employee_id")).first()[0],
    }
    last_id = max(max_ids - {None}, default=0)

    validated = materialize(
        validate_in_order(changes, staff, seed_organisation(spark, target), last_id)
    )
    rejected_changes_table(spark, target).insert_if_absent(
        validated.filter(~is_successful()), ["change_id"], ["change_id"]
    )
    last_id += filter_by_change_type(validated, "create").count()
    merge_changes(
        validated.filter(is_successful()).drop("outcome"),
        target,
        label,
        last_id=last_id,
    )


def validate_in_order(
    changes: DataFrame, staff: DataFrame, organisation: Organisation, last_id: int
) -> DataFrame:
    """Add each request's ``outcome`` as if processed sequentially. Hires are assigned ids after ``last_id``."""
    hires = add_row_numbers(
        check_hire_constraints(changes, organisation), ["change_id"], "employee_id"
    )
    hires = hires.withColumn("employee_id", col("employee_id") + last_id)
    valid_hires = hires.filter(col("broken").isNull()).select(
        "employee_id", "email", col("change_id").alias("since")
    )
    candidates = valid_hires.unionByName(
        staff.select("employee_id", "email"), allowMissingColumns=True
    )

    is_after_hire = col("since").isNull() | (col("change_id") > col("since"))
    deletes = lookup_join(
        filter_by_change_type(changes, "delete").drop("email"),
        candidates,
        ["employee_id"],
        "inner",
    ).filter(is_after_hire)
    first_deletes = deletes.groupBy("employee_id").agg(
        F.min("change_id").alias("until")
    )
    employments = _resolve_email_owners(
        candidates.join(first_deletes, "employee_id", "left")
    ).withColumn("hired", lit(True))

    updates_and_deletes = check_code_references(
        filter_by_change_type(changes, "update").union(
            filter_by_change_type(changes, "delete")
        ),
        organisation,
    )
    requests = lookup_join(
        hires.unionByName(updates_and_deletes),
        employments.drop("email"),
        ["employee_id"],
    )
    is_employed = (
        col("hired").isNotNull()
        & is_after_hire
        & (col("change_id") <= coalesce("until", "change_id"))
    )
    hire_outcome = coalesce(
        "broken", when(col("hired"), ACCEPTED), lit("duplicate_email")
    )
    outcome = (
        when(col("change_type") == "create", hire_outcome)
        .when(~is_employed, "no_match")
        .when((col("change_type") == "update") & col("broken").isNotNull(), "refused")
        .otherwise(APPLIED)
    )
    return requests.select(*changes.columns, outcome.alias("outcome"))


def publish_staff_reports(spark: SparkSession, target: str) -> DataFrame:
    """Overwrite ``reports`` under ``target`` and return all employees with their role and department."""
    staff = read_employees(spark, target)
    organisation = seed_organisation(spark, target)
    write_tasks = [
        functools.partial(
            write_table,
            report(staff, organisation),
            f"{target}/reports/{report.__name__}",
            "overwrite",
        )
        for report in (
            reports.employee_directory,
            reports.salary_by_role,
            reports.top_earners,
        )
    ]
    directory, *_ = run_concurrently(spark, *write_tasks)
    roles = organisation.roles.withColumnRenamed("title", "role_title")
    enriched = staff.join(roles, "role_code", "left").join(
        organisation.departments, "department_code", "left"
    )
    return enriched.select(*directory.columns)


def _resolve_email_owners(candidates: DataFrame) -> DataFrame:
    """Return each address's successive owners: the earliest candidate, then the first after each owner's deletion.

    Runs one iteration per successive owner of the most frequently reassigned address in the batch.
    """
    pending, owners = stored(candidates), []
    while not owners or not pending.isEmpty():
        owners.append(stored(first_per_key(pending, ["email"], ["since"])))
        released_emails = (
            owners[-1].select("email", col("until").alias("freed")).dropna()
        )
        next_candidates = lookup_join(
            pending, released_emails, ["email"], "inner"
        ).filter(col("since") > col("freed"))
        pending = stored(next_candidates.drop("freed"))
    return functools.reduce(DataFrame.union, owners)
