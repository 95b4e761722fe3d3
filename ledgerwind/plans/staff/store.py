"""Employee table storage and the job that applies changes to it.

A staff directory contains ``employees``, ``roles``, ``departments`` and ``refused`` (rejected changes).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col

from ledgerwind.functions.columns import array_literal
from ledgerwind.operators.changes import delete_by_key, compact_changes, update_by_key
from ledgerwind.plans.staff.organisation import CODES, Organisation, seed_organisation
from ledgerwind.plans.staff.requests import (
    validate_deletes,
    validate_hires,
    validate_updates,
    filter_by_change_type,
    is_successful,
)
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.journal import LAYER, JournaledTable
from ledgerwind.sources.tables import AppendTable, content_fingerprint
from ledgerwind.workspace import materialize

_KEY = ("employee_id",)
_CHANGE_TYPE_ORDER = ("create", "update", "delete")


def employee_table(spark: SparkSession, target: str) -> JournaledTable:
    """Return the employee table. Each batch appends only its net changes, regardless of table size."""
    return JournaledTable(
        spark,
        f"{target}/employees",
        f"{SCHEMAS['staff']}, change_type string",
        net=lambda changes: compact_changes(changes, _KEY, [LAYER], CODES),
        apply=_apply_net_changes,
    )


def read_employees(spark: SparkSession, target: str) -> DataFrame:
    """Read the current employees."""
    return employee_table(spark, target).read().drop("change_type")


def rejected_changes_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of rejected changes, with the reason in ``outcome``."""
    schema = f"{SCHEMAS['staff_changes']}, outcome string"
    return AppendTable(spark, f"{target}/refused", schema, ranged_by="change_id")


def import_employees(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Initialise the staff directory ``target`` from Parquet at ``source``, unless it already has employees."""
    employee_table(spark, target).start(
        spark.read.schema(SCHEMAS["staff"]).parquet(source)
    )
    return read_employees(spark, target)


def validate_changes(
    changes: DataFrame, staff: DataFrame, organisation: Organisation
) -> DataFrame:
    """Add each request's ``outcome``. Hires are validated first so the batch's updates and deletes can match them."""
    hires = materialize(validate_hires(changes, staff, organisation))
    employee_ids = staff.select("employee_id").union(
        hires.filter(is_successful()).select("employee_id")
    )
    return hires.union(validate_updates(changes, employee_ids, organisation)).union(
        validate_deletes(changes, employee_ids)
    )


def merge_changes(
    valid_changes: DataFrame, target: str, label: str = "", **commit_metadata: int
) -> None:
    """Atomically commit the net effect of valid hires, updates and deletes, applied in that order."""
    phase = array_position(
        array_literal(_CHANGE_TYPE_ORDER, "string"), col("change_type")
    )
    net_changes = compact_changes(
        valid_changes.withColumn("phase", phase), _KEY, ["phase", "change_id"], CODES
    )
    employee_table(valid_changes.sparkSession, target).append(
        net_changes.drop("phase", "change_id"), label, **commit_metadata
    )


def apply_staff_changes(
    spark: SparkSession, changes: str, target: str, label: str = ""
) -> DataFrame:
    """Apply the Parquet requests at ``changes`` to the staff directory ``target`` and return its employees.

    Rejected requests are recorded without blocking the rest. The job is idempotent: each batch is applied once,
    identified by its ``label`` or, by default, its content fingerprint.
    """
    organisation = seed_organisation(spark, target)
    requests = spark.read.schema(SCHEMAS["staff_changes"]).parquet(changes)
    label = label or content_fingerprint(requests)
    if not employee_table(spark, target).layers.has_label(label):
        validated = materialize(
            validate_changes(requests, read_employees(spark, target), organisation)
        )
        rejected_changes_table(spark, target).insert_if_absent(
            validated.filter(~is_successful()), ["change_id"], ["change_id"]
        )
        merge_changes(validated.filter(is_successful()).drop("outcome"), target, label)
    return read_employees(spark, target)


def _apply_net_changes(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply net changes to ``staff``. A net hire also replaces any deleted employee with the same id."""
    remaining = delete_by_key(
        staff, changes.filter(col("change_type") != "update"), _KEY
    )
    updated = update_by_key(
        remaining, filter_by_change_type(changes, "update"), _KEY, LAYER, CODES
    )
    return updated.unionByName(filter_by_change_type(changes, "create"))
