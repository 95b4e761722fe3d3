"""Streaming job that applies updates and deletes to the employee table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.plans.staff.organisation import seed_organisation
from ledgerwind.plans.staff.requests import filter_by_change_type, filter_valid_updates
from ledgerwind.plans.staff.store import merge_changes
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.streaming.runner import Pace, read_landing, start


def track_staff(
    spark: SparkSession, landing: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Merge incoming updates and deletes into the employee table under ``target``. The batch job handles new hires."""
    organisation = seed_organisation(spark, target)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        merge_changes(
            filter_valid_updates(batch_df, organisation).union(
                filter_by_change_type(batch_df, "delete")
            ),
            target,
            label,
        )

    return start(
        read_landing(spark, landing, SCHEMAS["staff_changes"], pace),
        process_batch,
        target,
        "staff",
        pace,
    )
