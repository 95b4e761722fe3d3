"""Streaming job that incrementally aggregates daily retail sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.plans.retail.layers import DAY_KEY, daily_sales, silver_sales
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.tables import VersionedTable
from ledgerwind.streaming.runner import Pace, read_landing, start

TOTALS_SCHEMA = """
    sale_date date, store_id string, sku string, qty bigint, revenue double, promo_count bigint, week date"""


def track_daily_sales(
    spark: SparkSession, landing: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Add each batch to the stored daily totals exactly once. Late rows update their day's totals, however old.

    The target table is the only state, and each batch rewrites only the week partitions it has sales for.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        totals_df = daily_sales(silver_sales(batch)).withColumn(
            "week", trunc("sale_date", "week")
        )
        _daily_sales_table(spark, target).merge(totals_df, _merge_totals, label)

    return start(
        read_landing(spark, landing, SCHEMAS["retail_sales"], pace),
        process_batch,
        target,
        "daily-sales",
        pace,
    )


def read_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """Read the daily totals maintained by :func:`track_daily_sales`."""
    return _daily_sales_table(spark, target).read().drop("week")


def _daily_sales_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{target}/daily_sales", TOTALS_SCHEMA, partition_by="week"
    )


def _merge_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("qty", "revenue", "promo_count")]
    return stored.unionByName(batch).groupBy(*DAY_KEY, "week").agg(*sum_exprs)
