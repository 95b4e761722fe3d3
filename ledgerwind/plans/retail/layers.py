"""Medallion layers under a retail root directory.

``raw`` holds the source CSV files, ``bronze`` their typed copies, ``silver`` the sales excluding returns,
and ``gold`` one row per day, store and SKU.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from ledgerwind.functions.columns import all_present
from ledgerwind.functions.numbers import line_amount, nan_to_null
from ledgerwind.operators.cleaning import impute_median
from ledgerwind.sources import files
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_typed, write_csv
from ledgerwind.sources.tables import write_table
from ledgerwind.workspace import run_concurrently, materialize

SERIES_KEY = ("store_id", "sku")
DAY_KEY = ("sale_date", *SERIES_KEY)

RAW_SCHEMAS = {
    "sales": SCHEMAS["retail_sales"],
    "inventory": SCHEMAS["retail_inventory"],
    "promotions": "promo_id string, sku string, start_date date, end_date date, discount_pct int",
    "customers": "customer_id string, signup_date date",
}


def silver_sales(sales: DataFrame) -> DataFrame:
    """Filter out returns and add a ``revenue`` column."""
    valid_sales = sales.filter(col("qty") >= 0).withColumn(
        "unit_price", nan_to_null("unit_price")
    )
    return valid_sales.withColumn("revenue", line_amount("qty", "unit_price"))


def daily_sales(silver: DataFrame) -> DataFrame:
    """Aggregate quantity, revenue and promotion count per day, store and SKU. Missing values count as 0."""
    return (
        silver.filter(all_present(*DAY_KEY))
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("qty").alias("qty"),
            zeroifnull(F.sum(nan_to_null("revenue"))).alias("revenue"),
            zeroifnull(F.sum("promo")).alias("promo_count"),
        )
    )


def join_inventory(daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left join same-day inventory, using the maximum ``on_hand`` per join key to avoid fan-out."""
    snapshots = inventory.withColumnRenamed("snapshot_date", "sale_date").groupBy(
        *DAY_KEY
    )
    return daily.join(
        snapshots.agg(F.max("on_hand").cast("double").alias("on_hand")),
        list(DAY_KEY),
        "left",
    )


def gold_sales(silver: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join daily sales with inventory and impute missing ``on_hand`` values with the median."""
    return impute_median(
        materialize(join_inventory(daily_sales(silver), inventory)), "on_hand"
    )


def write_layer_table(
    df: DataFrame, root: str, layer: str, table_name: str
) -> DataFrame:
    """Overwrite a table in the given layer and return the stored data as input for the next layer."""
    return write_table(df, f"{root}/{layer}/{table_name}", "overwrite")


def build_silver_sales(raw_sales: DataFrame, root: str) -> DataFrame:
    """Write the bronze sales table, then build and return the silver table."""
    bronze = write_layer_table(raw_sales, root, "bronze", "sales")
    return write_layer_table(silver_sales(bronze), root, "silver", "sales")


def build_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild bronze, silver and gold from the CSV files in ``<root>/raw`` and return the gold table.

    ``raw/sales`` and ``raw/inventory`` are required. If present, ``raw/promotions`` is copied to bronze and
    silver, and ``raw/customers`` to bronze. Gold is also exported as CSV for dashboards.
    """

    def read_raw(table_name: str) -> DataFrame:
        return read_csv_typed(
            spark, f"{root}/raw/{table_name}", RAW_SCHEMAS[table_name]
        )

    def copy_to_layers(table_name: str, *layers: str) -> DataFrame:
        df = read_raw(table_name)
        for layer in layers:
            df = write_layer_table(df, root, layer, table_name)
        return df

    for table_name, layers in {
        "promotions": ("bronze", "silver"),
        "customers": ("bronze",),
    }.items():
        if files.exists(spark, f"{root}/raw/{table_name}"):
            copy_to_layers(table_name, *layers)
    sales, inventory = run_concurrently(
        spark,
        lambda: build_silver_sales(read_raw("sales"), root),
        lambda: copy_to_layers("inventory", "bronze", "silver"),
    )
    gold = write_layer_table(gold_sales(sales, inventory), root, "gold", "daily_sales")
    write_csv(gold, f"{root}/gold/daily_sales_csv", "overwrite")
    return gold
