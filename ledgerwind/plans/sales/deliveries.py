"""Load numbered deliveries (batches of sales files) using sender-specific headers and store lookups."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerwind.functions.columns import named
from ledgerwind.functions.dates import parse_timestamp
from ledgerwind.operators.cleaning import parse_columns
from ledgerwind.operators.joins import size_aware_join
from ledgerwind.plans.sales.lines import SALE_COLUMNS, impute_and_filter_lines
from ledgerwind.plans.sales.with_weather import (
    fetch_current_weather,
    validate_lines,
    quarantine_lines,
)
from ledgerwind.plans.weather.answers import read_responses
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_with_lineage, read_csv_typed
from ledgerwind.sources.tables import AppendTable
from ledgerwind.sources.weather_service import RecordedService, Service
from ledgerwind.values import create_dataframe
from ledgerwind.workspace import run_concurrently, materialize

HEADER = "sale_id,customer_id,product_id,store_id,quantity,price,timestamp"
STORE_SCHEMA = "store_id int, city string"
SALES_SCHEMA = """
    sale_id bigint, delivery int, customer_id bigint, product_id bigint, store_id int, city string, quantity int,
    price double, sold_at timestamp_ntz, temperature double, humidity double"""


class StoreLookup(NamedTuple):
    """Lookup table from ``store_id`` to ``city``, with a default city for unmatched stores."""

    cities: DataFrame
    default_city: str


def load_delivery(
    spark: SparkSession,
    source: str,
    delivery: int,
    stores: str,
    default_city: str,
    weather_log: str,
    target: str,
    header: str = HEADER,
) -> DataFrame:
    """Load the CSV files at ``source`` as one delivery and return the sales table at ``target``.

    ``stores`` is the path to a CSV of store IDs and cities. ``header`` lists the source column names for the
    sale, customer, product, store, quantity, price and timestamp, in that order.
    """
    store_lookup = StoreLookup(
        read_csv_typed(spark, stores, STORE_SCHEMA), default_city
    )
    service = RecordedService(read_responses(spark, weather_log))
    return store_delivery(
        read_delivery(spark, source, header), delivery, store_lookup, service, target
    )


def read_delivery(spark: SparkSession, source: str, header: str = HEADER) -> DataFrame:
    """Read a delivery as typed sales lines, numbered by file name and then by position in the file."""
    lines = read_csv_with_lineage(spark, source)
    column_mapping = dict(zip(SALE_COLUMNS, header.split(","), strict=True))
    if missing := [
        name for name in column_mapping.values() if name not in lines.columns
    ]:
        raise ValueError(f"The header of {source} lacks {', '.join(missing)}")
    renamed = lines.select(
        "line_id",
        *[named(src_col).alias(dst_col) for dst_col, src_col in column_mapping.items()],
    )
    return parse_columns(renamed, SCHEMAS["store_sales"])


def store_delivery(
    lines: DataFrame, delivery: int, stores: StoreLookup, service: Service, target: str
) -> DataFrame:
    """Clean the lines, quarantine invalid ones, and insert new sales enriched with their city's current weather."""
    spark = lines.sparkSession
    validated = validate_lines(impute_and_filter_lines(materialize(lines)))
    valid_lines = validated.filter(col("reason").isNull()).withColumnRenamed(
        "store_code", "store_id"
    )
    valid_lines = valid_lines.withColumns(
        {"sold_at": parse_timestamp("sold_at"), "delivery": lit(delivery)}
    )
    lines_with_city = size_aware_join(valid_lines, stores.cities, ["store_id"]).fillna(
        {"city": stores.default_city}
    )
    cities = stores.cities.select("city").union(
        create_dataframe(spark, [[stores.default_city]], "city string")
    )
    sales = size_aware_join(
        lines_with_city, fetch_current_weather(cities, service), ["city"]
    )

    table = AppendTable(
        spark, f"{target}/delivered_sales", SALES_SCHEMA, ranged_by="sale_id"
    )
    run_concurrently(
        spark,
        lambda: quarantine_lines(validated, target),
        lambda: table.insert_if_absent(sales, ["sale_id"], ["line_id"]),
    )
    return table.read()
