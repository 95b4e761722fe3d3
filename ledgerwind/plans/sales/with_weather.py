"""Enrich sales with weather data for each store's city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import IntegerType

from ledgerwind.functions.columns import all_present
from ledgerwind.functions.dates import parse_timestamp
from ledgerwind.functions.numbers import finite, line_amount
from ledgerwind.operators.cleaning import compute_once, parse_columns
from ledgerwind.operators.constraints import (
    check_not_null,
    check_type_bounds,
    first_violated_rule,
)
from ledgerwind.operators.ranking import first_per_key
from ledgerwind.plans.sales.lines import (
    DEFAULT_CITY,
    SALE_COLUMNS,
    STORE_CITIES,
    check_sale_time,
    impute_and_filter_lines,
    store_city,
    write_cleaned_sales,
)
from ledgerwind.plans.weather.answers import parse_responses, read_responses
from ledgerwind.plans.weather.daily import (
    flatten_complete_weather,
    get_latest_daily_weather,
)
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_with_lineage
from ledgerwind.sources.tables import AppendTable
from ledgerwind.sources.weather_service import (
    RecordedService,
    Service,
    build_weather_requests,
)
from ledgerwind.values import create_dataframe
from ledgerwind.workspace import run_concurrently, materialize

SALES_SCHEMA = """
    sale_id bigint, customer_id bigint, product_id bigint, store_code int, quantity int, price double,
    sold_at timestamp_ntz, temperature double, humidity double"""

# Maps alternative column names in source files to their canonical names.
HEADER_NAMES = {"store_id": "store_code", "timestamp": "sold_at"}

_CITIES = sorted({*STORE_CITIES.values(), DEFAULT_CITY})


def sales_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the sales table, with one row per ``sale_id``. A load scans only the ID ranges in the incoming batch."""
    return AppendTable(spark, f"{target}/sales", SALES_SCHEMA, ranged_by="sale_id")


def quarantine_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of rejected lines and their rejection ``reason``."""
    schema = f"{SCHEMAS['store_sales']}, reason string"
    return AppendTable(
        spark, f"{target}/quarantine", schema, ranged_by="coalesce(sale_id, line_id)"
    )


def quarantine_lines(validated: DataFrame, target: str) -> None:
    """Idempotently insert lines with a non-null ``reason`` into the quarantine table."""
    table = quarantine_table(validated.sparkSession, target)
    table.insert_if_absent(
        validated.filter(col("reason").isNotNull()),
        ["line_id", *SALE_COLUMNS],
        ["reason"],
    )


def validate_lines(cleaned_lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first sales table constraint each line violates, or null if valid."""
    required_cols = ("sale_id", "customer_id", "product_id", "store_code")
    rules = [
        *[check_not_null(name, f"no_{name}") for name in required_cols],
        check_type_bounds("quantity", IntegerType(), "quantity_too_large"),
        check_sale_time(),
    ]
    return cleaned_lines.withColumn("reason", first_violated_rule(rules))


def fetch_current_weather(cities: DataFrame, service: Service) -> DataFrame:
    """Fetch ``temperature`` and ``humidity`` for each distinct ``city``. Failed lookups yield nulls."""
    responses = service(build_weather_requests(cities, "name"))
    parsed = parse_responses(
        responses, "name", "main struct<temp double, humidity double>"
    )
    return materialize(
        parsed.select("city", "answer.main.*").withColumnRenamed("temp", "temperature")
    )


def enrich_with_weather(sales: DataFrame, service: Service) -> DataFrame:
    """Join each sale with the result of :func:`fetch_current_weather` for its store's city."""
    weather = fetch_current_weather(
        create_dataframe(
            sales.sparkSession, [(city,) for city in _CITIES], "city string"
        ),
        service,
    )
    # The service returns one response per request, so the broadcast table has one row per store city.
    return sales.withColumn("city", store_city()).join(
        broadcast(weather), "city", "left"
    )


def load_sales(lines: DataFrame, service: Service, target: str) -> DataFrame:
    """Clean the lines, add weather, insert the first valid line per new ``sale_id``, and return the sales table.

    Also writes the ``cleaned`` CSV and the ``quarantine`` table under ``target``.
    """
    table = sales_table(lines.sparkSession, target)
    validated = validate_lines(impute_and_filter_lines(materialize(lines)))
    valid_lines = validated.filter(col("reason").isNull()).withColumn(
        "sold_at", parse_timestamp("sold_at")
    )
    run_concurrently(
        lines.sparkSession,
        lambda: write_cleaned_sales(validated, f"{target}/cleaned"),
        lambda: quarantine_lines(validated, target),
        lambda: table.insert_if_absent(
            enrich_with_weather(valid_lines, service), ["sale_id"], ["line_id"]
        ),
    )
    return table.read()


def load_sales_file(
    spark: SparkSession, source: str, weather_log: str, target: str
) -> DataFrame:
    """Load the sales CSV at ``source`` into ``target``, enriched with the latest weather from ``weather_log``."""
    lines = parse_columns(
        read_csv_with_lineage(spark, source).withColumnsRenamed(HEADER_NAMES),
        SCHEMAS["store_sales"],
    )
    return load_sales(
        lines, RecordedService(read_responses(spark, weather_log)), target
    )


def daily_sales_with_weather(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate sale count and revenue per city and day, and join the city's latest weather fetched that day."""
    positive_lines = lines.filter((finite("price") > 0) & (finite("quantity") > 0))
    parsed_lines = compute_once(
        positive_lines, sale_date=parse_timestamp("sold_at").cast("date")
    ).select(
        "sale_id",
        "line_id",
        "sale_date",
        store_city().alias("city"),
        line_amount("quantity", "price").alias("amount"),
    )
    sales = first_per_key(
        parsed_lines.filter(all_present("sale_id", "sale_date")),
        ["sale_id"],
        ["line_id"],
    )
    daily_sales = sales.groupBy("sale_date", "city").agg(
        count("*").alias("sale_count"), F.sum("amount").alias("revenue")
    )
    weather = get_latest_daily_weather(
        flatten_complete_weather(responses.filter(col("city").isin(_CITIES)))
    ).select(col("day").alias("sale_date"), "city", "temp_c", "humidity", "description")
    return daily_sales.join(weather, ["sale_date", "city"], "left")
