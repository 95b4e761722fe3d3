"""Clean and validate store sales lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType, IntegerType

from ledgerwind.functions.dates import parse_timestamp
from ledgerwind.functions.numbers import nan_to_null
from ledgerwind.operators.cleaning import MedianFn, impute_median
from ledgerwind.operators.constraints import (
    Rule,
    check_predicate,
    check_type_bounds,
    find_violations,
)
from ledgerwind.operators.medians import exact_median
from ledgerwind.sources.csv import write_csv
from ledgerwind.workspace import materialize

SALE_COLUMNS = (
    "sale_id",
    "customer_id",
    "product_id",
    "store_code",
    "quantity",
    "price",
    "sold_at",
)
DEFAULT_QUANTITY = 1.0

# Mapping from store code to city, with a default for unknown codes.
STORE_CITIES = {1: "Orvenna", 2: "Taldrith", 3: "Quessary", 4: "Brimmolt"}
DEFAULT_CITY = "Orvenna"


def store_city() -> Column:
    """Map ``store_code`` to its city, falling back to ``DEFAULT_CITY``."""
    city_cases = [
        when(col("store_code") == code, city) for code, city in STORE_CITIES.items()
    ]
    return coalesce(*city_cases, lit(DEFAULT_CITY))


def impute_and_filter_lines(
    lines: DataFrame, median_fn: MedianFn = exact_median
) -> DataFrame:
    """Impute missing prices with the overall median and quantities with 1, then keep rows where both are positive."""
    imputed = impute_median(lines, "price", median_fn).fillna(
        {"quantity": DEFAULT_QUANTITY}
    )
    return imputed.filter((col("price") > 0) & (col("quantity") > 0))


def write_cleaned_sales(cleaned_lines: DataFrame, target: str) -> DataFrame:
    """Deduplicate the cleaned sales, overwrite the CSV at ``target``, and return the written rows."""
    deduplicated = materialize(cleaned_lines.select(*SALE_COLUMNS).distinct())
    write_csv(deduplicated, target, "overwrite")
    return deduplicated


def check_sale_time() -> Rule:
    """Return a rule requiring ``sold_at`` to be a valid timestamp in the source file's format."""
    return check_predicate(
        "sold_at", parse_timestamp("sold_at").isNotNull(), "bad_time"
    )


def find_check_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and violated check constraint or type bound. Nulls and NaNs are not violations."""
    rules = [
        check_predicate("quantity", col("quantity") > 0, "quantity_positive"),
        check_predicate("price", col("price") >= 0, "price_not_negative"),
        check_type_bounds("quantity", IntegerType(), "quantity_bounds"),
        check_type_bounds("price", DecimalType(10, 2), "price_bounds"),
    ]
    normalized = lines.withColumns(
        {name: nan_to_null(name) for name in ("quantity", "price")}
    )
    return find_violations(normalized, rules).select("line_id", "rule")
