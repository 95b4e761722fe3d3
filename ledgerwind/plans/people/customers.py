"""Clean the customer file, audit the changes and detect duplicate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerwind.functions.text import valid_email
from ledgerwind.operators.cleaning import (
    impute_invalid,
    normalize_missing,
    parse_columns,
)
from ledgerwind.operators.constraints import check_unique
from ledgerwind.operators.medians import exact_median
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_strings, write_csv
from ledgerwind.workspace import materialize

# Defaults for missing or invalid values.
FILL_DEFAULTS = {"name": "Unknown", "email": "abc@mail.example", "city": "Pune"}

UNIQUE_CONSTRAINTS = {"customer_id": "primary_key", "email": "unique"}


def clean_customers(
    customers: DataFrame, fill_defaults: Mapping[str, str] = FILL_DEFAULTS
) -> DataFrame:
    """Deduplicate rows, then replace invalid emails, impute invalid ages with the median and fill nulls.

    Deduplication runs first so that duplicates cannot skew the median.
    """
    imputed = impute_invalid(
        _normalize_and_deduplicate(customers), "age", valid=col("age") > 0
    )
    return imputed.withColumn("email", valid_email("email")).fillna(dict(fill_defaults))


def clean_customer_file(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Clean the customer CSV at ``source`` and overwrite the CSV at ``target`` with the result."""
    cleaned = clean_customers(
        parse_columns(read_csv_strings(spark, source), SCHEMAS["customer_file"])
    )
    write_csv(cleaned, target, "overwrite")
    return cleaned


def audit_cleaning(customers: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows dropped and values replaced by :func:`clean_customers`."""
    deduplicated = materialize(
        normalize_missing(customers).groupBy(*customers.columns).count()
    )
    valid_age = when(col("age") > 0, col("age"))
    return deduplicated.agg(
        zeroifnull(F.sum("count")).alias("rows_read"),
        count("*").alias("rows_kept"),
        count_if(valid_email("email").isNull()).alias("emails_replaced"),
        count_if(valid_age.isNull()).alias("ages_repaired"),
        count_if(col("name").isNull()).alias("names_filled"),
        count_if(col("city").isNull()).alias("cities_filled"),
        lit(exact_median(deduplicated, valid_age)).cast("double").alias("median_age"),
    )


def find_unique_violations(
    customers: DataFrame, constraints: Mapping[str, str] = UNIQUE_CONSTRAINTS
) -> DataFrame:
    """Return each row once per unique constraint it violates, tagged with that constraint."""
    key_structs = [
        struct(
            lit(constraint).alias("constraint"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("key_value"),
        )
        for column, constraint in constraints.items()
    ]
    return check_unique(
        customers.select("*", inline(array(*key_structs))), ["column_name", "key_value"]
    )


def _normalize_and_deduplicate(customers: DataFrame) -> DataFrame:
    return materialize(normalize_missing(customers).distinct())
