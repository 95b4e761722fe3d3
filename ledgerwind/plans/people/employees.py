"""Clean the employee file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwind.functions.text import canonical_label, valid_email
from ledgerwind.operators.cleaning import (
    MedianFn,
    impute_invalid,
    normalize_missing,
    parse_columns,
)
from ledgerwind.operators.medians import exact_median
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_strings, write_csv
from ledgerwind.workspace import materialize

# Defaults for missing or invalid values.
FILL_DEFAULTS = {
    "name": "Unknown",
    "email": "abc@mail.example",
    "joining_date": "Unknown",
}

# Maps department abbreviations to full names.
DEPARTMENT_SYNONYMS = {"hr": "Human Resources", "it": "Information Technology"}


def impute_salaries(
    employees: DataFrame, median_fn: MedianFn = exact_median
) -> DataFrame:
    """Deduplicate rows, then impute missing and non-positive salaries with the median of the valid salaries.

    Adds the audit columns ``original_salary`` and ``was_repaired``.
    """
    is_valid = col("salary") > 0
    deduplicated = materialize(normalize_missing(employees).distinct())
    flagged = deduplicated.withColumns(
        {"original_salary": col("salary"), "was_repaired": ~is_valid.eqNullSafe(True)}
    )
    return impute_invalid(flagged, "salary", is_valid, median_fn)


def clean_employees(
    employees: DataFrame,
    synonyms: Mapping[str, str] = DEPARTMENT_SYNONYMS,
    fill_defaults: Mapping[str, str] = FILL_DEFAULTS,
) -> DataFrame:
    """Deduplicate rows, impute salaries, replace invalid emails, standardize departments and fill nulls."""
    imputed = impute_salaries(employees).select(*employees.columns)
    cleaned_columns = {
        "email": valid_email("email"),
        "department": canonical_label("department", synonyms),
    }
    return imputed.withColumns(cleaned_columns).fillna(dict(fill_defaults))


def clean_employee_file(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Clean the employee CSV at ``source`` and overwrite the CSV at ``target`` with the result."""
    cleaned = clean_employees(
        parse_columns(read_csv_strings(spark, source), SCHEMAS["employee_file"])
    )
    write_csv(cleaned, target, "overwrite")
    return cleaned
