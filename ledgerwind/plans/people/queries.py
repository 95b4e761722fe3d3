"""Customer and employee jobs that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.operators.constraints import find_duplicate_keys
from ledgerwind.operators.medians import approximate_median
from ledgerwind.plans.people import customers, employees
from ledgerwind.sources.catalog import read_table
from ledgerwind.sources.csv import export_temp_csv
from ledgerwind.sources.tables import write_table
from ledgerwind.workspace import new_folder


def customer_file_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the customer file, replace invalid emails and ages, and fill missing values."""
    source = export_temp_csv(read_table(spark, tables, "customer_file"))
    return customers.clean_customer_file(spark, source, new_folder(spark, "customers"))


def customer_cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows dropped and values replaced when cleaning the customer file."""
    return customers.audit_cleaning(read_table(spark, tables, "customer_file"))


def customer_unique_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Return duplicate customer IDs and emails, and write out the violating rows for correction."""
    violations = customers.find_unique_violations(
        read_table(spark, tables, "customer_file")
    )
    written = write_table(violations, new_folder(spark, "customer-violations"))
    return find_duplicate_keys(written, ["column_name", "key_value"])


def employee_file_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the employee file, replace invalid emails and salaries, and standardize departments."""
    source = export_temp_csv(read_table(spark, tables, "employee_file"))
    return employees.clean_employee_file(spark, source, new_folder(spark, "employees"))


def employee_salary_approx_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct employee row's salary before and after imputation with a single-pass approximate median."""
    imputed = employees.impute_salaries(
        read_table(spark, tables, "employee_file"), approximate_median
    )
    return imputed.select("emp_id", "original_salary", "was_repaired", "salary")
