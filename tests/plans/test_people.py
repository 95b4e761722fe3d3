"""Test the customer and employee jobs on small files. All names and addresses are synthetic."""

from ledgerwind.plans.people import customers, employees, queries
from ledgerwind.sources.csv import read_csv_typed
from tests.support import collect_rows, make_source_df


def test_cleans_customer_file_and_overwrites_output(spark, tmp_path):
    source = tmp_path / "customers.csv"
    target = str(tmp_path / "cleaned")
    source.write_text(
        "customer_id,name,email,age,city\n"
        '1," Ro, ""Jo""\nLee",jo@mail.example,20,Orvenna\n'
        "2,NaN,no-at-sign,30,\n"
        "2,,no-at-sign,30,N/A\n"
        "3,Al,al@,0,Quessary\n"
    )
    for _ in range(2):
        cleaned_df = customers.clean_customer_file(spark, str(source), target)
    assert collect_rows(read_csv_typed(spark, target, cleaned_df.schema)) == [
        (1, ' Ro, "Jo"\nLee', "jo@mail.example", 20.0, "Orvenna"),
        (2, "Unknown", "abc@mail.example", 30.0, "Pune"),
        (3, "Al", "abc@mail.example", 25.0, "Quessary"),
    ]


def test_duplicate_employees_do_not_bias_median_salary(spark, tmp_path):
    source = tmp_path / "employees.csv"
    rows = [
        (1, "hr", 600),
        (1, "hr", 600),
        (2, " IT", 550),
        (3, "r&d", 0),
        (4, "", 650),
        (5, "FINANCE", 720),
    ]
    source.write_text(
        "emp_id,name,email,joining_date,department , salary\n"
        + "".join(
            f"{emp_id},,,,{department},{salary}\n"
            for emp_id, department, salary in rows
        )
    )
    cleaned_df = employees.clean_employee_file(
        spark, str(source), str(tmp_path / "cleaned")
    )
    assert collect_rows(cleaned_df.select("emp_id", "department", "salary")) == [
        (1, "Human Resources", 600.0),
        (2, "Information Technology", 550.0),
        (3, "R&D", 625.0),
        (4, None, 650.0),
        (5, "Finance", 720.0),
    ]


def test_unique_violations_include_constraint_name(spark):
    rows = [
        {"customer_id": 1, "name": "A", "email": "x"},
        {"customer_id": 1, "name": "B"},
        {"name": "C", "email": "x"},
    ]
    violations_df = customers.find_unique_violations(
        make_source_df(spark, "customer_file", rows)
    ).select("name", "constraint")
    assert collect_rows(violations_df) == [
        ("A", "primary_key"),
        ("A", "unique"),
        ("B", "primary_key"),
        ("C", "unique"),
    ]


def test_imputes_invalid_salaries_with_single_approximate_median(spark, tables):
    rows = queries.employee_salary_approx_repair(spark, tables).collect()
    valid_salaries = [row.salary for row in rows if not row.was_repaired]
    [imputed_salary] = {row.salary for row in rows if row.was_repaired}
    assert valid_salaries == [
        row.original_salary for row in rows if (row.original_salary or 0) > 0
    ]
    assert max(
        sum(v < imputed_salary for v in valid_salaries),
        sum(v > imputed_salary for v in valid_salaries),
    ) <= 0.501 * len(valid_salaries)
