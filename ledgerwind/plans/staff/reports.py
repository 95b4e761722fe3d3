"""Reports on employees, roles and departments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from ledgerwind.operators.constraints import check_delete_restrict
from ledgerwind.operators.ranking import ranking_order, top_k_rows
from ledgerwind.plans.staff.organisation import Organisation


def employee_directory(
    staff: DataFrame, organisation: Organisation, employee_id: int | None = None
) -> DataFrame:
    """List employees in id order with role title, department and salary, optionally filtered by ``employee_id``."""
    if employee_id is not None:
        staff = staff.filter(col("employee_id") == employee_id)
    sorted_staff = _filter_assigned_staff(staff, organisation).orderBy("employee_id")
    return sorted_staff.select(
        "employee_id",
        "first_name",
        "last_name",
        "email",
        "hire_date",
        col("title").alias("role_title"),
        "department_name",
        "salary",
    )


def top_earners(staff: DataFrame, organisation: Organisation, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-paid employees. Ties are common, as salary is per role, and are broken by lowest id."""
    assigned_staff = _filter_assigned_staff(staff, organisation).select(
        "employee_id", "first_name", "last_name", "title", "department_name", "salary"
    )
    return top_k_rows(assigned_staff, ["salary"], k)


def salary_by_role(staff: DataFrame, organisation: Organisation) -> DataFrame:
    """Return the average salary and headcount per role title in use, highest salary first."""
    staff_with_roles = staff.join(organisation.roles, "role_code")
    role_stats = staff_with_roles.groupBy("title").agg(
        avg("salary").cast("double").alias("avg_salary"),
        count("*").alias("total_employees"),
    )
    return role_stats.orderBy(*ranking_order(["avg_salary"], ["title"]))


def delete_restrictions(staff: DataFrame, organisation: Organisation) -> DataFrame:
    """Count the employees referencing each role and department, and flag whether its deletion is blocked."""

    def check_restrictions(parent_name: str, parent_df: DataFrame) -> DataFrame:
        return check_delete_restrict(parent_df, staff, [f"{parent_name}_code"]).select(
            lit(parent_name).alias("parent"),
            col(f"{parent_name}_code").alias("code"),
            col("children").alias("referring_employees"),
            "blocked",
        )

    return check_restrictions("role", organisation.roles).union(
        check_restrictions("department", organisation.departments)
    )


def _filter_assigned_staff(staff: DataFrame, organisation: Organisation) -> DataFrame:
    """Join employees to their role and department, dropping those missing either."""
    return staff.join(organisation.roles, "role_code").join(
        organisation.departments, "department_code"
    )
