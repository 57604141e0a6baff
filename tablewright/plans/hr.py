"""Employees: poor performers, department membership and payroll written as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import label
from tablewright.operators import with_match, without_match
from tablewright.sources import run_sql

EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "full_name", "department_id", "salary"]
POOR = "Poor"

# Payroll of well-paid employees per department, as SQL over the view "employees".
DEPARTMENT_PAYROLL_QUERY = """
SELECT department_id, SUM(salary) AS Totalsal
FROM employees
WHERE salary > {floor}
GROUP BY department_id
ORDER BY Totalsal DESC
"""
HIGH_EARNERS_QUERY = "SELECT first_name, last_name, salary FROM employees WHERE salary > {floor}"


def fill_full_name(df: DataFrame) -> DataFrame:
    """A NULL ``full_name`` becomes first and last name joined by a space (NULL parts skipped)."""
    return df.withColumn("full_name", F.coalesce(F.col("full_name"), label(" ", "first_name", "last_name")))


def poor_performers(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Employees rated Poor: ``full_name`` (filled in), ``department``, ``rating``."""
    joined = fill_full_name(employees.join(reviews, "employee_id", "inner"))
    return joined.filter(F.col("rating") == POOR).select("full_name", "department", "rating")


def with_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees joined to their department."""
    return employees.join(departments, "department_id", "inner")


def in_known_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees whose department exists, once each."""
    return with_match(employees, departments, "department_id")


def without_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees with a NULL or unknown department."""
    return without_match(employees, departments, "department_id")


def high_earners(spark: SparkSession, employees: DataFrame, floor: float = 4000) -> DataFrame:
    """Name and salary of employees paid more than ``floor``, in SQL."""
    return run_sql(spark, HIGH_EARNERS_QUERY.format(floor=float(floor)), employees=employees)


def department_payroll(spark: SparkSession, employees: DataFrame, floor: float = 7000) -> DataFrame:
    """Total salary per department among employees paid more than ``floor``, largest first, in SQL."""
    return run_sql(spark, DEPARTMENT_PAYROLL_QUERY.format(floor=float(floor)), employees=employees)
