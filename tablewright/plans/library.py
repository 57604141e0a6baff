"""Library circulation: loan length and borrows per category.

The loan length is the whole time from borrowing to return; there is no due date, so a "late
day" count here is the loan length itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import days_between, parse_date
from tablewright.operators import count_by, top_rows
from tablewright.operators.results import first_tuple
from tablewright.sources import read_export

LOAN_EXPORT = {
    "category": "string",
    "borrow_date": parse_date,
    "return_date": parse_date,
}


def load_circulation_data(spark: SparkSession, path: str) -> DataFrame:
    """CSV loans with both dates parsed."""
    return read_export(spark, path, LOAN_EXPORT)


def with_late_days(df: DataFrame) -> DataFrame:
    """``days = return_date - borrow_date``."""
    return df.withColumn("days", days_between("return_date", "borrow_date"))


def filter_valid_loans(df: DataFrame) -> DataFrame:
    """Loans with ``days >= 0``, which also drops loans not yet returned."""
    return df.filter(F.col("days") >= 0)


def category_popularity(df: DataFrame) -> DataFrame:
    """Loans per category."""
    return count_by(df, ["category"], "borrows")


def top_category(popularity_df: DataFrame) -> DataFrame:
    """The most borrowed category, ties to the smaller name."""
    return top_rows(popularity_df, "borrows", 1, ["category"])


def top_category_value(popularity_df: DataFrame) -> tuple | None:
    """``(category, borrows)`` of the most borrowed category."""
    return first_tuple(top_category(popularity_df), ["category", "borrows"])
