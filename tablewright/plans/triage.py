"""Emergency department triage: waits from arrival to the first doctor, per department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import elapsed, parse_timestamp
from tablewright.operators import distinct_values, mean_by

PRIORITY_CASES = ("Critical", "High")
ACTIVE = "ACTIVE"


def _as_timestamp(df: DataFrame, c: str) -> Column:
    return parse_timestamp(c) if dict(df.dtypes).get(c) == "string" else F.col(c)


def compute_wait_minutes(df: DataFrame) -> DataFrame:
    """``wait_minutes`` from ``arrival_time`` to ``doctor_start_time``, floored at 0; text is parsed."""
    wait = elapsed(_as_timestamp(df, "doctor_start_time"), _as_timestamp(df, "arrival_time"), "minutes")
    return df.withColumn("wait_minutes", wait)


def filter_priority_cases(df: DataFrame) -> DataFrame:
    """Critical and High cases with a known wait."""
    return df.filter(F.col("priority").isin(*PRIORITY_CASES) & F.col("wait_minutes").isNotNull())


def average_wait_by_department(df: DataFrame) -> DataFrame:
    """Mean known wait per department; departments whose waits are all unknown are omitted."""
    return mean_by(df.filter(F.col("wait_minutes").isNotNull()), ["department"], "wait_minutes", "avg_wait_minutes")


def list_active_departments(df: DataFrame) -> DataFrame:
    """Sorted distinct departments with an ACTIVE case, NULL first."""
    return distinct_values(df, "department", F.col("status") == ACTIVE)


def wait_by_department(cases: DataFrame) -> DataFrame:
    """Mean wait per department over Critical and High cases."""
    return average_wait_by_department(filter_priority_cases(compute_wait_minutes(cases)))
