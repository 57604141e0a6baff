"""Vaccine batch stability: complete batches, potency window, shelf life and release readiness."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import add_days, age_days, days_between, parse_date
from tablewright.operators import count_where, require
from tablewright.operators.results import first_value
from tablewright.sources import read_export

REQUIRED = ("batch_id", "product_name", "manufacture_date", "expiry_date", "potency_pct")
REVIEW_AFTER_DAYS = 30
RELEASED = "RELEASED"

BATCH_EXPORT = {
    "batch_id": "string",
    "product_name": "string",
    "manufacture_date": parse_date,
    "expiry_date": parse_date,
    "potency_pct": "double",
    "release_status": "string",
}


def load_vaccine_batches(spark: SparkSession, path: str) -> DataFrame:
    """CSV batches with both dates parsed."""
    return read_export(spark, path, BATCH_EXPORT)


def drop_incomplete_batches(df: DataFrame) -> DataFrame:
    """Batches with every required field present."""
    return require(df, REQUIRED)


def add_stability_dates(df: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """``shelf_life_days``, ``review_date`` (manufacture + 30 days) and ``days_since_manufacture``."""
    return df.withColumns(
        {
            "shelf_life_days": days_between("expiry_date", "manufacture_date"),
            "review_date": add_days("manufacture_date", REVIEW_AFTER_DAYS),
            "days_since_manufacture": age_days("manufacture_date", as_of),
        }
    )


def filter_potency_range(df: DataFrame, low: float, high: float) -> DataFrame:
    """Batches with potency in ``[low, high]``."""
    return df.filter(F.col("potency_pct").between(low, high))


def count_release_ready_batches(df: DataFrame) -> DataFrame:
    """One row: released batches with a potency reading."""
    ready = (F.col("release_status") == RELEASED) & F.col("potency_pct").isNotNull()
    return count_where(df, "ready_count", ready)


def stability_review(batches: DataFrame, low: float = 96, high: float = 99, as_of: str = "2026-01-01") -> DataFrame:
    """Complete batches in the potency window with their stability dates."""
    return add_stability_dates(filter_potency_range(drop_incomplete_batches(batches), low, high), as_of)


def release_ready_count(df: DataFrame) -> int:
    """Released batches with a potency reading, as an int."""
    return first_value(count_release_ready_batches(df), "ready_count", 0)
