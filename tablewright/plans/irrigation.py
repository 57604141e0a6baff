"""Farm irrigation: monthly water per crop and the thirstiest crop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import month_start_date, parse_date
from tablewright.operators import best_group, summarize
from tablewright.operators.results import first_value
from tablewright.sources import read_export

READING_EXPORT = {
    "crop_type": "string",
    "irrigation_date": parse_date,
    "liters_used": "double",
}


def load_irrigation_data(spark: SparkSession, path: str) -> DataFrame:
    """CSV meter readings with ``irrigation_date`` parsed."""
    return read_export(spark, path, READING_EXPORT)


def with_month(df: DataFrame) -> DataFrame:
    """``month``: the first day of the reading's month, as a date."""
    return df.withColumn("month", month_start_date("irrigation_date"))


def filter_valid(df: DataFrame) -> DataFrame:
    """Readings with ``liters_used >= 0``."""
    return df.filter(F.col("liters_used") >= 0)


def monthly_crop_water(df: DataFrame) -> DataFrame:
    """Water per crop and month."""
    return summarize(df, ["crop_type", "month"], {"total_liters": F.sum("liters_used")})


def top_crop_by_month(df: DataFrame) -> DataFrame:
    """The crop with the most water over all months (despite the name), ties to the smaller crop."""
    return best_group(df, ["crop_type"], F.sum("liters_used"), "total_liters")


def top_crop_name(df: DataFrame) -> str | None:
    """Name of the crop with the most water."""
    return first_value(top_crop_by_month(df), "crop_type")
