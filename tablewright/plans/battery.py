"""Electric vehicle battery swaps: valid swaps, monthly energy per battery type and the top type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import month_start, parse_date
from tablewright.operators import best_group, summarize
from tablewright.operators.results import first_tuple
from tablewright.sources import read_export

SWAP_EXPORT = {
    "swap_id": "string",
    "station_id": "string",
    "battery_type": "string",
    "energy_kwh": "double",
    "swap_date": parse_date,
    "status": "string",
}


def load_battery_swap_data(spark: SparkSession, path: str) -> DataFrame:
    """CSV swaps with ``swap_date`` parsed."""
    return read_export(spark, path, SWAP_EXPORT)


def add_swap_month(df: DataFrame) -> DataFrame:
    """``swap_month``: the first instant of the swap's month."""
    return df.withColumn("swap_month", month_start("swap_date"))


def filter_valid_swaps(df: DataFrame) -> DataFrame:
    """Swaps with non-negative energy and a battery type."""
    return df.filter((F.col("energy_kwh") >= 0) & F.col("battery_type").isNotNull())


def monthly_battery_energy(df: DataFrame) -> DataFrame:
    """Exactly ``battery_type``, ``swap_month``, ``total_energy_kwh``."""
    return summarize(df, ["battery_type", "swap_month"], {"total_energy_kwh": F.sum("energy_kwh")})


def top_battery_type(monthly_df: DataFrame) -> DataFrame:
    """From the monthly table: the battery type with the most energy over all months (no row when empty)."""
    return best_group(monthly_df, ["battery_type"], F.sum("total_energy_kwh"), "total_energy_kwh")


def top_battery_type_value(monthly_df: DataFrame) -> tuple:
    """``(battery_type, total_energy_kwh)``, or ``("", 0.0)`` when there are no valid swaps."""
    return first_tuple(top_battery_type(monthly_df), ["battery_type", "total_energy_kwh"], ("", 0.0))
