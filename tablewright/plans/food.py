"""Food delivery delays: late orders, the most delayed partner and the worst delay reason.

The operators take the names of the expected and actual delivery columns, so they run on any
order table that carries both times; the jobs read the delivery trips table, where the promised
time is the expected delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import elapsed, parse_timestamp
from tablewright.operators import best_group
from tablewright.plans._sql import sql_hours
from tablewright.sources import read_table

TABLE = "delivery_trips"
DELAYED_THRESHOLD_HOURS = 2.0


def compute_delay(df: DataFrame, expected: str = "expected_delivery", actual: str = "actual_delivery") -> DataFrame:
    """``delay_hours`` from expected to actual delivery, floored at 0; text times are parsed first."""
    types = dict(df.dtypes)

    def as_ts(c: str) -> Column:
        return parse_timestamp(c) if types.get(c) == "string" else F.col(c)

    return df.withColumn("delay_hours", elapsed(as_ts(actual), as_ts(expected), "hours"))


def get_delayed_orders(
    df: DataFrame, threshold: float = DELAYED_THRESHOLD_HOURS, expected: str = "expected_delivery", actual: str = "actual_delivery"
) -> DataFrame:
    """Orders whose delay is strictly above ``threshold`` hours (the delay is recomputed)."""
    return compute_delay(df, expected, actual).filter(F.col("delay_hours") > F.lit(threshold))


def most_delayed_partner(df: DataFrame) -> DataFrame:
    """One row: the partner with the largest total delay."""
    return best_group(df, ["partner"], F.sum("delay_hours"), "total_delay")


def most_common_delay_reason(df: DataFrame) -> DataFrame:
    """One row: the reason with the highest mean delay (not the most frequent one)."""
    return best_group(df, ["delay_reason"], F.avg("delay_hours"), "avg_delay")


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = read_table(spark, source_dir, TABLE)
    return compute_delay(trips, expected="promised_ts", actual="actual_ts")


def delayed_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders more than two hours late."""
    trips = read_table(spark, source_dir, TABLE)
    late = get_delayed_orders(trips, expected="promised_ts", actual="actual_ts")
    return late.select("trip_id", "partner", "promised_ts", "actual_ts", "delay_reason", "delay_hours")


def most_delayed_partner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner with the largest total delay."""
    return most_delayed_partner(_orders(spark, source_dir))


def top_delay_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay reason with the highest mean delay."""
    return most_common_delay_reason(_orders(spark, source_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_DELAYS = f"SELECT *, {sql_hours('actual_ts', 'promised_ts')} AS delay_hours FROM delivery_trips"

DELAYED_ORDERS_SQL = f"""
SELECT trip_id, partner, promised_ts, actual_ts, delay_reason, delay_hours FROM ({_DELAYS}) d WHERE delay_hours > 2.0"""
MOST_DELAYED_PARTNER_SQL = f"""
SELECT partner, SUM(delay_hours) AS total_delay FROM ({_DELAYS}) d GROUP BY partner
ORDER BY total_delay DESC NULLS LAST, partner ASC NULLS FIRST LIMIT 1"""
TOP_DELAY_REASON_SQL = f"""
SELECT delay_reason, AVG(delay_hours) AS avg_delay FROM ({_DELAYS}) d GROUP BY delay_reason
ORDER BY avg_delay DESC NULLS LAST, delay_reason ASC NULLS FIRST LIMIT 1"""
