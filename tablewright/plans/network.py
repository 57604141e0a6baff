"""Reach and quality of the mobile network: active users over any span of days, and monthly quality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import month_start_date
from tablewright.plans._sql import sql_date
from tablewright.plans.telecom import USAGE, parse_event_date
from tablewright.sources import output_location, read_table, source_tag, write_table

# Days that each measure of active users looks back, the day itself included.
ACTIVE_SPANS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
# Sketches of 2**14 registers: a standard error of 0.8%, and 16 KB a day at most.
SKETCH_BITS = 14


def daily_summaries(events: DataFrame) -> DataFrame:
    """A sketch of the distinct users of every ``day`` with usage; summaries of any days can be merged."""
    dated = events.where("event_date IS NOT NULL")
    return dated.groupBy(F.col("event_date").alias("day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )


def active_users(summaries: DataFrame, spans: Mapping[str, int] = ACTIVE_SPANS) -> DataFrame:
    """Distinct users in spans of days that end on each day from the first to the last, from daily summaries.

    Every summary is handed to the days whose spans hold it, so the work does not grow with the events.
    """
    days = summaries.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans.values()) - 1))).alias("ahead")
    seen = summaries.select("day", "users", ahead).withColumn("day", F.date_add("day", F.col("ahead")))
    merged = seen.groupBy("day").agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < length, F.col("users")))).alias(name)
            for name, length in spans.items()
        ]
    )
    return days.join(merged, "day", "left").na.fill(0, list(spans))


def network_quality(events: DataFrame) -> DataFrame:
    """Dropped calls and exact latency percentiles per city and month, and the change from the month before.

    Events are first counted per latency, so a percentile is found among a few hundred values whatever the
    number of events.
    """
    group = ["city", "month"]
    values = events.groupBy("city", month_start_date("event_date").alias("month"), "latency_ms").agg(
        F.count("*").alias("events"), F.sum("dropped_calls").alias("dropped")
    )
    known = F.when(F.col("latency_ms").isNotNull(), F.col("events")).otherwise(0)
    up_to = Window.partitionBy(*group).orderBy(F.col("latency_ms").asc_nulls_first())
    counted = values.withColumns({"below": F.sum(known).over(up_to), "all": F.sum(known).over(Window.partitionBy(*group))})

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("below") >= percent * F.col("all"), F.col("latency_ms")))

    monthly = counted.groupBy(*group).agg(
        F.sum("events").alias("events"),
        (F.sum("dropped") / F.sum("events")).alias("dropped_call_rate"),
        percentile(50).alias("median_latency_ms"),
        percentile(95).alias("p95_latency_ms"),
    )
    by_month = Window.partitionBy("city").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    change = F.when(follows, F.col("p95_latency_ms") - F.lag("p95_latency_ms").over(by_month))
    return monthly.withColumn("p95_change_ms", change)


def active_users_job(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Store one summary of users per day, and count daily, weekly and monthly active users from them."""
    path = output_location(spark, f"telecom_daily_users-{source_tag(source_dir)}", output_path)
    write_table(daily_summaries(parse_event_date(read_table(spark, source_dir, USAGE))), path)
    return active_users(spark.read.parquet(path))


def network_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly network quality of every city."""
    return network_quality(parse_event_date(read_table(spark, source_dir, USAGE)))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

EXACT_ACTIVE_USERS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, {sql_date('event_date')} AS day FROM usage_events),
     d AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM u)
SELECT d.day, COUNT(DISTINCT CASE WHEN u.day = d.day THEN user_id END) AS daily_users,
       COUNT(DISTINCT CASE WHEN u.day > d.day - 7 THEN user_id END) AS weekly_users, COUNT(DISTINCT user_id) AS monthly_users
FROM d LEFT JOIN u ON u.day BETWEEN d.day - 29 AND d.day GROUP BY 1"""

NETWORK_QUALITY_SQL = f"""
WITH m AS (SELECT city, CAST(date_trunc('month', {sql_date('event_date')}) AS DATE) AS month, COUNT(*) AS events,
                  SUM(dropped_calls) / COUNT(*) AS dropped_call_rate, quantile_disc(latency_ms, 0.5) AS median_latency_ms,
                  quantile_disc(latency_ms, 0.95) AS p95_latency_ms FROM usage_events GROUP BY 1, 2)
SELECT m.*, m.p95_latency_ms - b.p95_latency_ms AS p95_change_ms
FROM m LEFT JOIN m b ON b.city IS NOT DISTINCT FROM m.city AND b.month = m.month - INTERVAL 1 MONTH"""
