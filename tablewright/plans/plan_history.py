"""Which rate plan a subscriber held when, and usage by the plan held on the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import month_start_date
from tablewright.operators.timeline import as_of_join, latest_before
from tablewright.plans._sql import sql_date
from tablewright.plans.telecom import PLANS, USAGE, parse_event_date
from tablewright.sources import output_location, read_table, source_tag, write_table

CHANGES = "plan_changes"
_DAY_MICROS = 86_400_000_000
_SLOT_DAYS = 90


def _micros(c: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c))


def plan_history(changes: DataFrame) -> DataFrame:
    """One row per stretch in which a user holds one plan: ``valid_from`` until ``valid_to``, NULL if still held.

    Of several changes at one instant the one with the greatest id holds.  A change to the plan already held
    starts no stretch, and times without a plan have none.
    """
    held = (
        changes.where("user_id IS NOT NULL AND changed_at IS NOT NULL")
        .groupBy("user_id", "changed_at")
        .agg(F.max_by(F.struct("plan_id"), "change_id").alias("held"))
        .withColumns({"at": _micros("changed_at"), "back": -_micros("changed_at")})
    )
    width = _SLOT_DAYS * _DAY_MICROS
    after = latest_before(held, ["user_id"], ["at"], "held", "before", width)
    starts = after.where(F.col("before").isNull() | ~F.col("held.plan_id").eqNullSafe(F.col("before.plan_id")))
    # Seen backwards in time, the next start is the latest one before.
    ended = latest_before(starts, ["user_id"], ["back"], "changed_at", "valid_to", width)
    return ended.where("held.plan_id IS NOT NULL").select(
        "user_id", "held.plan_id", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def usage_by_held_plan(events: DataFrame, changes: DataFrame, plans: DataFrame) -> DataFrame:
    """Events, users and data per month and the plan that the user held on the day of use.

    A change late in the day counts for the whole day.  ``events`` has a parsed ``event_date``; events without
    a date, user or plan are counted under a NULL plan.
    """
    daily = events.groupBy("user_id", "event_date").agg(
        F.count("*").alias("events"), F.sum("data_mb").alias("data_mb")
    )
    known = F.col("user_id").isNotNull() & F.col("event_date").isNotNull()
    dated = changes.where("user_id IS NOT NULL AND changed_at IS NOT NULL")
    placed = as_of_join(
        daily.where(known), dated, ["user_id"], F.unix_date("event_date"), F.unix_date(F.to_date("changed_at")),
        "change", _SLOT_DAYS, ties=["changed_at", "change_id"],
    ).withColumn("plan_id", F.col("change.plan_id")).drop("change")
    every = placed.unionByName(daily.where(~known), allowMissingColumns=True)
    per_user = every.groupBy(month_start_date("event_date").alias("month"), "plan_id", "user_id").agg(
        F.sum("events").alias("events"), F.sum("data_mb").alias("data_mb")
    )
    totals = per_user.groupBy("month", "plan_id").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"), F.sum("data_mb").alias("data_mb")
    )
    named = totals.join(plans.select("plan_id", "plan_name"), "plan_id", "left")
    return named.select("month", "plan_id", "plan_name", "events", "users", "data_mb")


def plan_history_job(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every subscriber's plan history as a table, and read it back."""
    path = output_location(spark, f"telecom_plan_history-{source_tag(source_dir)}", output_path)
    return spark.read.parquet(write_table(plan_history(read_table(spark, source_dir, CHANGES)), path))


def usage_by_held_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly usage by the plan held at the time, whatever plan the users hold now."""
    tables = [read_table(spark, source_dir, name) for name in (USAGE, CHANGES, PLANS)]
    return usage_by_held_plan(parse_event_date(tables[0]), *tables[1:])


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PLAN_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT ON (user_id, changed_at) user_id, changed_at, plan_id FROM plan_changes
           WHERE user_id IS NOT NULL AND changed_at IS NOT NULL ORDER BY user_id, changed_at, change_id DESC),
     s AS (SELECT * FROM h WINDOW w AS (PARTITION BY user_id ORDER BY changed_at)
           QUALIFY ROW_NUMBER() OVER w = 1 OR plan_id IS DISTINCT FROM LAG(plan_id) OVER w),
     e AS (SELECT user_id, plan_id, changed_at AS valid_from,
                  LEAD(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS valid_to FROM s)
SELECT * FROM e WHERE plan_id IS NOT NULL"""

USAGE_BY_HELD_PLAN_SQL = f"""
WITH u AS (SELECT user_id, {sql_date('event_date')} AS day, data_mb FROM usage_events),
     d AS (SELECT DISTINCT user_id, day FROM u WHERE user_id IS NOT NULL AND day IS NOT NULL),
     p AS (SELECT d.user_id, d.day, c.plan_id FROM d JOIN plan_changes c
           ON c.user_id = d.user_id AND CAST(c.changed_at AS DATE) <= d.day
           QUALIFY ROW_NUMBER() OVER (PARTITION BY d.user_id, d.day ORDER BY c.changed_at DESC, c.change_id DESC) = 1)
SELECT CAST(date_trunc('month', u.day) AS DATE) AS month, p.plan_id, ANY_VALUE(r.plan_name) AS plan_name, COUNT(*) AS events,
       COUNT(DISTINCT u.user_id) AS users, SUM(u.data_mb) AS data_mb
FROM u LEFT JOIN p ON u.user_id = p.user_id AND u.day = p.day LEFT JOIN rate_plans r ON r.plan_id = p.plan_id
GROUP BY 1, 2"""
