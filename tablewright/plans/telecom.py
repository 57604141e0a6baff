"""Network usage events, subscriber profiles and rate plans.

Input: ``usage_events`` (one row per usage record, text ``event_date``), ``subscribers`` (one row
per user) and ``rate_plans`` (a short plan catalogue).  Every measure counts repeated rows.

Scale notes.  One user holds about 8% of all events, so every job that joins usage to profiles
first aggregates usage per ``user_id`` (a partial aggregate before the shuffle) and joins the much
smaller per-user result; the hot user then costs one row.  Plan names come from a left join to the
plan catalogue, which the planner broadcasts when its measured size is small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tablewright.functions import epoch_seconds_of_date, from_epoch, label, parse_date
from tablewright.operators import (
    approx_distinct_count_by,
    best_group,
    distinct_count_by,
    distinct_values,
    lookup,
    mean_by,
    summarize,
    top_groups,
    trend,
)
from tablewright.plans._sql import sql_date
from tablewright.operators.results import first_tuple, first_value
from tablewright.sources import declared, output_location, read_export, read_table, source_tag, write_table

USAGE = "usage_events"
PROFILES = "subscribers"
PLANS = "rate_plans"

# The declared 12-column layout of the usage export, in file order.
USAGE_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", LongType()),
        StructField("plan", StringType()),
        StructField("city", StringType()),
        StructField("event_date", StringType()),
        StructField("data_mb", DoubleType()),
        StructField("voice_minutes", DoubleType()),
        StructField("sms_count", IntegerType()),
        StructField("roaming", StringType()),
        StructField("device_type", StringType()),
        StructField("dropped_calls", IntegerType()),
        StructField("latency_ms", IntegerType()),
    ]
)
PROFILE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("full_name", StringType()),
        StructField("plan_id", StringType()),
    ]
)
PLAN_SCHEMA = StructType([StructField("plan_id", StringType()), StructField("plan_name", StringType())])
USAGE_EXPORT = declared(USAGE_SCHEMA, event_date=parse_date)
USAGE_COLUMNS = [f.name for f in USAGE_SCHEMA.fields]

# Weights of the usage score: data counts fully, voice minutes half, each SMS a tenth.
VOICE_WEIGHT = 0.5
SMS_WEIGHT = 0.1
LATENCY_THRESHOLD_MS = 100
DROPPED_CALL_THRESHOLD = 2


# --------------------------------------------------------------------------- row-level steps


def load_data(spark: SparkSession, path: str) -> DataFrame:
    """Usage events of a CSV export, ``event_date`` parsed."""
    return read_export(spark, path, USAGE_EXPORT)


def parse_event_date(df: DataFrame) -> DataFrame:
    """``event_date`` from exact ``yyyy-MM-dd`` text; anything else is NULL."""
    return df.withColumn("event_date", parse_date("event_date"))


def add_total_activity(df: DataFrame) -> DataFrame:
    """``total_activity = voice_minutes + sms_count``."""
    return df.withColumn("total_activity", F.col("voice_minutes") + F.col("sms_count"))


def add_usage_score(df: DataFrame) -> DataFrame:
    """``usage_score = data_mb + 0.5 * voice_minutes + 0.1 * sms_count``."""
    score = F.col("data_mb") + F.lit(VOICE_WEIGHT) * F.col("voice_minutes") + F.lit(SMS_WEIGHT) * F.col("sms_count")
    return df.withColumn("usage_score", score)


def add_event_epoch_seconds(df: DataFrame) -> DataFrame:
    """Whole seconds from the epoch to the start of ``event_date`` in UTC."""
    return df.withColumn("event_epoch_seconds", epoch_seconds_of_date("event_date"))


def add_event_ts_from_epoch(df: DataFrame) -> DataFrame:
    """Zone-less ``event_ts`` of ``event_epoch_seconds``."""
    return df.withColumn("event_ts", from_epoch("event_epoch_seconds"))


def filter_roaming_events(df: DataFrame) -> DataFrame:
    """Events whose ``roaming`` is exactly ``Y``."""
    return df.filter(F.col("roaming") == "Y")


def high_latency_events(df: DataFrame, threshold: int = LATENCY_THRESHOLD_MS) -> DataFrame:
    """Events with latency strictly above ``threshold``."""
    return df.filter(F.col("latency_ms") > F.lit(threshold))


def events_in_date_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Events dated within ``[start, end]``."""
    lo, hi = (_dt.date.fromisoformat(v) for v in (start, end))
    return df.filter(F.col("event_date").between(F.lit(lo), F.lit(hi)))


def flag_network_risk(
    df: DataFrame, latency_threshold: int = LATENCY_THRESHOLD_MS, drop_threshold: int = DROPPED_CALL_THRESHOLD
) -> DataFrame:
    """``is_risky``: latency or dropped calls strictly above its threshold (three-valued)."""
    risky = (F.col("latency_ms") > F.lit(latency_threshold)) | (F.col("dropped_calls") > F.lit(drop_threshold))
    return df.withColumn("is_risky", risky)


def conform_usage(df: DataFrame) -> DataFrame:
    """Typed date, activity, usage score, epoch seconds and event timestamp."""
    return add_event_ts_from_epoch(add_event_epoch_seconds(add_usage_score(add_total_activity(parse_event_date(df)))))


# --------------------------------------------------------------------------- summaries


def top_n_users_by_data(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the most data (NULL totals last, ties to the smaller id)."""
    return top_groups(df, ["user_id"], F.sum("data_mb"), "total_data_mb", n)


def avg_latency_by_city(df: DataFrame) -> DataFrame:
    """Mean latency per city."""
    return mean_by(df, ["city"], "latency_ms", "avg_latency_ms")


def most_used_plan(df: DataFrame) -> DataFrame:
    """The plan with the most events, as one row."""
    return best_group(df, ["plan"], F.count(F.lit(1)), "plan_count")


def dropped_call_rate_by_plan(df: DataFrame) -> DataFrame:
    """Dropped calls per event (not per call, so it can exceed 1); NULL when no count is known."""
    return df.groupBy("plan").agg(
        (F.sum("dropped_calls").cast("double") / F.count(F.lit(1)).cast("double")).alias("dropped_call_rate")
    )


def count_users_per_city(df: DataFrame) -> DataFrame:
    """Distinct users per city."""
    return distinct_count_by(df, ["city"], "user_id", "user_count")


def approx_users_per_city(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct users per city with HyperLogLog++ (relative error about ``rsd``)."""
    return approx_distinct_count_by(df, ["city"], "user_id", "approx_user_count", rsd)


def daily_data_trend(df: DataFrame) -> DataFrame:
    """Data volume per event date, ascending, the NULL date first."""
    return trend(df, "event_date", "data_mb", "daily_data_mb")


def top_device_by_usage_score(df: DataFrame) -> DataFrame:
    """The device type with the highest mean usage score, as one row."""
    return best_group(add_usage_score(df), ["device_type"], F.avg("usage_score"), "avg_usage_score")


def list_cities(df: DataFrame) -> DataFrame:
    """Sorted distinct cities, NULL first."""
    return distinct_values(df, "city")


def top_n_risky_users(df: DataFrame, n: int) -> DataFrame:
    """Among risky events, the ``n`` users with the most of them; flags are added only when missing."""
    flagged = df if "is_risky" in df.columns else flag_network_risk(df)
    risky = flagged.filter(F.col("is_risky"))
    return top_groups(risky, ["user_id"], F.count(F.lit(1)), "risky_event_count", n)


def avg_data_per_plan(df: DataFrame) -> DataFrame:
    """Mean data per event for each plan."""
    return mean_by(df, ["plan"], "data_mb", "avg_data_mb")


def get_heaviest_user(df: DataFrame) -> DataFrame:
    """The single user with the most data, as one row."""
    return best_group(df, ["user_id"], F.sum("data_mb"), "total_data_mb")


def join_profile_plan(profiles_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Profiles with their plan name (left join on ``plan_id``)."""
    return lookup(profiles_df, plans_df, "plan_id").select(
        "user_id", "first_name", "last_name", "full_name", "plan_id", "plan_name"
    )


def enrich_full_name(profile_joined_df: DataFrame) -> DataFrame:
    """A NULL ``full_name`` becomes first and last name joined by a space (NULL parts skipped)."""
    filled = F.coalesce(F.col("full_name"), label(" ", "first_name", "last_name"))
    return profile_joined_df.withColumn("full_name", filled)


def usage_per_user(df: DataFrame) -> DataFrame:
    """Per ``user_id``: events, total data and risky events (the pre-aggregate used before joins)."""
    return flag_network_risk(df).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("data_mb").alias("total_data_mb"),
        F.count_if(F.col("is_risky")).alias("risky_events"),
    )


def data_by_plan_name(usage_df: DataFrame, profiles_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Events, distinct users and data per subscribed plan name.

    Usage is reduced to one row per user before the joins; users without a profile, or whose
    plan is missing, unknown or unnamed, fall into ``plan_name`` NULL.
    """
    per_user = usage_per_user(usage_df)
    plan_of_user = lookup(profiles_df.select("user_id", "plan_id"), plans_df, "plan_id").select("user_id", "plan_name")
    joined = lookup(per_user, plan_of_user, "user_id")
    return joined.groupBy("plan_name").agg(
        F.sum("events").alias("events"),
        F.count("user_id").alias("users"),
        F.sum("total_data_mb").alias("total_data_mb"),
    )


def subscriber_usage_profile(usage_df: DataFrame, profiles_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """One row per subscriber: plan name, events, data and risky events (0 events when unused)."""
    per_user = usage_per_user(usage_df)
    profiles = lookup(profiles_df.select("user_id", "plan_id"), plans_df, "plan_id")
    joined = lookup(profiles, per_user, "user_id")
    return joined.select(
        "user_id",
        "plan_name",
        F.coalesce(F.col("events"), F.lit(0).cast("long")).alias("events"),
        "total_data_mb",
        F.coalesce(F.col("risky_events"), F.lit(0).cast("long")).alias("risky_events"),
    )


# --------------------------------------------------------------------------- jobs over a table folder


def _usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, USAGE)


def _typed_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_event_date(_usage(spark, source_dir))


def conform_usage_job(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Read the declared 12-column usage table, conform it, write it (replacing a previous run)."""
    path = output_location(spark, f"telecom_conform_usage-{source_tag(source_dir)}", output_path)
    usage = spark.read.schema(USAGE_SCHEMA).parquet(f"{source_dir}/{USAGE}.parquet")
    write_table(conform_usage(usage), path)
    return spark.read.parquet(path)


def top_users_by_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 5 users by data."""
    return top_n_users_by_data(_usage(spark, source_dir), 5)


def avg_latency_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean latency per city."""
    return avg_latency_by_city(_usage(spark, source_dir))


def most_used_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan with the most events."""
    return most_used_plan(_usage(spark, source_dir))


def dropped_call_rate_by_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropped calls per event for each plan."""
    return dropped_call_rate_by_plan(_usage(spark, source_dir))


def high_latency_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events above 100 ms latency."""
    return high_latency_events(_typed_usage(spark, source_dir))


def users_per_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per city."""
    return count_users_per_city(_usage(spark, source_dir))


def approx_users_per_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct users per city."""
    return approx_users_per_city(_usage(spark, source_dir))


def daily_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily data volume."""
    return daily_data_trend(_typed_usage(spark, source_dir))


def top_device_by_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device type with the highest mean usage score."""
    return top_device_by_usage_score(_usage(spark, source_dir))


def cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct cities."""
    return list_cities(_usage(spark, source_dir))


def network_risk_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event with its risk flag."""
    return flag_network_risk(_typed_usage(spark, source_dir))


def top_risky_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 5 users by risky events."""
    return top_n_risky_users(_usage(spark, source_dir), 5)


def avg_data_per_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean data per event for each plan."""
    return avg_data_per_plan(_usage(spark, source_dir))


def heaviest_user_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user with the most data."""
    return get_heaviest_user(_usage(spark, source_dir))


def roaming_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events made while roaming."""
    return filter_roaming_events(_typed_usage(spark, source_dir))


def events_in_date_range_job(
    spark: SparkSession, source_dir: str, start: str = "2025-01-01", end: str = "2025-01-31"
) -> DataFrame:
    """Events dated within ``[start, end]``."""
    return events_in_date_range(_typed_usage(spark, source_dir), start, end)


def profile_plans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles with plan names and filled-in full names."""
    profiles = read_table(spark, source_dir, PROFILES)
    plans = read_table(spark, source_dir, PLANS)
    return enrich_full_name(join_profile_plan(profiles, plans))


def data_by_plan_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, users and data per plan name."""
    return data_by_plan_name(
        _usage(spark, source_dir), read_table(spark, source_dir, PROFILES), read_table(spark, source_dir, PLANS)
    )


def subscriber_usage_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage profile per subscriber."""
    return subscriber_usage_profile(
        _usage(spark, source_dir), read_table(spark, source_dir, PROFILES), read_table(spark, source_dir, PLANS)
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_EVENT_DATE = sql_date("event_date")
_TYPED = f"""SELECT event_id, user_id, plan, city, {_EVENT_DATE} AS event_date, data_mb, voice_minutes,
       sms_count, roaming, device_type, dropped_calls, latency_ms FROM usage_events"""
_SCORE = "data_mb + CAST(0.5 AS DOUBLE) * voice_minutes + CAST(0.1 AS DOUBLE) * sms_count"
_RISKY = "(latency_ms > 100 OR dropped_calls > 2)"

CONFORM_USAGE_SQL = f"""
SELECT *, voice_minutes + sms_count AS total_activity, {_SCORE} AS usage_score,
       CAST(epoch(CAST(event_date AS TIMESTAMP)) AS BIGINT) AS event_epoch_seconds,
       CAST(event_date AS TIMESTAMP) AS event_ts
FROM ({_TYPED}) u"""

TOP_USERS_BY_DATA_SQL = """
SELECT user_id, SUM(data_mb) AS total_data_mb FROM usage_events GROUP BY user_id
ORDER BY total_data_mb DESC NULLS LAST, user_id ASC NULLS FIRST LIMIT 5"""

AVG_LATENCY_BY_CITY_SQL = "SELECT city, AVG(latency_ms) AS avg_latency_ms FROM usage_events GROUP BY city"

MOST_USED_PLAN_SQL = """
SELECT plan, CAST(COUNT(*) AS BIGINT) AS plan_count FROM usage_events GROUP BY plan
ORDER BY plan_count DESC, plan ASC NULLS FIRST LIMIT 1"""

DROPPED_CALL_RATE_BY_PLAN_SQL = """
SELECT plan, CAST(SUM(dropped_calls) AS DOUBLE) / COUNT(*) AS dropped_call_rate FROM usage_events GROUP BY plan"""

HIGH_LATENCY_EVENTS_SQL = f"SELECT * FROM ({_TYPED}) u WHERE latency_ms > 100"

USERS_PER_CITY_SQL = "SELECT city, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count FROM usage_events GROUP BY city"

DAILY_DATA_SQL = f"""
SELECT {_EVENT_DATE} AS event_date, SUM(data_mb) AS daily_data_mb FROM usage_events
GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

TOP_DEVICE_BY_SCORE_SQL = f"""
SELECT device_type, AVG({_SCORE}) AS avg_usage_score FROM usage_events GROUP BY device_type
ORDER BY avg_usage_score DESC NULLS LAST, device_type ASC NULLS FIRST LIMIT 1"""

CITIES_SQL = "SELECT DISTINCT city FROM usage_events ORDER BY city ASC NULLS FIRST"

NETWORK_RISK_FLAGS_SQL = f"SELECT *, {_RISKY} AS is_risky FROM ({_TYPED}) u"

TOP_RISKY_USERS_SQL = f"""
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS risky_event_count FROM usage_events WHERE {_RISKY}
GROUP BY user_id ORDER BY risky_event_count DESC, user_id ASC NULLS FIRST LIMIT 5"""

AVG_DATA_PER_PLAN_SQL = "SELECT plan, AVG(data_mb) AS avg_data_mb FROM usage_events GROUP BY plan"

HEAVIEST_USER_SQL = """
SELECT user_id, SUM(data_mb) AS total_data_mb FROM usage_events GROUP BY user_id
ORDER BY total_data_mb DESC NULLS LAST, user_id ASC NULLS FIRST LIMIT 1"""

ROAMING_EVENTS_SQL = f"SELECT * FROM ({_TYPED}) u WHERE roaming = 'Y'"

EVENTS_IN_DATE_RANGE_SQL = f"""
SELECT * FROM ({_TYPED}) u WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"""

PROFILE_PLANS_SQL = """
SELECT s.user_id, s.first_name, s.last_name, COALESCE(s.full_name, concat_ws(' ', s.first_name, s.last_name)) AS full_name,
       s.plan_id, p.plan_name
FROM subscribers s LEFT JOIN rate_plans p ON s.plan_id = p.plan_id"""

DATA_BY_PLAN_NAME_SQL = """
SELECT p.plan_name, CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT u.user_id) AS BIGINT) AS users,
       SUM(u.data_mb) AS total_data_mb
FROM usage_events u LEFT JOIN subscribers s ON u.user_id = s.user_id LEFT JOIN rate_plans p ON s.plan_id = p.plan_id
GROUP BY p.plan_name"""

SUBSCRIBER_USAGE_PROFILE_SQL = f"""
SELECT s.user_id, p.plan_name, CAST(COUNT(u.user_id) AS BIGINT) AS events, SUM(u.data_mb) AS total_data_mb,
       CAST(COUNT(*) FILTER (WHERE {_RISKY.replace('latency_ms', 'u.latency_ms').replace('dropped_calls', 'u.dropped_calls')}) AS BIGINT)
           AS risky_events
FROM subscribers s LEFT JOIN rate_plans p ON s.plan_id = p.plan_id LEFT JOIN usage_events u ON u.user_id = s.user_id
GROUP BY s.user_id, p.plan_name"""


# --------------------------------------------------------------------------- Python-value accessors


def most_used_plan_name(df: DataFrame) -> str | None:
    """Plan with the most events."""
    return first_value(most_used_plan(df), "plan")


def top_device_name(df: DataFrame) -> str | None:
    """Device type with the highest mean usage score."""
    return first_value(top_device_by_usage_score(df), "device_type")



def heaviest_user_value(df: DataFrame) -> tuple | None:
    """``(user_id, total_data_mb)`` of the heaviest user."""
    return first_tuple(get_heaviest_user(df), ["user_id", "total_data_mb"])
