"""Delays of delivery partners by the number of trips that they have on the road."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import elapsed
from tablewright.operators.timeline import running_total
from tablewright.plans._sql import sql_hours
from tablewright.plans.trips import TABLE
from tablewright.sources import read_table

_SLOT = 7 * 86_400_000_000


def delay_by_workload(trips: DataFrame) -> DataFrame:
    """Trips and mean delay per partner and ``open_trips``, the partner's other trips on the road at dispatch.

    A trip is on the road from its dispatch until just before its arrival.  Dispatches add one and arrivals
    take one away, so the trips on the road are a running total and no trips are compared with each other.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    start, end = (F.timestamp_diff("MICROSECOND", epoch, F.col(c)) for c in ("dispatch_ts", "actual_ts"))
    placed = trips.where("partner IS NOT NULL AND dispatch_ts IS NOT NULL").select(
        "partner", start.alias("start"), end.alias("end"), F.coalesce(end > start, F.lit(False)).alias("moves"),
        elapsed("actual_ts", "promised_ts", "hours").alias("delay"),
    )
    dispatched = placed.groupBy("partner", F.col("start").alias("at"), "moves").agg(
        F.count("*").alias("trips"), F.sum("delay").alias("delay"), F.count("delay").alias("delays")
    )
    departures = dispatched.select("partner", "at", F.when(F.col("moves"), F.col("trips")).otherwise(0).alias("change"))
    arrivals = placed.where("moves").select("partner", F.col("end").alias("at"), F.lit(-1).cast("long").alias("change"))
    changes = departures.union(arrivals).groupBy("partner", "at").agg(F.sum("change").alias("change"))
    on_road = running_total(changes, ["partner"], "at", "change", "on_road", _SLOT)
    # A trip that is on the road itself is not one of the others.
    others = (F.col("on_road") - F.col("moves").cast("long")).alias("open_trips")
    return dispatched.join(on_road, ["partner", "at"]).groupBy("partner", others).agg(
        F.sum("trips").alias("trips"), F.try_divide(F.sum("delay"), F.sum("delays")).alias("avg_delay_hours")
    )


def delay_by_workload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether busy partners are late."""
    return delay_by_workload(read_table(spark, source_dir, TABLE))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

DELAY_BY_WORKLOAD_SQL = f"""
WITH t AS (SELECT a.id, a.p, a.delay, COUNT(*) FILTER (WHERE o.trip_id IS NOT NULL) AS open_trips FROM
             (SELECT trip_id AS id, partner AS p, dispatch_ts AS d, {sql_hours('actual_ts', 'promised_ts')} AS delay
              FROM delivery_trips WHERE partner IS NOT NULL AND dispatch_ts IS NOT NULL) a
           LEFT JOIN (SELECT trip_id, partner, dispatch_ts, actual_ts FROM delivery_trips) o
             ON o.partner = a.p AND o.trip_id <> a.id AND o.dispatch_ts <= a.d AND o.actual_ts > a.d
           GROUP BY 1, 2, 3)
SELECT p AS partner, open_trips, COUNT(*) AS trips, AVG(delay) AS avg_delay_hours FROM t GROUP BY 1, 2"""
