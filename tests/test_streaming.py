"""Streaming jobs: files arriving in several batches, late rows, and a restart from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablewright.plans import telecom
from tablewright.streaming import campaign_spend, usage_totals
from tests.compare import assert_same


def _split(df, folder: str, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet folders, latest keys first so later files carry earlier times."""
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        df.filter(bucket == i).write.parquet(path)
        paths.append(path)
    return paths


def test_daily_totals_stream_equals_batch_after_restart(spark, sf_small, scratch):
    usage = spark.read.parquet(f"{sf_small}/usage_events.parquet")
    staged = _split(usage, os.path.join(scratch, "staged"), 4, "event_id")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(staged):
        os.rename(part, os.path.join(landing, f"batch-{i}"))
        if i in (1, 3):
            q = usage_totals.start_daily_data_stream(spark, landing + "/*", out, ckpt, max_files_per_trigger=1)
            q.awaitTermination()
    got = {r.event_date: r.daily_data_mb for r in spark.read.parquet(out).collect()}
    want = {r.event_date: r.daily_data_mb for r in telecom.daily_data_trend(telecom.parse_event_date(usage)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k])) for k in want)


def test_daily_spend_closes_days_and_corrects_them(spark, scratch):
    out = os.path.join(scratch, "spend")
    schema = "campaign_id string, impression_ts string, spend_amount double, delivery_status string"

    def add(number, *rows):
        df = spark.createDataFrame([(c, t, s, "DELIVERED") for c, t, s in rows], schema)
        campaign_spend.add_batch(df.withColumn("impression_ts", F.col("impression_ts").cast("timestamp_ntz")), number, out)

    def result():
        return {(r.campaign_id, r.day.day): tuple(r)[2:] for r in campaign_spend.read_daily_spend(spark, out).collect()}

    # The last instant at which the first day stays open, then the first at which it may be closed.
    add(0, ("a", "2025-03-01 10:00:00", 1.0), (None, "2025-03-03 23:59:59", None))
    add(1, ("a", "2025-03-01 11:00:00", 2.0), ("a", "2025-03-04 00:00:00", 4.0))
    assert result() == {("a", 1): (2, 3.0, 0), (None, 3): (1, None, 0), ("a", 4): (1, 4.0, 0)}
    assert spark.read.parquet(f"{out}/state/1/open").where("day = '2025-03-01'").isEmpty()
    for _ in range(2):  # the second time as after a restart
        add(2, ("a", "2025-03-01 12:00:00", 8.0), ("a", "2025-03-02 12:00:00", 16.0))
        assert result()[("a", 1)] == (3, 11.0, 1) and result()[("a", 2)] == (1, 16.0, 0)
    add(3)
    assert result()[("a", 1)] == (3, 11.0, 1)


def test_daily_spend_stream_equals_the_whole_table_after_a_restart(spark, sf_small, scratch):
    impressions = spark.read.parquet(f"{sf_small}/impressions.parquet")
    staged = _split(impressions, os.path.join(scratch, "staged"), 3, "impression_id")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(staged):
        os.rename(part, os.path.join(landing, f"batch-{i}"))
        if i:
            campaign_spend.start_daily_spend_stream(spark, landing + "/*", out, ckpt).awaitTermination()
    got = campaign_spend.read_daily_spend(spark, out)
    assert not got.where("late_impressions > 0").isEmpty()
    assert_same(got.drop("late_impressions"), sf_small, campaign_spend.DAILY_SPEND_SQL)
