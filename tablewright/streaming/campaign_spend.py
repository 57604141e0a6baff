"""Daily delivered spend per ad campaign, kept from a stream of impressions.

A day is closed once an impression two days or more after its end has been read.  Totals of open days are
carried from batch to batch, so what is held stays bounded; a closed day is written once and never touched
again.  Rows for a day that was closed before their batch are late, and go to a table of corrections.

Every batch writes to folders of its own number or over those of the batch before the last, and reads only
what the last batch left.  A batch that is repeated after a stop therefore replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import date_of
from tablewright.plans.ads import DELIVERED, IMPRESSIONS
from tablewright.sources import output_location, source_tag, table_source, write_table

# Days from the start of a day until it may be closed: the day itself and two more.
DAYS_OPEN = 3
_TOTALS = "campaign_id string, day date, impressions long, spend double"
_SEEN = "batch long, latest date"


def _daily(impressions: DataFrame) -> DataFrame:
    """Delivered impressions and their spend per campaign and day; days without any count 0."""
    delivered = F.col("delivery_status") == DELIVERED
    return impressions.where("impression_ts IS NOT NULL").groupBy("campaign_id", date_of("impression_ts").alias("day")).agg(
        F.count_if(delivered).alias("impressions"), F.sum(F.when(delivered, F.col("spend_amount"))).alias("spend")
    )


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("campaign_id", "day").agg(F.sum("impressions").alias("impressions"), F.sum("spend").alias("spend"))


def add_batch(batch: DataFrame, number: int, path: str) -> None:
    """Add the impressions of batch ``number`` to the tables under ``path``."""
    spark = batch.sparkSession
    last, own = f"{path}/state/{(number + 1) % 2}", f"{path}/state/{number % 2}"
    daily = _daily(batch).persist()
    latest = daily.agg(F.max("day")).first()[0]
    held, closed_until = spark.createDataFrame([], _TOTALS), F.lit(None).cast("date")
    if number:
        held = spark.read.schema(_TOTALS).parquet(f"{last}/open")
        before = spark.read.schema(_SEEN).parquet(f"{last}/seen").first().latest
        closed_until = F.date_sub(F.lit(before).cast("date"), DAYS_OPEN)
        latest = max(filter(None, (before, latest)), default=None)
    counted = daily.where("impressions > 0")
    late = F.coalesce(F.col("day") <= closed_until, F.lit(False))
    write_table(counted.where(late), f"{path}/corrections/{number}")
    totals = _summed(held.unionByName(counted.where(~late))).persist()
    closes = F.coalesce(F.col("day") <= F.date_sub(F.lit(latest).cast("date"), DAYS_OPEN), F.lit(False))
    write_table(totals.where(closes), f"{path}/closed/{number}")
    write_table(totals.where(~closes), f"{own}/open")
    write_table(spark.createDataFrame([(number, latest)], _SEEN), f"{own}/seen")
    totals.unpersist()
    daily.unpersist()


def read_daily_spend(spark: SparkSession, path: str) -> DataFrame:
    """Impressions and spend per campaign and day so far, and how many of the impressions came late."""
    newest = spark.read.schema(_SEEN).parquet(f"{path}/state/*/seen").agg(F.max("batch")).first()[0]
    on_time = [f"{path}/closed/*", f"{path}/state/{newest % 2}/open"]
    late = spark.read.schema(_TOTALS).parquet(f"{path}/corrections/*").withColumn("late", F.col("impressions"))
    rows = spark.read.schema(_TOTALS).parquet(*on_time).withColumn("late", F.lit(0).cast("long")).unionByName(late)
    return rows.groupBy("campaign_id", "day").agg(
        F.sum("impressions").alias("impressions"), F.sum("spend").alias("spend"), F.sum("late").alias("late_impressions")
    )


def start_daily_spend_stream(
    spark: SparkSession,
    source: str,
    path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream over the Parquet files at ``source`` and return its handle."""
    reader = spark.readStream.schema(
        "impression_id string, campaign_id string, impression_ts timestamp_ntz, watched_seconds double, "
        "ad_length_seconds double, spend_amount double, delivery_status string, clicked string"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda batch, number: add_batch(batch, number, path))
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def daily_spend_stream_job(
    spark: SparkSession, source_dir: str, output_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Run the stream over the impressions in ``source_dir`` until caught up; return the daily spend."""
    # One table and checkpoint per input folder: a checkpoint must never be resumed on other input.
    run = f"ads_stream_daily_spend-{source_tag(source_dir)}"
    out = output_location(spark, run, output_path)
    checkpoint = checkpoint_path or output_location(spark, f"{run}-checkpoint")
    start_daily_spend_stream(spark, table_source(source_dir, IMPRESSIONS), out, checkpoint).awaitTermination()
    return read_daily_spend(spark, out)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

# Without late_impressions, which depend on the order of arrival.
DAILY_SPEND_SQL = """
SELECT campaign_id, CAST(impression_ts AS DATE) AS day, COUNT(*) AS impressions, SUM(spend_amount) AS spend
FROM impressions WHERE delivery_status = 'DELIVERED' AND impression_ts IS NOT NULL GROUP BY 1, 2"""
