"""Daily data volume kept current from usage events arriving as a stream.

The stream reads new Parquet files of the usage table as they land.  A stateful aggregation keeps
one running total per event date in the checkpointed state store; nothing is closed by a
watermark, so a late event still adds to its own date.  After each micro-batch the complete,
small result (one row per date) replaces the published table, so the table always equals the
batch query over every row that has arrived.  The checkpoint makes a restart resume from the last
committed batch without losing or double-counting rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import parse_date
from tablewright.plans.telecom import USAGE, USAGE_SCHEMA
from tablewright.sources import output_location, source_tag, table_source, write_table


def daily_totals(events: DataFrame) -> DataFrame:
    """Running total of ``data_mb`` per parsed ``event_date`` (NULL dates one group)."""
    typed = events.select(parse_date("event_date").alias("event_date"), "data_mb")
    return typed.groupBy("event_date").agg(F.sum("data_mb").alias("daily_data_mb"))


def start_daily_data_stream(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming query and return its handle.

    ``source`` is a folder of Parquet files with the usage schema; ``file_glob`` restricts the
    files read from it.  ``available_now`` processes what is there and stops; set it False for
    a query that keeps running.
    """
    reader = spark.readStream.schema(USAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = daily_totals(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, output_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"daily_data_{os.path.basename(output_path.rstrip('/'))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_data_stream_job(
    spark: SparkSession, source_dir: str, output_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Run the stream over the usage table in ``source_dir`` until caught up; return the table."""
    # One table and checkpoint per input folder: a checkpoint must never be resumed on other input.
    run = f"telecom_stream_daily_data-{source_tag(source_dir)}"
    out = output_location(spark, run, output_path)
    ckpt = checkpoint_path or output_location(spark, f"{run}-checkpoint")
    query = start_daily_data_stream(spark, table_source(source_dir, USAGE), out, ckpt)
    query.awaitTermination()
    return spark.read.parquet(out).orderBy(F.col("event_date").asc_nulls_first())
