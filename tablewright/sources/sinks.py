"""Where jobs write their results.

Jobs that publish a table write Parquet with ``mode("overwrite")`` so that a rerun after a stop
replaces the output instead of adding to it.  When the caller gives no output path, the job writes
under the shared folder that the cluster names in ``spark.checkpoint.dir``; that setting is read
from the session and never changed here.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder configured for the session.

    That is ``spark.checkpoint.dir``, else the checkpoint folder of the Spark context, else the
    session's warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root or spark.conf.get("spark.sql.warehouse.dir")


def output_location(spark: SparkSession, name: str, path: str | None = None) -> str:
    """``path`` when given, else ``<work root>/tablewright/<name>``."""
    if path:
        return path
    return os.path.join(work_root(spark), "tablewright", name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing an earlier output there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def source_tag(source: str) -> str:
    """A short stable tag of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
