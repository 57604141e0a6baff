"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources import work_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder that all executors share."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def lookup_side(df: DataFrame, rows: int = 200_000, size: int = 100_000_000) -> DataFrame:
    """Stored ``df`` marked for broadcast if it is small, else left to a shuffle.

    Small means at most ``rows`` rows, which take at most ``size`` bytes as text.
    """
    text = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    found = df.limit(rows + 1).agg(F.count("*").alias("n"), F.sum(text).alias("bytes")).first()
    return F.broadcast(df) if found.n <= rows and (found.bytes or 0) <= size else df


def stored_table(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared work folder, for large columns that later steps read apart."""
    path = f"{work_root(df.sparkSession)}/tablewright/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
