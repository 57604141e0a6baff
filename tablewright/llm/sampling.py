"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLACES = 1 << 30


def hash_sample(ids: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the distinct values of the one column of ``ids``, or all if there are fewer.

    The hash of a value decides, so reruns agree.
    """
    known = ids.dropna().distinct()
    found = known.count()
    place = F.pmod(F.xxhash64(ids.columns[0]), F.lit(_PLACES))
    return known if found <= rows else known.where(place < int(_PLACES * rows / found))


def training_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """``place``, ``text`` and ``label`` of about ``rows`` labelled rows, or of all if there are fewer.

    The hash of ``doc_id`` picks the rows, so reruns agree, and ``place`` orders them without regard
    to how the table is stored.
    """
    known = labelled.where("label is not null").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES)).alias("place"), F.col("label").cast("int").alias("label"), "text"
    )
    found = known.count()
    return known if found <= rows else known.where(F.col("place") < int(_PLACES * rows / found))
