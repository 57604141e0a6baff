"""Mixing sources to target weights without sorting documents.

Each source gets a word budget.  Whole copies of the source cover the budget as far as they fit; the
rest is met by the documents whose hash lies below a threshold.  The threshold comes from a
histogram of words by source and hash bucket: only the bucket in which the budget runs out is split
again, until single hash values remain.  What then still fits is searched once more among the
smaller documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import lookup_side, stored
from tablewright.llm.text import word_count
from tablewright.sources import read_table

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2

_DIGIT_BITS = 10
_LEVELS = 3
_END = 1 << (_DIGIT_BITS * _LEVELS)
_SEARCHES = 3


def _hash(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(_END))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, one row per source of ``sizes``.

    Sources in code-point order, NULL last, take the ``weights`` in turn and share ``total_share``
    times all words by weight.  No target exceeds ``max_copies`` times its source; the excess is
    shared again among the others.  Sources are ranked by the level at which they reach that limit,
    which gives the final level in one pass over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[F.col("turn") % len(weights)])
        .withColumn("most", F.col("source_size") * float(max_copies))
    )
    fullest_first = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = ranked.select(
        *["source", "source_size", "weight", "most"],
        (
            (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        ).alias("level"),
    )
    open_level = F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("level"))
    level = F.min_by(open_level, F.when(open_level.isNotNull(), F.col("most") / F.col("weight"))).over(everything)
    return levels.withColumn("final", level).select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("weight") * F.col("final"), F.col("most"))).alias("target"),
    )


def _narrow(sizes: DataFrame, state: DataFrame, level: int) -> DataFrame:
    """Split the bucket at ``base`` of each source and move ``base`` to where ``room`` runs out."""
    width = _END >> (_DIGIT_BITS * level)
    part = width >> _DIGIT_BITS
    d, s = sizes.alias("d"), state.alias("s")
    histogram = (
        d.join(s, F.col("d.source").eqNullSafe(F.col("s.source")))
        .where(
            (F.col("d.hash") >= F.col("s.base"))
            & (F.col("d.hash") < F.col("s.base") + width)
            & (F.col("d.hash") >= F.col("s.done"))
            & (F.col("d.size") <= F.col("s.largest"))
        )
        .groupBy("s.source", F.floor((F.col("d.hash") - F.col("s.base")) / part).alias("part"))
        .agg(F.sum("d.size").alias("words"), F.first("s.room").alias("room"))
    )
    so_far = Window.partitionBy("source").orderBy("part")
    edge = (
        histogram.withColumn("upto", F.sum("words").over(so_far))
        .groupBy("source")
        .agg(
            F.min(F.when(F.col("upto") > F.col("room"), F.col("part"))).alias("part"),
            F.coalesce(F.max(F.when(F.col("upto") <= F.col("room"), F.col("upto"))), F.lit(0)).alias("used"),
        )
    )
    e = edge.alias("e")
    return s.join(e, F.col("s.source").eqNullSafe(F.col("e.source")), "left").select(
        "s.source",
        F.coalesce(F.col("s.base") + F.col("e.part") * part, F.lit(_END)).alias("base"),
        (F.col("s.room") - F.coalesce(F.col("e.used"), F.lit(0))).alias("room"),
        *["s.done", "s.largest", "s.steps"],
    )


def mix_plan(sizes: DataFrame, **shares) -> DataFrame:
    """What to take of each source: its target, whole ``copies`` and the hash thresholds for the rest.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  ``steps`` lists (``largest``, ``below``)
    pairs: a document is taken once more if for some pair its size is at most ``largest`` and its
    hash is smaller than ``below``.
    """
    hashed = sizes.select("source", "size", _hash(F.col("doc_id")).alias("hash")).where("size > 0")
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = stored(source_targets(sizes, **shares).withColumn("copies", copies))
    state = targets.select(
        "source",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("room"),
        F.lit(0).cast("long").alias("done"),
        F.lit(float("inf")).alias("largest"),
        F.array().cast("array<struct<largest:double,below:bigint>>").alias("steps"),
    )
    for _ in range(_SEARCHES):
        state = state.withColumn("base", F.lit(0).cast("long"))
        for level in range(_LEVELS):
            state = stored(_narrow(hashed, state, level))
        state = state.select(
            "source",
            "room",
            F.col("base").alias("done"),
            F.col("room").alias("largest"),
            F.array_append("steps", F.struct("largest", F.col("base").alias("below"))).alias("steps"),
        )
    t, s = targets.alias("t"), state.alias("s")
    return t.join(s, F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "s.steps")


def times_taken(doc_id: Column, size: Column, copies: Column, steps: Column) -> Column:
    """How often the mix takes a document."""
    hashed = _hash(doc_id)
    more = F.exists(steps, lambda x: (size <= x["largest"]) & (hashed < x["below"]))
    return (copies + F.when((size > 0) & more, 1).otherwise(0)).cast("int")


def mix_sources(documents: DataFrame, **shares) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` words per document.

    Size is the number of words; NULL and empty texts have none and add nothing.  Documents without
    a source form a source of their own.  Rows under one ``doc_id`` share their fate, and the choice
    depends on the ids alone, so reruns agree.  Each source's taken words stay at or just below its
    target.  An empty table gives an empty result.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    d, m = sizes.alias("d"), lookup_side(stored(mix_plan(sizes, **shares))).alias("m")
    taken = times_taken(F.col("d.doc_id"), F.col("d.size"), F.col("m.copies"), F.col("m.steps"))
    return d.join(m, F.col("d.source").eqNullSafe(F.col("m.source"))).select(
        "d.*", "m.source_size", "m.target", (taken * F.col("d.size")).cast("long").alias("taken")
    )


def apply_mix(documents: DataFrame, **shares) -> DataFrame:
    """``documents`` as mixed: each row as often as the mix takes it, with its own columns only.

    Rows without words are no part of any budget and stay as they are.
    """
    size = word_count(F.col("text"))
    sizes = stored(documents.select("doc_id", "source", size.alias("size")))
    d, m = documents.alias("d"), lookup_side(stored(mix_plan(sizes, **shares))).alias("m")
    size = word_count(F.col("d.text"))
    times = F.when(size == 0, 1).otherwise(
        times_taken(F.col("d.doc_id"), size, F.col("m.copies"), F.col("m.steps"))
    )
    columns = [F.col(f"d.`{c}`") for c in documents.columns]
    return d.join(m, F.col("d.source").eqNullSafe(F.col("m.source"))).select(
        *columns, F.explode(F.array_repeat(F.lit(True), times)).alias("__copy")
    ).drop("__copy")


def source_mix_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
