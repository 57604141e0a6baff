"""Exact top-k search: every query against every vector, in tiles.

Queries and vectors are dealt out to a grid of tiles.  A tile is one matrix product and keeps the
best rows of each of its queries; the short lists are then merged in a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources import read_table

TOP = 5
QUERY_TILE = 4_096
VECTOR_TILE = 16_384
MERGED_AT_ONCE = 32
_BLOCK = 512


def quantized(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``parts``: floor(256 * x) of each component x, as whole numbers held in doubles.

    Vectors that are NULL, have no id, or hold a NULL, NaN or infinite component are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("vec_id is not null and embedding is not null").where(~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("parts"),
    )


def _best_of_tile(k: int):
    """The ``k`` best vectors of a tile for each of its queries; ties go to the smaller id."""

    def search(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "tile": []}, dtype="int64")
        if queries.empty or vectors.empty:
            return none
        vectors = vectors.sort_values("vec_id")
        ids, q_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        table, asked = np.stack(vectors["parts"]), np.stack(queries["parts"])
        # Sums below 2 ** 53 are exact in doubles; larger ones are added as integers.
        most = np.abs(table).max(initial=0) * np.abs(asked).max(initial=0) * table.shape[1]
        if most >= 2**53:
            table, asked = table.astype(np.int64), asked.astype(np.int64)
        lists = []
        for at in range(0, len(asked), _BLOCK):
            scores = (asked[at : at + _BLOCK] @ table.T).astype(np.int64)
            block = q_ids[at : at + _BLOCK]
            own = block[:, None] == ids if len(np.intersect1d(block, ids)) else np.zeros(scores.shape, bool)
            scores[own] = np.iinfo(np.int64).min
            if scores.shape[1] > k:
                least = np.partition(scores, -k, axis=1)[:, -k]
            else:
                least = np.full(len(scores), np.iinfo(np.int64).min)
            row, column = np.nonzero((scores >= least[:, None]) & ~own)
            found = pd.DataFrame({"query_id": block[row], "vec_id": ids[column], "score": scores[row, column]})
            found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            lists.append(found.groupby("query_id").head(k))
        return pd.concat(lists).assign(tile=key[2])

    return search


def _merge(lists: DataFrame, k: int, *group: Column | str) -> DataFrame:
    order = Window.partitionBy("query_id", *group).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ``k`` best vectors of each query.

    Both tables have ``vec_id`` and ``embedding``; other columns play no part.  The score is the
    inner product of the components in whole 256ths.  Ties go to the smaller ``vec_id``.  A query is
    never matched with its own id, and only with vectors of its own length; with fewer than ``k``
    candidates it gets all of them.  Repeated rows are one vector.  Empty tables give an empty result.
    """

    def tiled(table: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = quantized(table).dropDuplicates(["vec_id"])
        tiles = table.count() // size + 1
        return rows.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")), tiles

    (asked, rows), (table, columns) = tiled(queries, QUERY_TILE), tiled(vectors, VECTOR_TILE)

    def spread(part: DataFrame, row: Column, column: Column) -> DataFrame:
        cells = part.select("*", F.explode(F.sequence(F.lit(0), F.lit((columns if part is asked else rows) - 1))).alias("other"))
        return cells.select(F.size("parts").alias("length"), row.alias("row"), column.alias("column"), "vec_id", "parts")

    own, other = F.col("own"), F.col("other")
    by_tile = ("length", "row", "column")
    lists = (
        spread(asked, own, other)
        .groupBy(*by_tile)
        .cogroup(spread(table, other, own).groupBy(*by_tile))
        .applyInPandas(_best_of_tile(k), "query_id long, vec_id long, score long, tile long")
    )
    while columns > MERGED_AT_ONCE:
        columns = -(-columns // MERGED_AT_ONCE)
        lists = _merge(lists.withColumn("tile", F.col("tile") % columns), k, "tile").drop("rank")
    return _merge(lists, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def vector_search_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)
