"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored


def pointed_down(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: those of each node to smaller ones now lead to the smallest.

    A node with many smaller neighbours keeps one edge, and the neighbours get one to the smallest of them.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    lowest = down.withColumn("low", F.min("b").over(Window.partitionBy("a")))
    return lowest.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of ``edges`` (a, b).

    Each step gives a node the smallest root among its neighbours and itself, and then that root's
    own root, so paths shorten by half or more.  Edges and roots stay distributed; a node with very
    many edges is summed per task first.
    """
    edges = stored(pointed_down(pointed_down(edges)))
    both = stored(edges.union(edges.select("b", "a")).distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("root")
    ))
    while True:
        r, near, up = roots.alias("r"), roots.alias("near"), roots.alias("up")
        lowest = both.join(near, F.col("b") == F.col("near.node")).groupBy("a").agg(F.min("near.root").alias("low"))
        stepped = r.join(lowest, F.col("r.node") == F.col("a")).select(
            "r.node", F.col("r.root").alias("was"), F.least("r.root", "low").alias("low")
        )
        moved = stored(
            stepped.join(up, F.col("low") == F.col("up.node")).select(
                stepped["node"], "was", F.col("up.root").alias("root")
            )
        )
        roots = moved.select("node", "root")
        if moved.where("root != was").isEmpty():
            return roots
