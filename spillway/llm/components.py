"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.session import new_work_dir


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours under the smallest node around it."""
    both = _neighbours(edges)
    return both.where("b > a").join(_lowest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    low = _lowest(down)
    moved = down.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that a link touches; a component is named by its smallest node.

    ``edges`` has two columns of integers, one row per link; direction, repeats,
    loops and nulls do not matter.  Alternating star contraction halves long chains each
    round, no node's neighbours are gathered in one place, and every round is
    written to the shared folder, so a lost executor repeats one round only.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")

    def store(frame: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{n}"
        frame.distinct().write.parquet(path)
        kept = spark.read.schema("a long, b long").parquet(path)
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        return kept, tuple(state)

    a, b = edges.columns[:2]
    start = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    current, state = store(start.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    n = 0
    while state[0]:
        n += 1
        current, after = store(_small_star(_large_star(current)), n)
        if after == state:
            break
        state = after
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(current.select("b", "b").distinct())
