"""Exact top-k search by inner product over integer vectors.

Queries and candidates meet in tiles of bounded size.  In a tile every dimension
has a posting list of the candidates that are not zero there; a query adds its
weighted postings, dimension by dimension, to one dense array of scores, from which
a partition selects the best.  The tiles' winners are merged by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors of either kind in a tile.
TILE_VECTORS = 16384


def scaled_floor(vector: Column, factor: int = 256) -> Column:
    """Integer components ``floor(factor * x)``, or null if a component is missing or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _dense(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, zeros after its end."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _tile_search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
        if queries.num_rows and candidates.num_rows:
            width = max(max(map(len, t.column("vector").to_pylist())) for t in (queries, candidates))
            ids, rows = candidates.column("id").to_numpy(), _dense(candidates.column("vector"), width)
            order = np.lexsort((*rows.T[::-1], ids))
            order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
            ids, rows = ids[order], rows[order]
            postings = []
            for values in rows.T:
                at = np.flatnonzero(values)
                postings.append((slice(None) if len(at) == len(ids) else at, values[at]))
            for query, weights in zip(queries.column("id").to_numpy(), _dense(queries.column("vector"), width), strict=True):
                scores = np.zeros(len(ids), np.int64)
                for term in np.flatnonzero(weights):
                    at, values = postings[term]
                    scores[at] += weights[term] * values
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    least = -np.partition(-scores[others], k - 1)[k - 1]
                    others = others[scores[others] >= least]
                best = others[np.lexsort((ids[others], -scores[others]))[:k]]
                out.append((np.full(len(best), query), ids[best], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return search


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs have ``id`` (integer) and ``vector`` (array of long); other columns
    are ignored.  Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller id, and a query never finds its own id.  Rows whose id, vector or any
    component is null take no part.  Vectors of unequal length count as zero where they
    end; of rows repeating an id, the smallest vector counts.
    """
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    queries, candidates = (
        f.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")).where(usable)
        for f in (queries, candidates)
    )
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    q_tiles, c_tiles = (max(1, -(-f.count() // TILE_VECTORS)) for f in (queries, candidates))
    q_tile, c_tile = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (q_tiles, c_tiles))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.select("id", "vector", q_tile.alias("q"), every(c_tiles).alias("c"))
    right = candidates.select("id", "vector", every(q_tiles).alias("q"), c_tile.alias("c"))
    found = (
        left.groupBy("q", "c")
        .cogroup(right.groupBy("q", "c"))
        .applyInArrow(_tile_search(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
