"""Mixing sources to target weights with whole blocks of words.

Every source's documents lie end to end in seeded order, in shards of bounded size, and
each shard is cut into blocks of equally many words.  Sainte-Laguë apportionment
gives the blocks of the mix to the sources by highest quotient, and a source's blocks to
its shards the same way.  A shard then takes its quota as a run of blocks from a
seeded start, going around as often as the quota asks.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.session import new_work_dir

SHARD_WORDS = 250_000
MOST_SHARDS = 4096
REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_place(seed: int) -> Column:
    """Seeded order of documents in a shard."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], repeats: int = REPEATS) -> list[float]:
    """Share the sum of sizes by weight, no source above ``repeats`` times its size, the excess reshared."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def sainte_lague(weights: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Give ``seats`` to the highest quotients weight / (2 * seats won + 1), at most ``most`` to each.

    Starts one seat below each exact share, which the highest quotients always fill,
    so the steps depend on the number of parties and not on the seats.
    """
    total = sum(weights) or 1.0
    won = [min(m, max(0, int(seats * w / total) - 1)) for w, m in zip(weights, most, strict=True)]
    queue = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, won, strict=True)) if w > 0 and n < most[i]]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        won[i] += 1
        if won[i] < most[i]:
            heapq.heappush(queue, (-weights[i] / (2 * won[i] + 1), i))
    return won


def _small_table(spark: SparkSession, rows: Sequence[tuple], types: dict[str, pa.DataType]) -> DataFrame:
    """A table of the driver's rows, sent as Arrow: plain rows would start more Python workers on every executor."""
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types)))


def mix_sources(documents: DataFrame, *, weights: Sequence[int] = (1, 2, 3), block_words: int = 32, seed: int = 11) -> DataFrame:
    """What a mix of all sources takes of every document.

    Sources in code point order, a null source last, weigh ``weights`` in turn and share as many
    words as the documents hold; a source gives at most three times its size.  Reads doc_id,
    source and text, and returns one row per input row: doc_id, size (words), source_size, target
    (words asked of the source), taken (words taken, repeats counted), copies (how often the
    document's middle word is taken, for a mix of whole documents) and place (hash of
    doc_id and text).  Blank and null texts have size 0 and are never taken.  Reruns agree.

    The driver sees one row for each shard of a source, at most 4096 shards a source.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "mix")
    kept = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        document_place(seed).alias("place"),
    )
    kept.write.parquet(f"{folder}/sizes")
    rows = spark.read.schema("doc_id long, source string, size long, place long").parquet(f"{folder}/sizes")

    totals = [(r[0], r[1]) for r in rows.groupBy("source").agg(F.sum("size")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    sizes, shares = [n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))]
    targets = capped_targets(sizes, shares)
    plan = _small_table(
        spark,
        [(i, s, n, t, min(MOST_SHARDS, max(1, -(-n // SHARD_WORDS)))) for i, ((s, n), t) in enumerate(zip(totals, targets, strict=True))],
        {"source_no": pa.int32(), "name": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "shards": pa.int32()},
    )
    sharded = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(F.xxhash64("place"), F.col("shards")).cast("int")
    )
    held: dict[int, list[tuple[int, int]]] = {}
    for source, shard, words in sharded.groupBy("source_no", "shard").agg(F.sum("size")).orderBy("source_no", "shard").collect():
        held.setdefault(source, []).append((shard, words))

    most = lambda n: REPEATS * n // block_words
    blocks = sainte_lague(targets, sum(sizes) // block_words, [most(n) for n in sizes])
    quotas = []
    for source, shards in held.items():
        won = sainte_lague([n for _, n in shards], blocks[source], [most(n) for _, n in shards])
        quotas += [(source, shard, n, q * block_words) for (shard, n), q in zip(shards, won, strict=True)]
    quota = _small_table(spark, quotas, {"source_no": pa.int32(), "shard": pa.int32(), "shard_size": pa.int64(), "quota": pa.int64()})

    before = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    size, start, total = F.col("size"), F.col("start"), F.greatest("shard_size", F.lit(1))
    # The run of blocks begins at a seeded block; places are counted from there, around the shard.
    first = F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), F.ceil(total / block_words)) * block_words
    rounds, rest = F.floor(F.col("quota") / total), F.col("quota") % total
    taken = F.greatest(F.least(start + size, rest) - start, F.lit(0)) + F.greatest(F.least(start + size - total, rest), F.lit(0))
    middle = F.pmod(start + F.floor(size / 2), total)
    return (
        sharded.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(F.broadcast(quota), ["source_no", "shard"])
        .withColumn("start", F.pmod(start - first, total))
        .select(
            "doc_id", "size", "source_size", "target", (rounds * size + taken).cast("long").alias("taken"),
            F.when(size > 0, rounds + (middle < rest).cast("int")).otherwise(0).cast("int").alias("copies"), "place",
        )
    )


def mixed_documents(documents: DataFrame, *, seed: int = 11) -> DataFrame:
    """The mix as whole documents: every row as often as its copies say, columns unchanged."""
    copies = mix_sources(documents, seed=seed).groupBy("doc_id", "place").agg(F.max("copies").alias("copies")).where("copies > 0")
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")  # the table's own columns may have any names
    rows = documents.select(whole, F.col("doc_id").alias("own_id"), document_place(seed).alias("own_place"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_place") == F.col("place"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def documents_mix(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document."""
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
