"""Documents whose word-shingle sets overlap enough, joined exactly and grouped.

Two documents link when the Jaccard similarity of their distinct word n-grams
reaches a ratio.  The join has three steps, each linear in what it moves:

1. Candidate groups.  Similar sets differ in few shingles, so if the hash range
   is cut into more parts than that number, at least one part is the same in both.
   One hash per part is shuffled.  Documents with an equal part are compared by parity
   sketches, whose Hamming distance never exceeds the number of differing shingles;
   those that may be similar fall in one group.  Both tests only ever spare work.
2. T-occurrence search.  Inside a group every document queries an inverted index:
   its short lists are merged and counted, the long ones are probed by binary search
   only for the documents that can still reach the required overlap (DivideSkip).
   Equal sets are represented by one document, and pairs already connected are skipped.
3. Connected components over the links found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.components import connected_components
from spillway.llm.shingles import shingle_sets
from spillway.llm.utf8 import mix, use_text_batches
from spillway.session import new_work_dir

#: Most documents in one half of a search block; larger groups are searched block against block.
BLOCK_DOCS = 2048

#: Weight of a binary probe against a merge step when lists are divided into short and long.
PROBE_COST = 0.01

#: Merging the long lists too is cheaper once the probes exceed their entries by this factor.
PROBES_WORTH = 0.1


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``num / den``."""

    num: int
    den: int

    def linked(self, shared, a, b):
        return self.den * shared >= self.num * (a + b - shared)

    def most_different(self, size: int) -> int:
        """Shingles in which two similar sets of at most ``size`` can differ."""
        return 2 * size * (self.den - self.num) // (self.den + self.num)

    def size_classes(self) -> np.ndarray:
        """Upper set sizes of the classes that share one partition of the hash range."""
        bounds = [next(n for n in range(1, 1 << 20) if self.most_different(n + 1))]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, bounds[-1] * 8 // 5))
        return np.array(bounds)


def _parts(rule: Similarity, bound: int) -> tuple[int, int]:
    """Number of parts for sets up to ``bound`` shingles, and how many of them may be empty."""
    differ = rule.most_different(bound)
    spare = 1 + bound * 3 // 100 if differ else 0
    return differ + 1 + spare, spare


def reported_classes(size: int, rule: Similarity, bounds: np.ndarray) -> tuple[int, ...]:
    """The size class of a set, and the next one if a similar set may belong to it."""
    own = int(np.searchsorted(bounds, size))
    return (own, own + 1) if size * rule.den // rule.num > bounds[own] else (own,)


def part_hashes(shingles: np.ndarray, level: int, rule: Similarity, bounds: np.ndarray) -> np.ndarray:
    """Hashes of a set's parts, such that two similar sets of a size class have one in common.

    Empty parts say nothing; sets with more of them than allowed for report them too.
    """
    parts, spare = _parts(rule, int(bounds[level]))
    part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    label = np.uint64(level << 40)
    hashes = mix(np.add.reduceat(mix(shingles), begin) + mix(part[begin] + label))
    if parts - len(begin) > spare:
        empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[begin])
        hashes = np.r_[hashes, mix(mix(empty + label) + np.uint64(7))]
    return hashes


def parity_sketch(shingles: np.ndarray, bound: int) -> bytes:
    """Parity of the number of shingles that fall on each bit, about one bit for two shingles."""
    bits = 64 * (1 + bound // 128)
    place = ((shingles & np.uint64(0xFFFFFFFF)) * np.uint64(bits)) >> np.uint64(32)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=bits) & 1).tobytes()


def _profiles(shingle_words: int, rule: Similarity):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = rule.size_classes()
        for batch in batches:
            sets = shingle_sets(batch.column("text"), shingle_words)
            levels = [reported_classes(len(s), rule, bounds) for s in sets]
            sketch = lambda k: [parity_sketch(s, int(bounds[x[k]])) if len(x) > k else None for s, x in zip(sets, levels, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array([int(s.sum()) >> 1 for s in sets], pa.int64()),
                "set_b": pa.array([int(mix(s).sum()) >> 1 for s in sets], pa.int64()),
                "level": pa.array([x[0] for x in levels], pa.int32()),
                "own_sketch": pa.array(sketch(0), pa.binary()),
                "next_sketch": pa.array(sketch(1), pa.binary()),
            })

    return profile


def _part_rows(shingle_words: int, rule: Similarity, buckets: int):
    """One row per bucket and batch: the part hashes that fall in the bucket, with size class and document.

    Of equal sets in a batch only the first reports, so copies in any number stay few rows.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = rule.size_classes()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            sets = shingle_sets(batch.column("text"), shingle_words)
            first = {(len(s), int(s.sum())): k for k, s in reversed(list(enumerate(sets))) if len(s)}
            found = [(k, x, part_hashes(sets[k], x, rule, bounds)) for k in first.values() for x in reported_classes(len(sets[k]), rule, bounds)]
            if not found:
                continue
            many = [len(h) for _, _, h in found]
            keys = np.concatenate([h for _, _, h in found])
            docs = np.repeat(ids[[k for k, _, _ in found]], many)
            levels = np.repeat(np.array([x for _, x, _ in found], np.uint8), many)
            bucket = (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            keys, docs, levels = keys[order].astype(np.uint32), docs[order], levels[order]
            used = [k for k in range(buckets) if cuts[k] < cuts[k + 1]]
            packed = lambda x: pa.array([x[cuts[k] : cuts[k + 1]].tobytes() for k in used], pa.binary())
            yield pa.RecordBatch.from_pydict(
                {"bucket": pa.array(used, pa.int32()), "keys": packed(keys), "levels": packed(levels), "docs": packed(docs)}
            )

    return emit


def _meet(table: pa.Table) -> pa.Table:
    """Sets of documents with an equal part, each set once however many parts its documents share."""
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    keys = read("keys", np.uint32) | read("levels", np.uint8).astype(np.uint64) << np.uint64(32)
    docs = read("docs", np.int64)
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    count = np.diff(np.r_[begin, len(keys)])
    level = (keys[begin] >> np.uint64(32)).astype(np.int64)
    name = mix(np.add.reduceat(mix(docs.view(np.uint64)), begin) + level.astype(np.uint64)).view(np.int64)
    _, once = np.unique(name, return_index=True)
    kept = np.zeros(len(begin), bool)
    kept[once] = True
    rows = np.repeat(kept & (count > 1), count)
    spread = lambda x: np.repeat(x, count)[rows]
    return pa.table({"meeting": spread(name), "level": spread(level), "doc_id": docs[rows]})


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node known to be connected with each of ``nodes``; shortens their ways to it."""
    found = parent[nodes]
    while (parent[found] != found).any():
        found = parent[found]
    parent[nodes] = found
    return found


def _compare(rule: Similarity):
    """Connect the documents of all meetings whose sketches allow them to be similar.

    Each document is linked once, with the smallest one it is connected with, so a group has fewer links than documents.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("meeting")
        meeting, docs, sizes = (table.column(x).to_numpy() for x in ("meeting", "first_id", "n_shingles"))
        sketches = table.column("sketch").to_pylist()
        ids, node = np.unique(docs, return_inverse=True)
        parent = np.arange(len(ids))
        cuts = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1], True]).tolist()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            group = _roots(parent, node[a:b])
            if (group == group[0]).all():
                continue
            bits, size = np.frombuffer(b"".join(sketches[a:b]), np.uint64).reshape(b - a, -1), sizes[a:b]
            for k in range(b - a - 1):
                rest = k + 1 + np.flatnonzero(group[k + 1 :] != group[k])
                apart = np.bitwise_count(bits[rest] ^ bits[k]).sum(1, dtype=np.int64)
                near = rest[apart * (rule.den + rule.num) <= (size[rest] + size[k]) * (rule.den - rule.num)]
                if len(near):
                    joined = np.append(group[near], group[k])
                    parent[joined] = joined.min()
                    group[np.isin(group, joined)] = joined.min()
                    if (group == group[0]).all():
                        break
        low = _roots(parent, np.arange(len(ids)))
        linked = low < np.arange(len(ids))
        return pa.table({"a": ids[low[linked]], "b": ids[linked]})

    return compare


def find_links(sets: list[np.ndarray], rule: Similarity) -> list[tuple[int, int]]:
    """Links that connect all similar sets, fewer than there are sets, by T-occurrence search over an inverted index."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    if n < 2:
        return []
    offsets = np.r_[0, np.cumsum(sizes)]
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(token, kind="stable")
    posting, entries = owner[order], token[order] * n + owner[order]
    begin = np.cumsum(count) - count
    group, links = np.arange(n), []

    def merged(lists: np.ndarray) -> np.ndarray:
        spans = zip(begin[lists].tolist(), count[lists].tolist(), strict=True)
        return np.bincount(np.concatenate([posting[:0], *(posting[s : s + c] for s, c in spans)]), minlength=n)

    for q in range(n):
        lists = token[offsets[q] : offsets[q + 1]]
        lists = lists[np.argsort(count[lists], kind="stable")]
        need = -(-rule.num * len(lists) // rule.den)
        n_long = int(need / (1 + PROBE_COST * np.log2(1 + count[lists[-1]]))) if len(lists) else 0
        n_long = min(n_long, need - 1) if need else 0
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        short = short[count[short] > 1]
        if not len(short):
            continue
        shared = merged(short)
        others = q + 1 + np.flatnonzero((shared[q + 1 :] >= need - n_long) & (group[q + 1 :] != group[q]))
        if len(others) * n_long > PROBES_WORTH * count[long].sum():
            shared = shared + merged(long)
        elif n_long:
            wanted = long[:, None] * n + others
            at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
            shared[others] += (entries[at] == wanted).sum(0)
        near = others[rule.linked(shared[others], len(lists), sizes[others])]
        if len(near):
            near = near[np.unique(group[near], return_index=True)[1]]
            links += [(q, other) for other in near.tolist()]
            group[np.isin(group, group[near])] = group[q]
    return links


def _search(shingle_words: int, rule: Similarity):
    def search(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        links = find_links(shingle_sets(table.column("text"), shingle_words), rule)
        a, b = (np.array([ids[x[k]] for x in links], np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return search


def jaccard_groups(
    documents: DataFrame, *, shingle_words: int = 5, num: int = 4, den: int = 5, buckets: int | None = None
) -> DataFrame:
    """Group documents by links of word-shingle similarity of at least ``num / den``.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Returns one row per
    input row: doc_id, n_shingles, and component_id, the smallest doc_id reachable by
    links.  Words are lower-cased (A-Z) runs without ASCII white space.  A null or blank text
    has no shingles and links with nothing; a text shorter than a shingle counts as
    one.  Rows that repeat a doc_id are one document with several texts; rows
    without a doc_id come back without a component.

    ``buckets`` is the number of parts of the candidate shuffle, by default Spark's
    number of shuffle partitions; similarity must be above 5/8.
    """
    if not 8 * num > 5 * den or num > den:
        raise ValueError("the similarity must lie above 5/8 and not above 1")
    use_text_batches(documents.sparkSession)
    spark, rule = documents.sparkSession, Similarity(num, den)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_dir(spark, "jaccard")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id is not null")

    schema = "doc_id long, n_shingles long, set_a long, set_b long, level int, own_sketch binary, next_sketch binary"
    texts.mapInArrow(_profiles(shingle_words, rule), schema).write.parquet(f"{folder}/profiles")
    profiles = spark.read.schema(schema).parquet(f"{folder}/profiles")
    filled = profiles.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    equal = filled.select("doc_id", *same).join(firsts, same).select("doc_id", "first_id")

    meetings = (
        known.mapInArrow(_part_rows(shingle_words, rule, buckets), "bucket int, keys binary, levels binary, docs binary")
        .groupBy("bucket")
        .applyInArrow(_meet, "meeting long, level long, doc_id long")
        .distinct()
    )
    sketch = F.when(F.col("m.level") == F.col("p.level"), F.col("own_sketch")).otherwise(F.col("next_sketch"))
    chances = (
        meetings.alias("m")
        .join(filled.alias("p"), "doc_id")
        .join(firsts, same)
        .select("meeting", "first_id", "n_shingles", sketch.alias("sketch"))
        .where("sketch is not null")
        .distinct()
        .groupBy(F.pmod("meeting", F.lit(4 * buckets)).alias("share"))
        .applyInArrow(_compare(rule), "a long, b long")
    )
    distinct = connected_components(chances)

    sizes = distinct.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_DOCS).cast("int")
    members = distinct.join(sizes, "component").select(
        "node", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )
    small = F.pmod(F.xxhash64("component"), F.lit(4 * buckets))
    tiles = members.select(
        "node", "component", "blocks", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select(
        "node",
        F.when(F.col("blocks") == 1, small).otherwise(
            F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
        ).alias("tile"),
    )
    links = (
        tiles.join(known, F.col("node") == known.doc_id)
        .select("tile", "doc_id", "text")
        .groupBy("tile")
        .applyInArrow(_search(shingle_words, rule), "a long, b long")
    )
    found = connected_components(links.union(equal.where("doc_id <> first_id")))
    return profiles.join(found, profiles.doc_id == found.node, "left").select(
        profiles.doc_id, "n_shingles", F.coalesce("component", profiles.doc_id).alias("component_id")
    )
