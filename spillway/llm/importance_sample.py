"""Documents resampled towards a target distribution of word n-grams.

Words and pairs of neighbouring words are hashed into buckets by CRC-32.  A bucket's gain is the
log ratio of its share in the target texts to its share in the corpus, a document's weight is the
mean gain of its features, and documents are drawn without replacement in proportion to the
exponential of their weights (Gumbel top-k: each weight gets seeded noise, the highest scores win).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.crc_table import crc32_spans
from spillway.llm.utf8 import LOWER, slices, text_bytes, use_text_batches, word_spans
from spillway.session import new_work_dir

BUCKETS = 10_000

#: Gains and scores are whole thousandths.
SCALE = 1000

#: Bytes whose features are hashed at once; they take about twenty times as much memory.
FEATURE_BYTES = 1 << 18

#: ASCII letters and digits and every other character beyond ASCII; all else separates words.
_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def text_features(texts: pa.Array, longest: int = 2) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Position of the first text of a slice, words of each text, and the text and bucket of each feature.

    Features are all runs of 1 to ``longest`` consecutive words, joined by one space, repeats included.
    """
    raw, offsets = text_bytes(texts)
    for first, last in slices(offsets, FEATURE_BYTES):
        offs = offsets[first : last + 1]
        data = LOWER[raw[offs[0] : offs[-1]]]
        starts, ends, before = word_spans(data, offs, _WORD)
        # Words are moved together with one space behind each, so that every run is one span.
        sizes = ends - starts + 1
        ends = np.cumsum(sizes) - 1
        joined = np.append(data, np.uint8(32))[np.arange(int(sizes.sum())) + np.repeat(starts - ends - 1 + sizes, sizes)]
        joined[ends] = 32
        starts = ends + 1 - sizes
        text = np.repeat(np.arange(last - first), np.diff(before))
        rows, buckets = [], []
        for n in range(1, longest + 1):
            inside = np.flatnonzero(text[: max(len(text) - n + 1, 0)] == text[n - 1 :])
            rows.append(text[inside])
            buckets.append(crc32_spans(joined, starts[inside], ends[inside + n - 1]) % np.uint32(BUCKETS))
        yield first, np.diff(before), np.concatenate(rows), np.concatenate(buckets)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, _, buckets in text_features(batch.column("text")):
            counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket; the driver sees one row per bucket."""
    use_text_batches(texts.sparkSession)
    found = texts.select(F.col("text").cast("string")).mapInArrow(_bucket_counts, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket, from add-one smoothed shares."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def _weights(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for first, n_words, rows, buckets in text_features(batch.column("text")):
                part = slice(first, first + len(n_words))
                words[part] = n_words
                features[part] = np.bincount(rows, minlength=len(n_words))
                total[part] = np.rint(np.bincount(rows, gains[buckets], minlength=len(n_words)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": words, "n_features": features, "weight": total // np.maximum(features, 1),
            })

    return weigh


def importance_sample(
    documents: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of them.

    Reads doc_id and whole texts of ``documents`` and the column text of ``target``.  Returns one
    row per input row: doc_id, n_words, n_features, weight, score, and rank (from 1, highest score
    first, ties to the smaller doc_id, then the smaller weight; null if not drawn).  Only documents with
    ``least_words`` words can be drawn, and their number sets how many are.  A null or blank text has
    no features and weight 0; rows without a doc_id have no score and are not drawn; rows that
    repeat a doc_id are drawn one by one, with the same noise.  Reruns agree.

    Scores are ranked by counting: how many documents have each score is a small table, as scores are
    whole numbers in a range of some ten thousands, and only documents of equal score are sorted.
    """
    spark = documents.sparkSession
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((draw.cast("double") + 0.5) / F.lit(2.0**32))))
    folder = new_work_dir(spark, "importance")
    (
        texts.mapInArrow(_weights(gains), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise)
        .write.parquet(folder)
    )
    scored = spark.read.schema("doc_id long, n_words long, n_features long, weight long, score long").parquet(folder)
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    places = counts.select(
        "score",
        (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("before"),
        F.floor(total * percent / 100).alias("drawn"),
    ).where("before < drawn")
    placed = scored.join(places, "score", "left").withColumn("before", F.when(able, F.col("before")))
    in_score = Window.partitionBy("score").orderBy("doc_id", "weight", "n_features")
    rank = F.col("before") + F.row_number().over(in_score)
    drawn = placed.where("before is not null").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    rest = placed.where("before is null").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(*scored.columns, "rank")
