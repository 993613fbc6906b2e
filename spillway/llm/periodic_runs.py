"""Stretches of a text that repeat with a period, such as a phrase said over and over.

All squares (a passage followed by itself) come from an enhanced suffix array of word numbers.  An
LCP interval of depth d holds the places where the same d words begin; if places i and i + d both lie in it,
in different child intervals, a square of period d begins at i and cannot be moved right (a
branching tandem repeat).  It suffices to ask this for the places in all children but the largest,
looking d words ahead and d words back, which makes n log n questions.  Each such square is
then rotated to the left as far as it goes, and squares of the same stretch are merged into one run.

Intervals are kept as bounds in the suffix array, never as a tree, and all texts of a slice are
handled at once by numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.utf8 import slices, text_bytes, use_text_batches

#: Bytes of text indexed at once; a longer text goes alone.
INDEX_BYTES = 1 << 19


def suffix_ranks(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until every suffix has its own.

    Suffixes of different texts never rank equal, and a suffix that ends early differs from all others.
    """
    n = len(words)
    _, rank = np.unique(text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words, return_inverse=True)
    # A rank is the number of suffixes before its group, so that a group can be split in place.
    size = np.bincount(rank)
    rank = (np.cumsum(size) - size)[rank]
    ranks, step = [rank], 1
    last = np.r_[text[1:] != text[:-1], True] if n else np.empty(0, bool)
    ends = np.flatnonzero(last)[np.cumsum(np.r_[0, last[:-1]])] if n else last
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(tied):
        after = tied + step
        inside = after <= ends[tied]
        follow = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + follow
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        group = np.flatnonzero(np.r_[True, rank[tied][1:] != rank[tied][:-1]])
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[new, len(key)])
        start = np.repeat(new, size) - np.repeat(group, np.diff(np.r_[group, len(key)]))
        rank = rank.copy()
        rank[tied] += start
        ranks.append(rank)
        step *= 2
        tied = tied[np.repeat(size > 1, size)]
    return ranks


def _shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, before: bool = False) -> np.ndarray:
    """How many words from places a and b on (or before them) are the same, in blocks of equal rank."""
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        rank, size = ranks[level], 1 << level
        at, to = (a - shared - size, b - shared - size) if before else (a + shared, b + shared)
        inside = np.minimum(at, to) >= 0 if before else np.maximum(at, to) < len(rank)
        same = inside.copy()
        same[inside] = rank[at[inside]] == rank[to[inside]]
        shared[same] += size
    return shared


def _nearest(lcp: np.ndarray, live: np.ndarray, step: int, below: bool) -> np.ndarray:
    """Nearest place to the left or right (``step``) of each live one with a smaller (or equal) value."""
    found = np.arange(len(lcp)) + step
    while len(live):
        next_to = found[live]
        go = lcp[next_to] >= lcp[live] if below else lcp[next_to] > lcp[live]
        live, next_to = live[go], next_to[go]
        found[live] = found[next_to]
    return found


def branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that cannot be moved one word to the right."""
    rank, n = ranks[-1], len(ranks[-1])
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    lcp = np.full(n + 1, -1)
    lcp[1:n] = _shared_words(ranks, suffix[:-1], suffix[1:])
    cuts = np.flatnonzero(lcp > 0)
    low, high = (_nearest(lcp, cuts, step, True)[cuts] for step in (-1, 1))
    before, after = (_nearest(lcp, cuts, step, False)[cuts] for step in (-1, 1))
    # Each cut ends a child interval; the last cut of an interval also begins one.
    final = np.flatnonzero(after == high)
    low, high, depth = (np.r_[x, x[final]] for x in (low, high, lcp[cuts]))
    first, last = np.r_[before, cuts[final]], np.r_[cuts, high[final]]
    order = np.lexsort((last - first, high, low))
    largest = np.r_[(np.diff(low[order]) != 0) | (np.diff(high[order]) != 0), True][: len(order)]
    low, high, depth, first, last = (x[order[~largest]] for x in (low, high, depth, first, last))

    size = last - first
    child = np.repeat(np.arange(len(size)), size)
    place = suffix[np.arange(int(size.sum())) + np.repeat(first - np.cumsum(size) + size, size)]
    starts, periods = [], []
    for way in (1, -1):
        other = place + way * depth[child]
        inside = np.flatnonzero((other >= 0) & (other < n))
        at, of = rank[other[inside]], child[inside]
        hit = inside[(at >= low[of]) & (at < high[of]) & ((at < first[of]) | (at >= last[of]))]
        starts.append(np.minimum(place, other)[hit])
        periods.append(depth[child[hit]])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, text: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Start, end and smallest period of the runs in word numbers, in order; ``text`` tells texts apart."""
    if not len(words):
        return np.empty((0, 3), np.int64)
    ranks = suffix_ranks(words, text)
    start, period = branching_squares(ranks)
    end = start + 2 * period
    start = start - _shared_words(ranks, start, start + period, before=True)
    order = np.lexsort((period, end, start))
    runs = np.stack([start, end, period], 1)[order]
    new = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][: len(runs)]
    length = runs[:, 1] - runs[:, 0]
    runs = runs[new & (length >= np.maximum(least_words, least_repeats * runs[:, 2]))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(least_words: int, least_repeats: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column("text"))
            n_words, n_runs, found, collapsed = [], [], [np.empty((0, 3), np.int64)], []
            for first, last in slices(offsets, INDEX_BYTES):
                texts = [raw[a:b].tobytes().split() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1], strict=True)]
                sizes = np.array([len(t) for t in texts])
                numbers: dict[bytes, int] = {}
                words = np.array([numbers.setdefault(w, len(numbers)) for t in texts for w in t], np.int64)
                runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), least_words, least_repeats)
                begin = np.cumsum(sizes) - sizes
                repeated = np.zeros(len(words) + 1, np.int64)
                np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeated, runs[:, 1], -1)
                repeated = np.cumsum(repeated) > 0
                owner = np.searchsorted(begin, runs[:, 0], side="right") - 1
                counts = np.bincount(owner, minlength=len(texts))
                for t, at, many in zip(texts, begin.tolist(), counts.tolist(), strict=True):
                    kept = [t[k] for k in np.flatnonzero(~repeated[at : at + len(t)])] if many else t
                    collapsed.append(b" ".join(kept).decode())
                n_words.append(sizes)
                n_runs.append(counts)
                found.append(np.stack([runs[:, 0] - begin[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], 1))
            runs = np.concatenate(found)
            ends = np.cumsum(np.concatenate([[0], *n_runs]))
            fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": np.concatenate([np.empty(0, np.int64), *n_words]),
                "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
                "collapsed": pa.array(collapsed, pa.string()),
            })

    return search


def periodic_runs(documents: DataFrame, *, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """Find the runs of every whole text and take out their repeats.

    A run is a stretch of words that repeats with a smallest period, holds at least ``least_words`` words
    and ``least_repeats`` (2 or more) periods, and that neither neighbouring word continues.  Words are what ASCII white
    space separates, compared exactly.

    Reads doc_id and text and ignores other columns.  Returns one row per input row: doc_id, n_words,
    runs (array of start, length and period in words, by start and period) and collapsed, the words joined by
    one space without those that any run repeats after its first period.  A null or blank text has no words,
    no runs and an empty collapsed text.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats at least twice")
    use_text_batches(documents.sparkSession)
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_search(least_words, least_repeats), schema)


def documents_runs(documents: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all its runs and of its collapsed text.

    Returns doc_id, n_runs, start, length, period and exponent_milli (thousandths of a period; all four null
    without a run), runs_sha256 (of a line ``start,length,period`` for each run) and collapsed_sha256.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return periodic_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
