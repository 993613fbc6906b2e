"""Toxicity of texts by a factorization machine over hashed terms.

Terms are a text's distinct lower-cased words and the words' first letters.  The
machine adds a weight for each term and, through short factor vectors, a weight for
each pair of terms, so it learns that two words together mean more than either alone.

Training has two steps.  A first machine sees all terms of the sample; the terms whose factors it makes
longest are those that matter in pairs, even if each alone is as frequent in toxic texts as in others.  These
and the terms that tell on their own are then fitted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.labelled import held_out, sample_per_label
from spillway.llm.utf8 import LETTERS, extended, slices, text_bytes, use_text_batches, word_hashes, word_spans

HASH_BITS = 20
PREFIX_BYTES = 4
THRESHOLD = 0.7


@dataclass(frozen=True)
class FactorModel:
    """Hashes of the terms in use, their weights and factors, and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being toxic."""
        column = np.full(1 << HASH_BITS, len(self.terms), np.int32)
        column[self.terms] = np.arange(len(self.terms))
        out = np.empty(len(texts))
        for first, last, row, term in _terms(texts):
            place = column[term]
            used = place < len(self.terms)
            pairs = np.unique(row[used].astype(np.int64) * len(self.terms) + place[used])
            row, place = np.divmod(pairs, max(len(self.terms), 1))
            add = lambda values: np.bincount(row, values, minlength=last - first)
            total = self.bias + add(self.weights[place])
            for factor in self.factors.T:
                total += 0.5 * (add(factor[place]) ** 2 - add(factor[place] ** 2))
            out[first:last] = 1 / (1 + np.exp(-total.clip(-50, 50)))
        return out


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Range of texts, and the text and hashed term of each word and word beginning in it."""
    raw, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    for first, last in slices(offsets):
        offs = offsets[first : last + 1]
        data = raw[offs[0] : offs[-1]]
        starts, ends, before = word_spans(data, offs, LETTERS)
        row = np.repeat(np.arange(last - first), np.diff(before))
        whole = word_hashes(data, starts, ends)
        begun = word_hashes(data, starts, np.minimum(ends, starts + PREFIX_BYTES)) * np.uint64(3)
        yield first, last, np.r_[row, row], (np.r_[whole, begun] >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _select(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Terms whose share of toxic texts differs most clearly from their share of the others."""
    size = 1 << HASH_BITS
    bad, good = (np.bincount(term[toxic[row] == x], minlength=size) for x in (1, 0))
    n_bad, n_good = max(int(toxic.sum()), 1), max(int((1 - toxic).sum()), 1)
    share = (bad + good + 1) / (n_bad + n_good + 2)
    clear = np.abs(bad / n_bad - good / n_good) / np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))
    clear[bad + good < 3] = 0
    best = np.argsort(-clear, kind="stable")[:most]
    return np.sort(best[clear[best] > 3])


def _pair_terms(
    row: np.ndarray, term: np.ndarray, toxic: np.ndarray, most: int, *, factors: int = 4, epochs: int = 6, batch: int = 256, rate: float = 0.1
) -> np.ndarray:
    """Terms with the longest factors in a machine trained on all terms that five texts have, by AdaGrad over batches of texts."""
    if not len(toxic):
        return term[:0]
    used, count = np.unique(term, return_counts=True)
    used, count = used[count >= 5], count[count >= 5]
    kept = np.isin(term, used)
    pick = np.random.default_rng(5)
    order = np.argsort(pick.permutation(len(toxic)))
    row, term = order[row[kept]], np.searchsorted(used, term[kept])
    by_row = np.argsort(row, kind="stable")
    row, term = row[by_row], term[by_row]
    truth = np.empty(len(toxic))
    truth[order] = toxic
    share = np.where(truth == 1, max(truth.mean(), 1e-9), max(1 - truth.mean(), 1e-9))
    weights, values, bias = np.zeros(len(used)), pick.normal(0, 0.02, (factors, len(used))), -1.0
    seen = np.full((factors + 1, len(used)), 0.01)
    for first in list(range(0, len(toxic), batch)) * epochs:
        size = min(batch, len(toxic) - first)
        part = slice(*np.searchsorted(row, [first, first + size]))
        text, (terms, at) = row[part] - first, np.unique(term[part], return_inverse=True)
        w, v = weights[terms], values[:, terms]
        add = lambda x: np.bincount(text, x[at], minlength=size)
        inner = np.stack([add(x) for x in v])
        total = bias + add(w) + 0.5 * (inner**2 - np.stack([add(x**2) for x in v])).sum(0)
        error = (1 / (1 + np.exp(-total.clip(-50, 50))) - truth[first : first + size]) / (2 * size * share[first : first + size])
        back = lambda x: np.bincount(at, x[text], minlength=len(terms))
        alone = back(error)
        slope = np.stack([alone + 1e-5 * w, *(back(error * s) - alone * x + 1e-4 * x for s, x in zip(inner, v, strict=True))])
        seen[:, terms] += slope**2
        step = rate * slope / np.sqrt(seen[:, terms])
        weights[terms], values[:, terms], bias = w - step[0], v - step[1:], bias - rate * error.sum()
    return used[np.argsort(-(values**2).sum(0) * np.sqrt(count), kind="stable")[:most]]


def train(
    texts: pa.Array, toxic: np.ndarray, *, most_terms: int = 512, most_pair_terms: int = 128, factors: int = 4, steps: int = 250
) -> FactorModel:
    """Fit by gradient descent on the log loss, toxic and other texts weighing the same in sum.

    The model holds at most ``most_terms`` terms that tell on their own and ``most_pair_terms`` that tell in pairs.
    """
    pairs = [np.unique((row + first) << HASH_BITS | term) for first, _, row, term in _terms(texts)]
    pairs = np.concatenate([np.empty(0, np.int64), *pairs])
    row, term = pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)
    chosen = np.union1d(_select(row, term, toxic, most_terms), _pair_terms(row, term, toxic, most_pair_terms))
    x = np.zeros((len(texts), len(chosen)), np.float32)
    kept = np.isin(term, chosen)
    x[row[kept], np.searchsorted(chosen, term[kept])] = 1
    weight = np.where(toxic == 1, 0.5 / max(int(toxic.sum()), 1), 0.5 / max(int((1 - toxic).sum()), 1)).astype(np.float32)
    values = [np.zeros(len(chosen), np.float32), np.random.default_rng(5).normal(0, 0.05, (len(chosen), factors)).astype(np.float32), np.float32(-1)]
    mean, spread = [v * 0 for v in values], [v * 0 for v in values]
    for step in range(1, steps + 1):
        w, v, b = values
        sums = x @ np.c_[w, v, v**2]
        inner = sums[:, 1 : factors + 1]
        total = b + sums[:, 0] + 0.5 * (inner**2 - sums[:, factors + 1 :]).sum(1)
        error = weight * (1 / (1 + np.exp(-total.clip(-50, 50))) - toxic)
        seen = x.T @ np.c_[error, error[:, None] * inner].astype(np.float32)
        slopes = [seen[:, 0] + 1e-5 * w, seen[:, 1:] - seen[:, :1] * v + 3e-3 * v, error.sum()]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            values[k] = values[k] - np.float32(0.1) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return FactorModel(chosen, values[0].astype(float), values[1].astype(float), float(values[2]))


def fit(documents: DataFrame, labels: DataFrame, *, per_label: int = 4000) -> FactorModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) marks, equal texts once.

    ``per_label`` bounds the random sample of toxic and of other documents fetched for
    training; rows without a text, id or label are left out.
    """
    marks = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(sample_per_label(marks, "toxic", per_label))  # at most about twice per_label narrow rows
    table = documents.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").toArrow().sort_by("doc_id")
    table = table.group_by("text", use_threads=False).aggregate([("toxic", "max")])
    toxic = table.column("toxic_max").to_numpy().astype(np.int64)
    return train(table.column("text").combine_chunks(), toxic)


def score(documents: DataFrame, model: FactorModel) -> DataFrame:
    """Add toxic_score (0 to 1) and toxic_pred (1 from 0.7 on) to every row.

    Reads ``text`` only, whole; a null or empty text gets the score of a text without
    known terms.  Existing columns of these names are replaced.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                names=[*batch.schema.names, "toxic_score", "toxic_pred"],
            )

    use_text_batches(documents.sparkSession)
    documents = documents.drop("toxic_score", "toxic_pred")
    return documents.mapInArrow(predict, extended(documents.schema, "toxic_score double, toxic_pred int"))


def documents_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out.

    Returns doc_id, held_out, score and predicted.
    """
    model = fit(documents, labels.where(~held_out("doc_id")))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxic_score").alias("score"), F.col("toxic_pred").alias("predicted")
    )
