"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed byte trigrams of its lower-cased
letters.  Each language's training vectors are clustered, and the language of
the centroid with the highest cosine wins.  A text too far from every centroid is rejected:
how far is learned from texts of each language compared with the other languages only,
separately for short and long texts, as a short text is far from any centroid.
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
from spillway.llm.utf8 import LETTERS, extended, slices, text_bytes, use_text_batches

UNKNOWN = "und"
DIMENSIONS = 8192

#: Texts turned into dense rows at once.
ROWS = 256

#: Trigrams in a text, for each of which the least accepted cosine is learned.
SIZES = 2 ** np.arange(2, 14)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each), the language of each row, trigram weights and the least accepted cosines.

    ``least`` has one for each of the first ``SIZES``; between them it is interpolated.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def accepts(self, sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Whether texts of so many trigrams are near enough to be in a learned language."""
        if not len(self.least):
            return np.ones(len(sizes), bool)
        return cosines >= np.interp(np.log2(np.maximum(sizes, 1)), np.log2(SIZES[: len(self.least)]), self.least)


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of hashed trigram counts, in blocks with the position of their first text."""
    raw, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    for block in range(0, len(texts), ROWS):
        stop = min(block + ROWS, len(texts))
        counts = np.zeros((stop - block) * DIMENSIONS, np.int64)
        for first, last in slices(offsets[block : stop + 1]):
            offs = offsets[block + first : block + last + 1]
            data = raw[offs[0] : offs[-1]]
            data = np.where(LETTERS[data], data, 0x20).astype(np.uint32)
            if len(data) < 3:
                data = np.r_[data, np.full(3, 0x20, np.uint32)]
            code = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
            place = (code * np.uint32(2654435761)) >> np.uint32(19)
            row = np.repeat(np.arange(last - first), np.diff(offs))[: len(place)]
            place, used = place[: len(row)], data[1:-1][: len(row)] != 0x20
            counts[first * DIMENSIONS : last * DIMENSIONS] = np.bincount(
                row[used] * DIMENSIONS + place[used], minlength=(last - first) * DIMENSIONS
            )
        yield block, counts.reshape(-1, DIMENSIONS)


def _idf(found: np.ndarray, texts: int) -> np.ndarray:
    """Weight of each trigram that ``found`` of so many texts have."""
    return np.log((1 + texts) / (1 + found)).astype(np.float32) + np.float32(0.05)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    rows = np.log1p(counts.astype(np.float32)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids by spherical k-means, started from vectors far apart.

    A centroid of fewer than one in fifty vectors is left out: it stands for odd texts, such as
    those with long passages in another language, and would make that language look learned.
    """
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.r_[centres, vectors[[int((vectors @ centres.T).max(1).argmin())]]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres[np.bincount((vectors @ centres.T).argmax(1), minlength=len(centres)) * 50 >= len(vectors)]


def _least_cosines(texts: list[str], langs: np.ndarray, counts: np.ndarray, idf: np.ndarray, clusters: int) -> np.ndarray:
    """The cosines that tell texts of learned languages from others, for texts of growing size.

    Half of each language's texts make centroids.  The other half, cut to the size, are compared
    with all of them, and then with those of the other languages alone, which shows how near a
    language comes that was never learned.  The least cosine lies midway between the two, and
    where they overlap it gives up about one in a hundred texts of a learned language at most.
    """
    names, totals = sorted(set(langs)), counts.sum(1)
    tried = np.zeros(len(langs), bool)
    for lang in names:
        tried[np.flatnonzero(langs == lang)[1::2]] = True
    centres = [_clusters(_vectors(counts[(langs == lang) & ~tried], idf), clusters) for lang in names]
    owner, centres = np.repeat(names, [len(c) for c in centres]), np.concatenate(centres)
    seen = {lang: (counts[langs == lang] > 0).sum(0) for lang in names}
    found, least = sum(seen.values()), []
    for size in SIZES:
        fits = np.flatnonzero(tried & (totals >= size))
        if not len(fits) or len(fits) * 10 < tried.sum():
            break
        near, far = [], []
        for lang in sorted(set(langs[fits])):
            cut = pa.array([texts[k][: int(np.ceil(len(texts[k]) * size / totals[k]))] for k in fits[langs[fits] == lang]])
            without = _idf(found - seen[lang], int((langs != lang).sum()))
            rest = centres[owner != lang] / idf * without
            rest /= np.maximum(np.linalg.norm(rest, axis=1, keepdims=True), 1e-9)
            own, apart = [], []
            for _, block in trigram_counts(cut):
                own.append((_vectors(block, idf) @ centres.T).max(1))
                apart.append((_vectors(block, without) @ rest.T).max(1, initial=0))
            near.append(np.quantile(np.concatenate(own), 0.01))
            far.append(np.quantile(np.concatenate(apart), 0.99))
        least.append(min(min(near), (min(near) + max(far)) / 2))
    return np.array(least)


def fit(rows: DataFrame, *, per_language: int = 400, clusters: int = 4) -> LanguageModel:
    """Fit on columns doc_id, text and lang; rows without a text or language are left out.

    ``per_language`` bounds the random sample of each language that is fetched for training.
    """
    sample = sample_per_label(rows.where("text is not null"), "lang", per_language).select("text", "lang", "doc_id")
    table = sample.toArrow().sort_by("doc_id")
    if not table.num_rows:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.empty(0))
    counts = np.concatenate([c.astype(np.float32) for _, c in trigram_counts(table.column("text").combine_chunks())])
    filled = counts.any(1)
    counts, langs = counts[filled], np.array(table.column("lang").to_pylist(), object)[filled]
    idf = _idf((counts > 0).sum(0), len(counts))
    vectors, names, centres = _vectors(counts, idf), [], []
    for lang in sorted(set(langs)):
        centres.append(_clusters(vectors[langs == lang], clusters))
        names += [lang] * len(centres[-1])
    centroids = np.concatenate(centres) if centres else np.zeros((0, DIMENSIONS), np.float32)
    del vectors
    texts = table.column("text").filter(pa.array(filled)).to_pylist()
    least = _least_cosines(texts, langs, counts, idf, clusters) if names else np.empty(0)
    return LanguageModel(names, centroids.astype(np.float32), idf, least)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, lang_score (cosine, 0 to 1) and lang_rejected to every row.

    Reads ``text`` only, whole.  A null text or one without a letter gets ``und``, score 0
    and is rejected; so is a text whose best cosine lies under the model's least for its size,
    which still names its nearest language.  Existing columns of these names are replaced.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            best, score, near = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.ones(len(texts), bool)
            for first, counts in trigram_counts(texts) if len(names) > 1 else ():
                cosine = _vectors(counts, model.idf) @ model.centroids.T
                best[first : first + len(counts)] = cosine.argmax(1)
                score[first : first + len(counts)] = cosine.max(1).clip(0, 1)
                near[first : first + len(counts)] = model.accepts(counts.sum(1), cosine.max(1))
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            best, score = np.where(lettered, best, len(names) - 1), np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(~(lettered & near))],
                names=[*batch.schema.names, "lang_pred", "lang_score", "lang_rejected"],
            )

    use_text_batches(documents.sparkSession)
    documents = documents.drop("lang_pred", "lang_score", "lang_rejected")
    return documents.mapInArrow(predict, extended(documents.schema, "lang_pred string, lang_score double, lang_rejected boolean"))


def documents_language(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from the documents that are not held out.

    Returns doc_id, held_out, lang_pred and score.
    """
    rows = documents.select("doc_id", "text", "lang")
    model = fit(rows.where(~held_out("doc_id")))
    return identify(rows.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
