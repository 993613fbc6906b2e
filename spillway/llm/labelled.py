"""Bounded samples of labelled documents for the trained classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """True for the third of documents kept for testing (CRC-32 of the id as text)."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(3)) == 1


def sample_per_label(rows: DataFrame, label: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` random rows of each label, or all of a rarer label; reruns agree.

    Labels are counted first, without reading the texts, and each row is then kept by a
    hash of its doc_id, so no label is sorted or gathered in one place.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / F.lit(1e6)
    keep = F.lit(False)
    for value, n in sorted(counts.items()):
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < F.lit(most / n)))
    return rows.where(keep)
