"""Arrow text columns as numpy bytes: word boundaries and word hashes of a whole batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

#: Rows that Spark hands to Python at once; its default is made for narrow rows, not for whole texts.
BATCH_ROWS = 2000

#: Bytes handled at once, so that the arrays beside the text stay small; a longer text goes alone.
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Word characters: anything but the ASCII white space 0x20 and 0x09-0x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and every non-ASCII byte; digits and punctuation separate words.
LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])

#: Each byte with A-Z lower-cased.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def use_text_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to a size that keeps Python workers small with long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def extended(schema: StructType, added: str) -> StructType:
    """A table's schema with more columns, given as DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw, offs


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding at most ``limit`` bytes each, or a single longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_spans(raw: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text.

    ``raw`` holds the texts' bytes from ``offsets[0]`` on; words never cross texts.
    """
    inside = member[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = (offsets - offsets[0])[:-1]
    cuts = cuts[cuts < len(raw)]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets - offsets[0])


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; the ranges are disjoint and not empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    begin = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _MULTIPLIER))
    codes = _BYTE_CODES[raw[place + np.repeat(starts, lengths)]] * powers[place]
    return mix(np.add.reduceat(codes, begin) + lengths.astype(np.uint64))
