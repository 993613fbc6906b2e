"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 32 bytes decides where chunks end, so an insertion or
deletion changes the chunks around it and no others.  The cut test is strict before
the normal size and lenient after it, which keeps sizes close together.  A fingerprint lists
the digests of a text's distinct chunks with their lengths, and two texts are as alike
as the share of the smaller one's bytes that lies in chunks of both.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from spillway.llm.utf8 import slices, text_bytes, use_text_batches

LEAST, NORMAL, MOST = 32, 64, 1024
STRICT_BITS, LENIENT_BITS = 6, 4

_GEAR = np.random.default_rng(64).integers(0, 2**32, 256, dtype=np.uint32)
_CHUNK = np.dtype([("digest", "<u4"), ("length", "<u2")])


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: a doubling sum over the 32 bytes that it still depends on."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] += hashes[:-step] << np.uint32(step)
    return hashes


def _chunk_ends(strict: list[int], lenient: list[int], start: int, end: int) -> list[int]:
    ends = []
    while end - start > LEAST:
        normal, most = min(start + NORMAL, end), min(start + MOST, end)
        k = bisect_left(strict, start + LEAST)
        cut = strict[k] if k < len(strict) and strict[k] < normal else None
        if cut is None:
            k = bisect_left(lenient, normal)
            cut = lenient[k] if k < len(lenient) and lenient[k] < most else most
        ends.append(cut)
        start = cut
    return [*ends, end] if start < end else ends


def chunk_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct chunks (digest, length) of each text, sorted; none for an empty text or null."""
    raw, offsets = text_bytes(texts)
    out = []
    for first, last in slices(offsets):
        offs = (offsets[first : last + 1] - offsets[first]).tolist()
        data = raw[offsets[first] : offsets[last]]
        top = _gear_hashes(data)
        strict, lenient = ((np.flatnonzero(top >> np.uint32(32 - b) == 0) + 1).tolist() for b in (STRICT_BITS, LENIENT_BITS))
        whole = data.tobytes()
        for start, end in zip(offs[:-1], offs[1:], strict=True):
            ends = _chunk_ends(strict, lenient, start, end)
            starts = [start, *ends[:-1]]
            chunks = [(xxhash.xxh32_intdigest(whole[a:b]), b - a) for a, b in zip(starts, ends, strict=False)]
            out.append(np.unique(np.array(chunks, _CHUNK)))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bytes in chunks of both texts over the bytes of the text with fewer; 1 for two empty texts."""
    least = min(int(a["length"].sum()), int(b["length"].sum()))
    if not least:
        return float(len(a) == len(b))
    return float(np.intersect1d(a, b, assume_unique=True)["length"].sum() / least)


def add_fingerprints(
    rows: DataFrame, texts: Mapping[str, str], pairs: Mapping[str, tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint text columns and measure how alike pairs of them are.

    ``texts`` maps each new fingerprint column to the text column it describes, ``pairs`` each
    new likeness column (0 to 1) to two text columns, ``keep`` names the columns returned
    beside them.  A null text counts as empty.  Equal texts have equal fingerprints; a
    fingerprint is Base64 of 6 bytes for each distinct chunk.
    """
    use_text_batches(rows.sparkSession)
    sources = list(dict.fromkeys([*texts.values(), *(x for p in pairs.values() for x in p)]))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = pa.chunked_array([batch.column(c).cast(pa.large_string()).fill_null("") for c in sources])
            coded = columns.combine_chunks().dictionary_encode()  # a text in several columns is cut once
            sets, at = chunk_sets(coded.dictionary), coded.indices.to_numpy().reshape(len(sources), -1)
            of = {c: [sets[k] for k in at[i]] for i, c in enumerate(sources)}
            written = {n: pa.array([base64.b64encode(s.tobytes()).decode() for s in of[c]], pa.string()) for n, c in texts.items()}
            alike = {n: pa.array(list(map(likeness, of[a], of[b])), pa.float64()) for n, (a, b) in pairs.items()}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | written | alike)

    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    fields += [f"`{n}` string" for n in texts] + [f"`{n}` double" for n in pairs]
    return rows.select(*keep, *(c for c in sources if c not in keep)).mapInArrow(fingerprint, ", ".join(fields))
