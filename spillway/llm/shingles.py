"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spillway.llm.utf8 import LOWER, NOT_SPACE, mix, slices, text_bytes, word_hashes, word_spans


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Distinct runs of ``words`` lower-cased words of each text, as sorted hashes.

    A text with fewer words has one shingle, its whole sequence; a text without
    words (or a null) has none.
    """
    raw, offsets = text_bytes(texts)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    sets: list[np.ndarray] = []
    for first, last in slices(offsets):
        offs = offsets[first : last + 1]
        data = LOWER[raw[offs[0] : offs[-1]]]
        starts, ends, before = word_spans(data, offs, NOT_SPACE)
        hashes = word_hashes(data, starts, ends)
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * factors[k]
        runs = mix(runs)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if b - a >= words:
                sets.append(np.unique(runs[a : b - words + 1]))
            elif b > a:
                sets.append(mix(np.array([(hashes[a:b] * factors[: b - a]).sum()], np.uint64) + np.uint64(b - a)))
            else:
                sets.append(np.empty(0, np.uint64))
    return sets
