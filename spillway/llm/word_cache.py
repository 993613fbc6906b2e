"""Texts encoded word by word, each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa

#: The longest word that a worker process remembers between batches and tasks.
LONGEST_WORD = 32


def _chunks(texts: Sequence[str | None], most_chars: int) -> Iterator[Sequence[str | None]]:
    first, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held >= most_chars:
            yield texts[first : k + 1]
            first, held = k + 1, 0
    yield texts[first:]


def encode_column(
    column: pa.Array,
    ends: Sequence[int] | np.ndarray,
    known: dict[str, bytes],
    encode: Callable[[list[str]], list[bytes]],
    cut: Callable[[set[str]], dict[str, int]] = lambda words: {},
    *,
    most_words: int = 400_000,
    step_words: int = 1 << 20,
) -> Iterator[bytes]:
    """Join the codes of each text's words; text k has the words from ``ends[k]`` to ``ends[k + 1]`` of the column.

    ``cut`` names the words whose two parts can be encoded alone and where the second begins, and ``encode`` is asked once for the
    words and parts not yet ``known``, at most ``step_words`` at a time.  ``most_words`` are remembered.
    """
    column = column.dictionary_encode()
    distinct = column.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = list(map(known.get, distinct))
    missing = [k for k, code in enumerate(found) if code is None]
    fresh = {distinct[k] for k in missing}
    parts = cut(fresh)
    whole = fresh.difference(parts)
    whole.update([w[:k] for w, k in parts.items()], [w[k:] for w, k in parts.items()])
    new = list(whole.difference(known))
    codes: dict[str, bytes] = {}
    for first in range(0, len(new), step_words):
        step = new[first : first + step_words]
        codes.update(zip(step, encode(step), strict=True))
    known.update(codes)
    joined = {w: known[w[:k]] + known[w[k:]] for w, k in parts.items()}
    known.update(joined)
    codes.update(joined)
    for k in missing:
        found[k] = known[distinct[k]]
    if len(known) > most_words:
        for word in codes:
            del known[word]
        if 2 * len(fresh) > len(distinct):  # the texts have changed, to another language for instance
            known.clear()
    else:
        for word in [w for w in codes if len(w) > LONGEST_WORD]:
            del known[word]
    _, offsets, data = pa.array(found, pa.large_binary()).take(column.indices).buffers()
    places = np.frombuffer(offsets, np.int64)[ends].tolist() if len(column) else [0] * len(ends)
    for a, b in zip(places[:-1], places[1:], strict=True):
        yield data[a:b].to_pybytes() if b > a else b""


def encode_words(
    texts: Sequence[str | None],
    split: Callable[[str], list[str]],
    known: dict[str, bytes],
    encode: Callable[[list[str]], list[bytes]],
    cut: Callable[[set[str]], dict[str, int]] = lambda words: {},
    *,
    chunk_chars: int = 1 << 22,
) -> Iterator[bytes]:
    """Join the codes of each text's words, as ``encode_column`` does.

    The words of ``chunk_chars`` characters are held at once; a longer text goes alone.
    """
    for chunk in _chunks(texts, chunk_chars):
        words = [split(t) if t else [] for t in chunk]
        ends = list(accumulate(map(len, words), initial=0))
        yield from encode_column(pa.array(list(chain.from_iterable(words)), pa.large_string()), ends, known, encode, cut)
