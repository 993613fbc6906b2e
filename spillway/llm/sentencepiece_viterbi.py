"""SentencePiece encoding and decoding with a batched dynamic programme in numpy.

All new words of a batch that are equally long advance together, character by character.
At each end position the hashes of the substrings that end there probe the sorted keys of the
pieces, and the best path's last piece is stored as a backpointer.  The model files hold
merge ranks, not log-probabilities, so a path is admissible only if every two
neighbouring pieces survive the merge order beside each other; exactly one path is, and
it is the library's own segmentation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.utf8 import extended, slices, text_bytes, use_text_batches
from spillway.llm.word_cache import encode_words

SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.iinfo(np.int64).max

#: Pieces are looked up by this many bits of their key before the exact search.
_FILTER_BITS = 20

#: Characters of equally long words that advance together.
STEP_CHARS = 1 << 17

#: Bytes of text encoded at once; a longer text goes alone.
LOOKUP_BYTES = 1 << 21


def _codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass(frozen=True)
class Pieces:
    """A model's pieces sorted by key: id, merge rank (-1 for characters) and the two parts merged last."""

    keys: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    spaces: dict[int, int]
    texts: list[bytes]

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece BPE model with byte fallback."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in every]
        piece = [model.id_to_piece(i) for i in every]
        score = {piece[i]: model.get_score(i) for i in every if not special[i]}
        spaces = {len(p): model.piece_to_id(p) for p in score if set(p) == {SPACE}}
        usable = {p: s for p, s in score.items() if len(p) == 1 or set(p) != {SPACE}}
        merged = sorted((p for p in usable if len(p) > 1), key=lambda p: -usable[p])
        rank = {p: k for k, p in enumerate(merged)}
        parts = {p: _last_merge(p, rank) for p in merged}
        kept = [p for p in usable if len(p) == 1 or parts[p]]
        keys = np.array([_hash(_codes(p)) for p in kept], np.uint64)
        order = np.argsort(keys)
        kept = [kept[k] for k in order]
        at = {p: k for k, p in enumerate(kept)}
        part = lambda side: np.array([at.get(parts[p][side], -1) if len(p) > 1 else -1 for p in kept])
        byte = {int(piece[i][3:5], 16): i for i in every if model.is_byte(i)}
        text = [bytes([int(piece[i][3:5], 16)]) if model.is_byte(i) else b"" if special[i] else piece[i].replace(SPACE, " ").encode() for i in every]
        return cls(
            keys[order], np.array([model.piece_to_id(p) for p in kept]), np.array([rank.get(p, -1) for p in kept]),
            part(0), part(1), np.array(list(map(len, kept))), np.array([byte.get(b, model.unk_id()) for b in range(256)]), spaces, text,
        )


def _hash(codes: np.ndarray) -> int:
    value = 0
    for c in codes.tolist():
        value = (value * int(_STEP) + c + 1) & (2**64 - 1)
    return value


def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that merging joins last to form a piece; None if it never forms."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = [rank.get(a + b, _NEVER) for a, b in zip(parts[:-1], parts[1:], strict=True)]
        k = pairs.index(min(pairs))
        if pairs[k] == _NEVER:
            return None
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return (parts[0], parts[1]) if "".join(parts) in rank else None


class Encoder:
    """Segments words with a model's pieces."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[pieces.keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.longest = int(pieces.lengths.max())
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(self.longest, _STEP)])

    def _find(self, prefix: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Position of the piece that each substring is, or -1."""
        length = end - start
        found = np.full(len(rows), -1)
        maybe = np.flatnonzero(length <= self.longest)
        keys = prefix[rows[maybe], end[maybe]] - prefix[rows[maybe], start[maybe]] * self.powers[length[maybe]]
        passed = self.seen[keys >> np.uint64(64 - _FILTER_BITS)]
        maybe, keys = maybe[passed], keys[passed]
        at = np.minimum(np.searchsorted(self.pieces.keys, keys), len(self.pieces.keys) - 1)
        exact = self.pieces.keys[at] == keys
        found[maybe[exact]] = at[exact]
        return found

    def _stable(self, prefix: np.ndarray, rows: np.ndarray, border: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces ``a`` and ``b`` on both sides of a border outlast every merge across it.

        Undoes the merges that formed them, latest first; a piece across the border that ranks
        before the merge just undone would have been formed instead.
        """
        p, good = self.pieces, np.ones(len(rows), bool)
        size = lambda x: np.where(x >= 0, p.lengths[x], 1)
        rank = lambda x: np.where(x >= 0, p.ranks[x], -1)
        live, limit = np.arange(len(rows)), np.full(len(rows), _NEVER)
        while len(live):
            across = self._find(prefix, rows[live], border[live] - size(a), border[live] + size(b))
            lost = (across >= 0) & (p.ranks[across] < limit)
            good[live[lost]] = False
            ra, rb = rank(a), rank(b)
            first = ra > rb
            limit = np.where(first, ra, rb + 1)
            go = ~lost & ((ra >= 0) | (rb >= 0))
            a, b = np.where(first, p.right[a], a), np.where(first, b, p.left[b])
            live, limit, a, b = live[go], limit[go], a[go], b[go]
        return good

    def _advance(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of equally long words, one row of code points each, and how many each word has.

        -1 - c stands for an unknown character c.
        """
        n, length = codes.shape
        prefix = np.zeros((n, length + 1), np.uint64)
        for k in range(length):
            prefix[:, k + 1] = prefix[:, k] * _STEP + codes[:, k] + np.uint64(1)
        last, back = np.full((n, length + 1), -1), np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            sizes = np.arange(min(end, self.longest), 0, -1)
            rows, start = np.repeat(np.arange(n), len(sizes)), np.tile(end - sizes, n)
            piece = self._find(prefix, rows, start, np.full(len(rows), end))
            hit = (piece >= 0) | (start == end - 1)
            rows, start, piece = rows[hit], start[hit], piece[hit]
            good = (start == 0) | (start == end - 1)
            joined = np.flatnonzero(~good)
            good[joined] = self._stable(prefix, rows[joined], start[joined], last[rows[joined], start[joined]], piece[joined])
            rows, start, piece = rows[good], start[good], piece[good]
            longest = np.flatnonzero(np.diff(rows, prepend=-1))
            last[:, end], back[:, end] = piece[longest], end - start[longest]
        ids = np.where(last >= 0, self.pieces.ids[last], 0)
        ids[:, 1:] = np.where(last[:, 1:] >= 0, ids[:, 1:], -1 - codes.astype(np.int64))
        used, at = np.zeros((n, length + 1), bool), np.full(n, length)
        while at.any():
            used[np.arange(n), at] = at > 0
            at = at - back[np.arange(n), at]
        return ids[used], used.sum(1)

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with its leading space, as little-endian 32-bit integers."""
        out, by_length = [b""] * len(words), {}
        for k, word in enumerate(words):
            by_length.setdefault(len(word), []).append(k)
        for length, members in by_length.items():
            most = max(1, STEP_CHARS // (length + 1))
            for first in range(0, len(members), most):
                part = members[first : first + most]
                codes = _codes("".join(SPACE + words[k] for k in part)).reshape(len(part), length + 1)
                ids, counts = self._advance(codes)
                ends, coded, done = np.cumsum(counts), ids.astype("<i4").tobytes(), 0
                for k, end in zip(part, (4 * ends).tolist(), strict=True):
                    out[k], done = coded[done:end], end
                for row in np.unique(np.searchsorted(ends, np.flatnonzero(ids < 0), side="right")).tolist():
                    word = ids[ends[row] - counts[row] : ends[row]].tolist()
                    spelled = [self.pieces.byte_ids[list(chr(-1 - i).encode("utf-8", "replace"))] if i < 0 else [i] for i in word]
                    out[part[row]] = np.concatenate(spelled).astype("<i4").tobytes()
        return out

    def join_spaces(self, ids: np.ndarray) -> np.ndarray:
        """Merge runs of single spaces into the pieces that stand for several, longest first."""
        single = self.pieces.spaces.get(1, -1)
        alone = ids == single
        if len(self.pieces.spaces) < 2 or not (alone[1:] & alone[:-1]).any():
            return ids
        edges = np.flatnonzero(np.diff(np.r_[False, alone, False]))
        out, done, sizes = [], 0, sorted(self.pieces.spaces, reverse=True)
        for a, b in edges.reshape(-1, 2).tolist():
            out.append(ids[done:a])
            left = b - a
            for size in sizes:
                out.append(np.full(left // size, self.pieces.spaces[size], ids.dtype))
                left %= size
            done = b
        return np.concatenate([*out, ids[done:]])


def decode(ids: np.ndarray, texts: list[bytes]) -> str:
    """Text of a sequence of ids, without the space put before it."""
    return b"".join([texts[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def encoded(batches: Iterator[pa.RecordBatch], pieces: Pieces, known: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    """Add ids, n_tokens and restored to rows with a ``text``.

    ``known`` remembers words' ids.  Batches come out in parts of at most ``LOOKUP_BYTES`` of text, so that the words
    and ids held at once stay few, however long the texts of a batch are.
    """
    encoder = Encoder(pieces)
    split = lambda text: text.replace(SPACE, " ").split(" ")
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        for first, last in slices(offsets, LOOKUP_BYTES):
            rows = batch.slice(first, last - first)
            texts = rows.column("text").to_pylist()
            ids = [encoder.join_spaces(np.frombuffer(c, "<i4")) for c in encode_words(texts, split, known, encoder.words)]
            sizes = np.array([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    *rows.columns,
                    pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
                    pa.array(sizes[1:], pa.int64()),
                    pa.array([decode(i, pieces.texts) == (t or "") for i, t in zip(ids, texts, strict=True)]),
                ],
                names=[*rows.schema.names, "ids", "n_tokens", "restored"],
            )


def encode(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ids (array of int), n_tokens and restored to every row, from its whole ``text``.

    ``model_path`` is read by the driver and defaults to ``piece_bpe_32k.model`` in the folder
    TOKENIZER_DIR names.  Null and empty texts have no ids.  ``restored`` says that
    decoding the ids gives the text back; only a text that itself holds the character
    U+2581, which stands for a space, does not.  Existing columns of these names are replaced.
    """
    use_text_batches(documents.sparkSession)
    pieces = Pieces.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    memory = documents.sparkSession.sparkContext.broadcast({})  # each worker process fills its own copy

    run = lambda batches: encoded(batches, pieces, memory.value)
    documents = documents.drop("ids", "n_tokens", "restored")
    return documents.mapInArrow(run, extended(documents.schema, "ids array<int>, n_tokens long, restored boolean"))


def documents_pieces(documents: DataFrame) -> DataFrame:
    """doc_id, n_tokens, ids and restored of every document."""
    return encode(documents.select("doc_id", "text")).select("doc_id", "n_tokens", "ids", F.col("restored"))
