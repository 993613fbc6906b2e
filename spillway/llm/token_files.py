"""Token ids in binary files whose readers decompress only what they ask for.

A file is a row of independent zstandard frames, each with its checksum, that hold the ids of whole
documents as little-endian integers.  A last, skippable frame holds the seek table: every
frame's place and every document's id, frame, offset and length.  Any zstandard tool
can still decompress the file as a whole.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator, Sequence
from string import punctuation
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spillway.llm.utf8 import LETTERS, slices, text_bytes, use_text_batches, word_spans
from spillway.llm.word_cache import encode_column
from spillway.session import new_work_dir

FRAME_IDS = 1 << 17

#: Words that a worker remembers, and those it encodes at once, because the tokenizer needs much memory for many.
WORD_LIMITS = {"most_words": 500_000, "step_words": 4096}

#: Bytes of text whose words are looked up at once; a longer text goes alone.
LOOKUP_BYTES = 1 << 21

#: Words encoded as one text: the tokenizer's time for a word grows with the text's length.
LINE_WORDS = 256
_PUNCTUATION = frozenset(punctuation)
_IN_WORD = np.array([b not in b" \n" for b in range(256)])
_MARKS = np.array([chr(b) in _PUNCTUATION for b in range(256)])
_ASCII_LETTERS = LETTERS & (np.arange(256) < 128)
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_SKIPPABLE = 0x184D2A5E
_FRAMES = np.dtype([("start", "<i8"), ("size", "<i8")])
_DOCS = np.dtype([("doc_id", "<i8"), ("frame", "<i4"), ("offset", "<i8"), ("count", "<i8")])
#: Last bytes of a file: sizes of the packed frame and document tables, bytes for each id, and a mark.
_FOOTER = np.dtype([("frames", "<i8"), ("docs", "<i8"), ("width", "<i4"), ("mark", "<u4")])
_MARK = 0x1D5F17E5


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path in it."""
    if urlparse(uri).scheme in ("", "file"):
        return pafs.LocalFileSystem(), urlparse(uri).path
    return pafs.FileSystem.from_uri(uri)


def _cut(words: set[str]) -> dict[str, int]:
    """Where ASCII punctuation begins after letters, or a comma or full stop after a letter or digit: both parts have tokens of their own.

    A letter whose lower case ends in a mark (İ) is not cut off, as the mark joins the punctuation.
    """
    places = [(w, len(w.rstrip(punctuation))) for w in words if w[-1:] in _PUNCTUATION]
    return {
        w: k for w, k in places
        if w[k - 1 : k].lower().isalnum() and (w[:k].isalpha() or (k == len(w) - 1 and w[k] in ",."))
    }


def split_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of UTF-8 texts, and the number of words before each text.

    Punctuation that ends a word is a word of its own where ``_cut`` would part it from an ASCII letter or digit, so
    a word is looked up and encoded once whatever follows it.
    """
    data = raw[offsets[0] : offsets[-1]]
    starts, ends, before = word_spans(data, offsets, _IN_WORD)
    marks = _MARKS[data]
    tails = np.maximum.accumulate(np.where(marks, -1, np.arange(len(data))))[ends - 1] + 1
    inside = np.flatnonzero((tails > starts) & (tails < ends))
    tail, others = tails[inside], np.r_[0, np.cumsum(~LETTERS[data])]
    letters = _ASCII_LETTERS[data[tail - 1]] & (others[tail] == others[starts[inside]])
    stop = (tail == ends[inside] - 1) & _ALNUM[data[tail - 1]] & ((data[tail] == ord(",")) | (data[tail] == ord(".")))
    inside = inside[letters | stop]
    many = np.ones(len(starts), np.int64)
    many[inside] = 2
    last = np.cumsum(many)
    sizes = np.repeat(ends - starts, many)
    sizes[last[inside] - 2] = tails[inside] - starts[inside]
    sizes[last[inside] - 1] = ends[inside] - tails[inside]
    places = np.r_[0, np.cumsum(sizes)]
    words = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(places), pa.py_buffer(data[_IN_WORD[data]]))
    return words, np.r_[0, last][before]


class WordEncoder:
    """Ids of single words, packed with an array type code.

    Words of letters only are encoded many to a text and told apart by the ``suffix`` that the
    vocabulary puts at word ends, which costs less than encoding each alone.
    """

    def __init__(self, tokenizer: Tokenizer, suffix: str | None, code: str) -> None:
        self.tokenizer, self.code = tokenizer, code
        self.last = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            self.last[[i for t, i in tokenizer.get_vocab().items() if t.endswith(suffix)]] = True

    def __call__(self, words: list[str]) -> list[bytes]:
        plain = [w for w in words if w.isalpha()]
        lines = [" ".join(plain[k : k + LINE_WORDS]) for k in range(0, len(plain), LINE_WORDS)]
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, self.code), *(np.array(e.ids, self.code) for e in found)])
        ends = (np.flatnonzero(self.last[ids]) + 1).tolist()
        known: dict[str, bytes] = {}
        if len(ends) == len(plain):
            packed, width = ids.tobytes(), array(self.code).itemsize
            known = {w: packed[a * width : b * width] for w, a, b in zip(plain, [0, *ends], ends, strict=False)}
        rest = [w for w in words if w not in known]
        alone = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        known.update((w, array(self.code, e.ids).tobytes()) for w, e in zip(rest, alone, strict=True))
        return [known[w] for w in words]


def encode_texts(texts: pa.Array, known: dict[str, bytes], encode: WordEncoder) -> Iterator[bytes]:
    """Packed ids of each whole text; a null has none."""
    raw, offsets = text_bytes(texts)
    for first, last in slices(offsets, LOOKUP_BYTES):
        yield from encode_column(*split_words(raw, offsets[first : last + 1]), known, encode, _cut, **WORD_LIMITS)


class TokenWriter:
    """Writes documents' ids to an open file; ``width`` is the number of bytes for an id."""

    def __init__(self, out: BinaryIO, width: int) -> None:
        self.out, self.width, self.at = out, width, 0
        self.frames: list[tuple[int, int]] = []
        self.docs: list[tuple[int, int, int, int]] = []
        self.held: list[bytes] = []
        self.n_held = 0
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, len(self.frames), self.n_held, len(ids) // self.width))
        self.held.append(ids)
        self.n_held += len(ids) // self.width
        if self.n_held >= FRAME_IDS:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.held))
        self.out.write(packed)
        self.frames.append((self.at, len(packed)))
        self.at, self.held, self.n_held = self.at + len(packed), [], 0

    def finish(self) -> None:
        if self.docs and self.docs[-1][1] == len(self.frames):
            self._end_frame()
        tables = [self.packer.compress(np.array(rows, kind).tobytes()) for rows, kind in ((self.frames, _FRAMES), (self.docs, _DOCS))]
        footer = np.array([(len(tables[0]), len(tables[1]), self.width, _MARK)], _FOOTER).tobytes()
        body = b"".join([*tables, footer])
        self.out.write(np.array([_SKIPPABLE, len(body)], "<u4").tobytes() + body)


class TokenReader:
    """Reads documents' ids from a seekable file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        end = source.size()
        footer = np.frombuffer(self._read(end - _FOOTER.itemsize, _FOOTER.itemsize), _FOOTER)[0]
        if footer["mark"] != _MARK:
            raise ValueError("not a token file")
        docs_at = end - _FOOTER.itemsize - int(footer["docs"])
        table = lambda at, size, kind: np.frombuffer(self.unpacker.decompress(self._read(at, int(size))), kind)
        self.docs = table(docs_at, footer["docs"], _DOCS)
        self.frames = table(docs_at - int(footer["frames"]), footer["frames"], _FRAMES)
        self.kind = f"<u{footer['width']}"

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def documents(self, wanted: Sequence[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(doc_id, ids) in file order, of all documents or those with the ``wanted`` ids."""
        rows = self.docs if wanted is None else self.docs[np.isin(self.docs["doc_id"], wanted)]
        open_frame, data = -1, np.empty(0)
        for doc_id, frame, offset, count in rows.tolist():
            if frame != open_frame:
                start, size = self.frames[frame].tolist()
                data, open_frame = np.frombuffer(self.unpacker.decompress(self._read(start, size)), self.kind), frame
            yield doc_id, data[offset : offset + count]


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode every whole ``text`` and write the ids, ascending by doc_id over all files.

    ``tokenizer_path`` is read by the driver and defaults to ``word_bpe_49k.json`` in the folder
    TOKENIZER_DIR names; it must split at spaces, line feeds and
    between letters and punctuation.  ``end_id`` ends each
    document.  A null text has this id only; rows without a doc_id are left out; rows that repeat
    one are written side by side.  Returns one row per file: path, first_id, n_docs and n_tokens.  A task
    that runs again writes a new file, and only files in this list count.
    """
    use_text_batches(documents.sparkSession)
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        context = documents.sparkSession.sparkContext
        tokenizer_json, memory = context.broadcast(f.read()), context.broadcast({})  # memory: each worker process fills its own copy

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not memory.value:
            tokenizer = Tokenizer.from_str(tokenizer_json.value)
            code = "H" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "I"
            suffix = json.loads(tokenizer_json.value)["model"].get("end_of_word_suffix")
            memory.value.update(encode=WordEncoder(tokenizer, suffix, code), known={})
        encode, known = memory.value["encode"], memory.value["known"]
        end = array(encode.code, [end_id]).tobytes()
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        system, path = file_system(f"{folder}/{uuid.uuid4().hex}.tokens")
        system.create_dir(os.path.dirname(path), recursive=True)
        with system.open_output_stream(path) as out:
            writer = TokenWriter(out, len(end))
            for batch in (b for part in ([first], batches) for b in part):
                texts = encode_texts(batch.column("text"), known, encode)
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                    writer.add(doc_id, ids + end)
            writer.finish()
        yield pa.RecordBatch.from_pydict({
            "path": [f"{folder}/{os.path.basename(path)}"], "first_id": [writer.docs[0][0]],
            "n_docs": [len(writer.docs)], "n_tokens": [sum(d[3] for d in writer.docs)],
        })

    schema = "path string, first_id long, n_docs long, n_tokens long"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, schema).write.parquet(f"{folder}/files")
    return documents.sparkSession.read.schema(schema).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Each document's place and checksum, read from the files that ``files`` lists.

    Returns doc_id, start (ids before it in all files), n_tokens and ids_crc32 (CRC-32
    of its ids as little-endian unsigned 32-bit integers).  The driver sees one row per file.
    """
    listed, start = [], 0
    for row in files.orderBy("first_id").collect():
        listed.append((row.path, start))
        start += row.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, inside = file_system(path)
                with system.open_input_file(inside) as source:
                    found = [(doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, ids in TokenReader(source).documents()]
                doc_ids, counts, sums = (np.array(x, np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": doc_ids, "start": at + np.cumsum(counts) - counts, "n_tokens": counts, "ids_crc32": sums}
                )

    paths = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))
    return paths.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_tokens(documents: DataFrame) -> DataFrame:
    """Write every document's ids to files in the shared folder and read them back."""
    spark = documents.sparkSession
    return read_token_files(spark, write_token_files(documents, new_work_dir(spark, "tokens")))
