"""CRC-32 of many byte spans at once, from a table of each byte's share by its distance from the span's end.

CRC-32 is linear over XOR: a span's checksum is the XOR of what every byte adds at its distance
from the end, and of a constant for the span's length.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

#: Bytes for which the table holds a share; longer spans are folded in blocks of as many.
BLOCK = 64

_POLYNOMIAL = 0xEDB88320


def _next_byte_table() -> np.ndarray:
    """What one more byte does to the low byte of a checksum register."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(_POLYNOMIAL), value >> 1).astype(np.uint32)
    return value


def _share_table() -> np.ndarray:
    """Share of byte value b with k bytes after it, at place 256 * k + b."""
    step = _next_byte_table()
    rows = [step]
    for _ in range(BLOCK - 1):
        rows.append((rows[-1] >> np.uint32(8)) ^ step[rows[-1] & np.uint32(255)])
    return np.concatenate(rows)


_SHARES = _share_table()


def _pass_block(register: np.ndarray) -> np.ndarray:
    """Registers after another ``BLOCK`` zero bytes: each register byte acts like a byte of the text."""
    out = np.zeros_like(register)
    for k in range(4):
        out ^= _SHARES[((BLOCK - 1 - k) << 8) + ((register >> np.uint32(8 * k)) & np.uint32(255)).astype(np.int64)]
    return out


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for every span; spans may overlap and have any length."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    small = np.int32 if len(data) < 1 << 22 else np.int64
    starts, lengths = starts.astype(small), (ends - starts).astype(small)
    out = np.zeros(len(starts), np.uint32)
    # The first block of a long span is the short one, so that all others are whole.
    done = np.where(lengths > 0, (lengths - 1) % BLOCK + 1, 0).astype(small)
    live, begin, size = np.flatnonzero(lengths > 0), starts, done
    while len(live):
        sizes = size[live]
        first = np.cumsum(sizes) - sizes
        after = np.repeat((first + sizes - 1).astype(small), sizes) - np.arange(int(sizes.sum()), dtype=small)
        place = np.repeat(begin[live] + sizes - 1, sizes) - after
        out[live] ^= np.bitwise_xor.reduceat(_SHARES[(after << 8) + data[place]], first)
        begin, live = begin + size, live[done[live] < lengths[live]]
        out[live] = _pass_block(out[live])
        size = np.full(len(starts), BLOCK, small)
        done = done + size
    constants = np.zeros(int(lengths.max()) + 1, np.uint32)
    used = np.flatnonzero(np.bincount(lengths))
    constants[used] = [_length_constant(int(n)) for n in used]
    return out ^ constants[lengths]


@lru_cache(1 << 16)
def _length_constant(length: int) -> int:
    """CRC-32 of so many zero bytes."""
    return zlib.crc32(bytes(length))
