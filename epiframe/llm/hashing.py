"""Vectorised hashing of the words and byte ranges of Arrow text columns.

All functions work on the UTF-8 bytes of many documents at once.  A range is
hashed from prefix sums, ``(sum of T[b] * M**-i) * M**start`` modulo 2**64, so
any number of overlapping ranges costs a few array operations, and equal
content gives equal hashes wherever it stands.  Long ranges can be made up to
collide modulo a power of two, so they are hashed by BLAKE2 instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_MULTIPLIERS = (6364136223846793005, 2862933555777941757)
#: Longest range whose hash comes from prefix sums.
LONGEST = 1024
_POWERS: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> U64(30))
    h *= U64(0xBF58476D1CE4E5B9)
    h ^= h >> U64(27)
    h *= U64(0x94D049BB133111EB)
    h ^= h >> U64(31)
    return h


_BYTES = tuple(mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15 + 2 * s)) for s in range(2))


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=U64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


class RangeHash:
    """Hashes of ranges ``[start, end)`` of a sequence of 64-bit values, or of the ``content`` that they stand for."""

    def __init__(self, values: np.ndarray, seed: int = 0, content: np.ndarray | None = None):
        m = _MULTIPLIERS[seed]
        n = len(values)
        self._content, self._salt = values if content is None else content, bytes([seed])
        self._sums = np.zeros(n + 1, dtype=U64)
        np.cumsum(values * _powers(pow(m, -1, 1 << 64), n), out=self._sums[1:])
        self._up = _powers(m, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        hashes = mix((self._sums[end] - self._sums[start]) * self._up[start] + (end - start).astype(U64))
        for i in np.flatnonzero(end - start > LONGEST):
            content = np.ascontiguousarray(self._content[start[i]:end[i]])
            hashes[i] = int.from_bytes(hashlib.blake2b(content, digest_size=8, salt=self._salt).digest())
        return hashes

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, in order."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._up[:n] + U64(length))


def byte_hash(data: np.ndarray, seed: int = 0) -> RangeHash:
    return RangeHash(_BYTES[seed][data], seed, data)


def text_slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of rows of about ``max_bytes``.

    A row is never split, so one longer than the bound comes alone.  Nulls are
    empty.  ``offsets`` has one entry per row and one more, relative to ``bytes``.
    """
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the words ``[^\\x20\\x09-\\x0D]+`` and, per document, its first word's number.

    Returns ``(starts, ends, first)``; ``first`` has one more entry than there
    are documents.  A word never crosses two documents.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)
