"""Vectorised access to text columns: byte chunks, words and 64-bit hashes with NumPy.

A word is a run of bytes other than the ASCII blanks ``\\x20`` and ``\\x09`` to ``\\x0d``. Texts are
read as UTF-8 bytes straight from Arrow's buffers; a null text reads as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
# Bytes of text handled at once; temporary arrays take about 50 times as much. A longer text is
# handled whole.
CHUNK_BYTES = 1 << 18
# Where equal items of a chunk are counted together, larger chunks save rows in the shuffle that follows.
COUNTED_BYTES = 1 << 20
# Rows for which results that take as much as the texts themselves, or more, are held at once.
BATCH_ROWS = 2048

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(BLANKS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODE_LOWER = _CODE[_LOWER]
_BASE = 0x9E3779B97F4A7C1D  # odd, 5 modulo 8: its powers repeat as late as possible modulo 2**64
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


class Chunk(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 2`` of a batch, laid end to end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for work that holds its results for a whole batch."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole texts of about ``limit`` bytes."""
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    texts = texts.cast(pa.large_binary() if large else pa.binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if large else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        stop = min(max(stop, at + 1), len(texts))
        yield Chunk(at, data[offsets[at]:offsets[stop]], offsets[at:stop + 1] - offsets[at])
        at = stop
    pa.default_memory_pool().release_unused()  # workers stay, and would hold on to it


class Words(NamedTuple):
    """Hashes of a chunk's words; text ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def find_words(chunk: Chunk, letters: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Where every word of a chunk starts and ends; ``letters`` marks the byte values that words consist of."""
    data, offsets = chunk.data, chunk.offsets
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = letters[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # no word goes on into the next text
    opens[cuts] = word[cuts]
    closes[cuts - 1] = word[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash the bytes of every span, with A-Z read as a-z if ``fold_case``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODE_LOWER if fold_case else _CODE)[data] * powers(_BASE, len(data)), out=sums[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(data))
    return mix64((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(chunk: Chunk, fold_case: bool = True) -> Words:
    """Find every word of a chunk and hash its bytes, with A-Z read as a-z if ``fold_case``."""
    if not len(chunk.data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(chunk.offsets), np.int64))
    starts, ends = find_words(chunk)
    return Words(hash_spans(chunk.data, starts, ends, fold_case), np.searchsorted(starts, chunk.offsets))


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words laid end to end, each followed by one space, and where each begins."""
    sizes = ends - starts
    begins = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(sizes + 1, out=begins[1:])
    joined = np.full(begins[-1], ord(" "), np.uint8)
    shift = np.repeat(begins[:-1] - starts, sizes)
    at = np.arange(len(shift)) + np.repeat(np.arange(len(starts)), sizes)  # places of all letters in ``joined``
    joined[at] = data[at - shift]
    return joined, begins


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix64(total)


def byte_gram_hashes(data: np.ndarray, size: int, fold_case: bool = False) -> np.ndarray:
    """Hash every run of ``size`` consecutive bytes, in time that grows with the logarithm of ``size``."""
    codes = (_CODE_LOWER if fold_case else _CODE)[data]
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    out, done, power, width = None, 0, codes, 1
    rest = size
    while rest:
        if rest & 1:
            n = len(data) - done - width + 1
            part = power[done:done + n]
            out = part.copy() if out is None else out[:n] + part * np.uint64(pow(_BASE, done, 1 << 64))
            done += width
        rest >>= 1
        if rest:
            power = power[:-width] + power[width:] * np.uint64(pow(_BASE, width, 1 << 64))
            width *= 2
    return mix64(out)
