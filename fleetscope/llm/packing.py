"""Pack documents into sequences of a fixed number of tokens, as few as possible.

Only the number of documents of each length matters, so the packing is planned on that histogram and
documents are then dealt to it by their rank within their length. The plan follows the linear grouping
scheme: large lengths are sorted and cut into groups of about equal numbers of documents, each rounded
up to its group's longest; with so few sizes, good combinations are found by dynamic programming and
used as often as the numbers allow; actual documents take the places of the rounded ones; and small
documents fill the gaps that fit them best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import slices
from .positions import running_total
from .tokens import END, encoder


class Places(NamedTuple):
    """Where documents of a length go: those of rank ``first`` on, ``count`` of them, each to the next
    sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def _groups(counts: dict[int, int], groups: int) -> list[tuple[int, list[int]]]:
    """Cut the lengths, longest first, into groups of about equal numbers; each with its longest."""
    total, out, seen = sum(counts.values()), [], 0
    for length in sorted(counts, reverse=True):
        if not out or seen * groups >= total * len(out):
            out.append((length, []))
        out[-1][1].append(length)
        seen += counts[length]
    return out


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Numbers of documents of each size that together fill ``capacity`` best, the largest size included."""
    top = next(k for k, n in enumerate(left) if n)
    room = capacity - sizes[top]
    came = np.full(room + 1, -1)  # the last size used to reach each sum, and how many of it
    used = np.zeros(room + 1, np.int64)
    came[0] = len(sizes)
    for k in range(top, len(sizes)):
        size, number = sizes[k], left[k] - (k == top)
        reach = np.flatnonzero(came >= 0)
        for n in range(1, min(number, room // size) + 1):
            to = reach + n * size
            to = to[to <= room]
            new = to[came[to] < 0]
            came[new], used[new] = k, n
        if came[room] >= 0:
            break
    at, pattern = int(np.flatnonzero(came >= 0)[-1]), [0] * len(sizes)
    pattern[top] = 1
    while at:
        k, n = int(came[at]), int(used[at])
        pattern[k] += n
        at -= n * sizes[k]
    return pattern


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 400, small: float = 0.2) -> list[Places]:
    """Places for ``counts[length]`` documents of each length, none above ``capacity``.

    Lengths up to ``small`` times the capacity count as small.
    """
    big = {n: c for n, c in counts.items() if n > small * capacity}
    grouped = _groups(big, groups)
    sizes, left = [longest for longest, _ in grouped], [sum(big[n] for n in own) for _, own in grouped]
    waiting = [[[n, big[n]] for n in own] for _, own in grouped]  # actual lengths, longest first
    ranks, places, sequences = dict.fromkeys(counts, 0), [], 0
    gaps: list[tuple[int, int, int]] = []  # free tokens, first sequence, number of sequences

    def put(length: int, number: int, sequence: int, offset: int) -> None:
        places.append(Places(length, ranks[length], number, sequence, offset))
        ranks[length] += number

    while any(left):
        pattern = _fullest(sizes, left, capacity)
        times = min(n // p for n, p in zip(left, pattern) if p)
        slots = [k for k, p in enumerate(pattern) for _ in range(p)]
        for k, p in enumerate(pattern):
            left[k] -= p * times
        while times:  # as long as the actual lengths at the head of each group last
            heads = {k: waiting[k][0] for k in slots}
            run = min(times, *(head[1] // slots.count(k) or 1 for k, head in heads.items()))
            offset = 0
            for k in slots:
                head = waiting[k][0]
                put(head[0], run, sequences, offset)
                offset += head[0]
                head[1] -= run
                if not head[1]:
                    waiting[k].pop(0)
            if offset < capacity:
                gaps.append((capacity - offset, sequences, run))
            sequences += run
            times -= run
    gaps.sort()
    for length in sorted((n for n in counts if n not in big), reverse=True):
        number = counts[length]
        while number:
            k = bisect_left(gaps, (length, -1, -1))
            if k == len(gaps):  # nothing fits: open as many sequences as these documents fill
                opened = -(-number // (capacity // length))
                insort(gaps, (capacity, sequences, opened))
                sequences += opened
                continue
            free, first, wide = gaps.pop(k)
            run = min(wide, number)
            put(length, run, first, capacity - free)
            if free > length:
                insort(gaps, (free - length, first, run))
            if wide > run:
                insort(gaps, (free, first + run, wide - run))
            number -= run
    return places


def tokenize_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, ids: bool = False) -> DataFrame:
    """The pieces of every document: its token ids, then one end token, at most ``capacity`` to a piece.

    A longer document is cut so that all pieces but the first are full. Returns ``doc_id``, ``piece`` from
    0, ``start`` (ids before it), ``length``, ``ids_crc32`` over the ids as little-endian 32-bit numbers,
    and with ``ids`` these bytes as ``ids``. A null or empty text is one piece with the end token only.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in slices(batches):
            rows, starts, lengths, numbers, sums, data = [], [], [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                found = np.append(encode(text or ""), np.uint32(END)).astype("<u4")
                bounds = [0, *range(len(found) % capacity or capacity, len(found) + 1, capacity)]
                for n, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    part = found[a:b].tobytes()
                    rows.append(k), numbers.append(n), starts.append(a), lengths.append(b - a)
                    sums.append(zlib.crc32(part))
                    if ids:
                        data.append(part)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "piece": pa.array(numbers, pa.int32()),
                       "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(data, pa.binary())} if ids else {}))

    return docs.select("doc_id", "text").mapInArrow(cut, schema + (", ids binary" if ids else ""))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces in a sequence follow each other from 0 without gaps. ``pieces`` is read twice, so pass a
    stored table. Repeated rows get places of their own; an empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row a length
    places = sorted(plan_packing(counts, capacity))
    lengths, firsts, _, sequences, offsets = (np.array(c, np.int64) for c in (zip(*places) if places else [[]] * 5))
    keys = (lengths << 44) | firsts

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = np.searchsorted(keys, (frame["length"].to_numpy() << 44) | frame["_rank"].to_numpy(), side="right") - 1
            yield frame.assign(sequence_id=sequences[at] + frame["_rank"] - firsts[at], offset=offsets[at]).drop(columns="_rank")

    ranked = running_total(pieces.drop("sequence_id", "offset"), ["length"], F.lit(1), ["doc_id", "piece"], "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")
