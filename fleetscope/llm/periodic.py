"""Periodic runs of words: stretches in which the same few words come again and again.

A run has period ``q`` if words ``q`` apart are identical. Periods are handled by octave. For the octave
from ``2**k`` on, every text is cut into overlapping tiles, one around each boundary, ``2**(k+1)`` words
apart. A run of four periods and more contains a boundary at which ``2**k`` words come again ``q`` words later: the
boundary's Z-values, the lengths over which the text before and after it agrees with itself ``q`` words
on, give the part of the run inside the tile. Tiles are solved independently; their fragments are
shuffled by text and period and stitched where they overlap by a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrays import Chunk, chunks, find_words, hash_spans, join_words, mix64

_FACTOR = np.uint64(0x9E3779B97F4A7C1D)
RUNS = "array<struct<start: long, length: long, period: long>>"


def _smallest_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``n``."""
    factors = np.arange(n + 1)
    for k in range(2, int(n ** 0.5) + 1):
        if factors[k] == k:
            multiples = factors[k * k::k]
            np.minimum(multiples, k, out=multiples)
    return factors


class Fragments:
    """Parts of runs in a sequence of hashed words, found tile by tile."""

    def __init__(self, words: np.ndarray, longest: int, exponent: int, shortest: int):
        self.levels = [words]  # hashes of the 1, 2, 4, ... words from each place on
        self.exponent, self.shortest = exponent, shortest
        found = [np.zeros((0, 3), np.int64)]
        self.factors = _smallest_factors(max(longest // exponent, 1))
        octave = 0
        while exponent << octave <= longest:
            found.append(self._solve_tiles(octave))
            octave += 1
        self.rows = np.concatenate(found)  # period, start, end

    def _extend(self) -> None:
        last, width = self.levels[-1], 1 << len(self.levels) - 1
        self.levels.append(mix64(last[:-width] * _FACTOR + last[width:]) if len(last) > width else last[:0])

    def _same(self, level: int, at: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether the ``2**level`` words from ``at`` on are those from ``other`` on."""
        hashes = self.levels[level]
        inside = (at >= 0) & (other < len(hashes))
        same = np.zeros(len(at), bool)
        same[inside] = hashes[at[inside]] == hashes[other[inside]]
        return same

    def _primitive(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from ``at`` on are no repetition of a shorter stretch."""
        yes, rest = np.ones(len(at), bool), period.copy()
        while len(left := np.flatnonzero(yes & (rest > 1))):
            factor = self.factors[rest[left]]
            shift = period[left] // factor
            size = period[left] - shift
            level = np.frexp(size.astype(float))[1] - 1
            for n in np.unique(level):
                of = level == n
                rows, a, s = left[of], at[left[of]], shift[of]
                tail = a + size[of] - (1 << n)
                yes[rows] = ~(self._same(n, a, a + s) & self._same(n, tail, tail + s))
            rest[left] //= factor
        return yes

    def _solve_tiles(self, octave: int) -> np.ndarray:
        self._extend()
        half, width = 1 << octave, 2 << octave
        hashes = self.levels[octave]
        tiles = np.zeros(-(-len(hashes) // width) * width, np.uint64)
        tiles[:len(hashes)] = hashes
        tiles = tiles.reshape(-1, width)
        tile, further = np.nonzero(tiles[:, half:] == tiles[:, :1])
        at, period = tile * width, further + half
        fits = period < len(self.factors)
        at, period = at[fits], period[fits]
        keep = self._primitive(at, period)
        at, period = at[keep], period[keep]
        before, after = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for level in range(octave + 1, -1, -1):
            step = 1 << level
            after += step * self._same(level, at + after, at + after + period)
            back = at - before - step
            before += step * self._same(level, back, back + period)
        size, most = before + after + period, 2 * width - 1
        whole = (before < most) & (after < most)
        keep = ~whole | (size >= np.maximum(self.exponent * period, self.shortest))
        return np.stack([period, at - before, at + after + period], axis=1)[keep]


def _merge(rows: np.ndarray) -> np.ndarray:
    """Join fragments of one period that overlap by a period; they come sorted by period, then start."""
    if not len(rows):
        return rows
    period, start, end = rows.T
    span = int(end.max()) + 1
    reach = np.maximum.accumulate(end + period * span) - period * span  # of this period's fragments so far
    first = np.ones(len(rows), bool)
    first[1:] = (period[1:] != period[:-1]) | (start[1:] > reach[:-1] - period[1:])
    at = np.flatnonzero(first)
    return np.stack([period[at], start[at], np.maximum.reduceat(end, at)], axis=1)


def _chunk_fragments(chunk: Chunk, exponent: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """For all texts of a chunk: each fragment's text, and its period, start and end in words."""
    starts, ends = find_words(chunk)
    first = np.searchsorted(starts, chunk.offsets)
    sizes = np.diff(first)
    # a word of its own after each text keeps runs from going on into the next one
    words = np.empty(len(starts) + len(sizes), np.uint64)
    place = first[:-1] + np.arange(len(sizes))
    gap = np.zeros(len(words), bool)
    gap[place + sizes] = True
    words[~gap] = hash_spans(chunk.data, starts, ends, fold_case=False) if len(starts) else 0
    words[gap] = mix64(np.arange(1, len(sizes) + 1, dtype=np.uint64))
    rows = Fragments(words, int(sizes.max(initial=0)), exponent, shortest).rows
    rows = _merge(rows[np.lexsort((rows[:, 1], rows[:, 0]))])
    text = np.searchsorted(place, rows[:, 1], side="right") - 1
    rows[:, 1:] -= place[text][:, None]
    return text, rows


def _run_fragments(texts: DataFrame, exponent: int, shortest: int) -> DataFrame:

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in range(2)]
            for chunk in chunks(batch.column(2)):
                text, rows = _chunk_fragments(chunk, exponent, shortest)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*(k[chunk.first + text] for k in keys), *rows.T)],
                                                 ["one", "two", "period", "start", "end"])

    return texts.mapInArrow(solve, "one long, two long, period long, start long, end long")


def find_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6, text_col: str = "text",
              runs_col: str = "runs") -> DataFrame:
    """All rows and columns of ``docs`` with ``runs_col``, the text's periodic runs by start, then period.

    A run is a longest stretch of words with smallest period ``q`` and at least ``exponent`` (4 or more)
    periods and ``shortest`` words; its start counts words from 0. Null, empty and blank texts have none.
    Texts are known by their hashes, so that copies are stitched once. A column already called
    ``runs_col`` is replaced. Work on a text takes memory of up to about 200 times its size.
    """
    if exponent < 4:
        raise ValueError("a run of fewer than four periods may miss every boundary")
    key = F.struct(F.xxhash64(text_col).alias("one"), F.xxhash64(F.lit(1), F.col(text_col)).alias("two"))
    texts = docs.where(F.col(text_col).isNotNull()).select(key.alias("k"), text_col).select("k.one", "k.two", text_col)
    # copies of a text give the same fragments: one of each is enough
    found = _run_fragments(texts, exponent, shortest).distinct()
    of_period = Window.partitionBy("one", "two", "period").orderBy("start", "end")
    reach = F.max("end").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reach - F.col("period"), F.lit(True)).cast("int")
    runs = (found.withColumn("opens", opens).withColumn("run", F.sum("opens").over(of_period))
            .groupBy("one", "two", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .withColumn("length", F.col("end") - F.col("start"))
            .where(F.col("length") >= F.greatest(F.lit(shortest), exponent * F.col("period")))
            .groupBy(F.struct("one", "two").alias("key"))
            .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("found")))
    rows = docs.drop(runs_col).select(F.struct("*").alias("row"), key.alias("text_key"))
    joined = rows.join(runs, (F.col("text_key.one") == F.col("key.one")) & (F.col("text_key.two") == F.col("key.two")), "left")
    ordered = F.transform("found", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return joined.select("row.*", F.coalesce(ordered, F.array().cast(RUNS)).alias(runs_col))


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", out: str = "collapsed") -> DataFrame:
    """All rows and columns of ``docs`` with ``out``, the words of the text joined by single spaces, with
    only the first period of every run. A null text becomes an empty one; a column called ``out`` is replaced."""
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(batch.schema.get_field_index(runs_col))
            row = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, length, period = (c.to_numpy() for c in runs.flatten().flatten())
            parts = []
            for chunk in chunks(batch.column(batch.schema.get_field_index(text_col))):
                starts, ends = find_words(chunk)
                first = np.searchsorted(starts, chunk.offsets)
                a, b = np.searchsorted(row, (chunk.first, chunk.first + chunk.rows))
                base = first[row[a:b] - chunk.first] + start[a:b]
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, base + period[a:b], 1)
                np.add.at(change, base + length[a:b], -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                joined, begins = join_words(chunk.data, starts[kept], ends[kept])
                cuts = begins[np.searchsorted(kept, first)]
                joined = joined.tobytes()
                parts += [joined[a:b - 1] if b > a else b"" for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.binary()).cast(pa.string())], [*batch.schema.names, out])

    return docs.mapInArrow(collapse, schema)
