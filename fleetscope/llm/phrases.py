"""Phrases that occur together more often than their parts would suggest, mined per language.

The corpus is a weighted de Bruijn graph: nodes are runs of words, and an edge leads from one to the next
that overlaps it. Every place in a text adds one to a single edge, that of the longest run of up to four
words that starts there. A chain of nodes without a branch is stored as its longest run only. A shorter
run's count is then the flow through its node: the edges that begin with it, and the places where a piece
of text ends, or cannot go on to be frequent, right after it.

First, words are counted by their hashes, then pairs of frequent words, and so on: a run can only be
frequent if the shorter runs in it are. Tasks know the frequent ones of each length by a bitmap of fixed
size. Its mistakes let some rare runs through, which only costs work, since all counts that matter are
taken over the runs' texts in the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from .arrays import COUNTED_BYTES, chunks, find_words, hash_spans, join_words, mix64
from .files import mapped_folder, part_files, write_records
from .language_model import _gather, _PACKED, _rows, _Tally
from .positions import partition_count

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
FILTER_BITS = 26  # a bitmap of 8 MB for each length, whatever the corpus
PART_BYTES = 4096  # of a bitmap are in one row of Spark's bitmap functions
KEY_BITS = 40  # of a run's hash are counted; more would only make the bitmaps more precise
HELD_RUNS = 1 << 19  # rows of counted runs that a task merges before it passes them on
SPREAD = 64  # parts in which a language's candidates are ranked before its best are

_LETTERS = np.ones(256, bool)
_LETTERS[list(PIECE_ENDS + b" \t")] = False
_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C1D)


class _Words:
    """The words of a chunk of texts: where they are, their keys, and which ones follow in one piece."""

    def __init__(self, chunk, languages: list[str]):
        self.data = chunk.data
        self.starts, self.ends = find_words(chunk, _LETTERS)
        self.text = np.searchsorted(chunk.offsets, self.starts, side="right") - 1
        known = {name: k for k, name in enumerate(dict.fromkeys(languages))}
        self.names = np.array([*known], object)
        self.language = np.array([known[x] for x in languages], np.int64)[self.text] if len(languages) else self.text
        salt = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.names], np.uint64)
        if len(self.starts):
            self.keys = mix64(hash_spans(self.data, self.starts, self.ends) + salt[self.language])
        else:
            self.keys = np.zeros(0, np.uint64)
        piece = np.cumsum(_ENDS[self.data])[self.starts] if len(self.starts) else self.starts
        self.linked = np.zeros(len(self.starts), bool)  # to the next word
        self.linked[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def known_runs(self, bitmaps: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of runs of ``size`` words whose shorter runs are all marked in ``bitmaps``, their keys, and for
        every word the longest marked run, of fewer words, that starts there."""
        longest, keys, at = np.zeros(len(self.keys), np.int64), self.keys, np.arange(len(self.keys))
        for n in range(1, size):
            known = _is_set(bitmaps[n - 1], keys)
            at, keys = at[known], keys[known]
            longest[at] = n
            # one word more is possible where the next word starts such a run too
            more = np.flatnonzero((at[1:] == at[:-1] + 1) & self.linked[at[:-1]]) if len(at) else at
            at = at[more]
            keys = mix64(keys[more] * _FACTOR + self.keys[at + n])
        return at, keys, longest

    def phrases(self, at: np.ndarray, size: np.ndarray) -> pa.Array:
        """The texts of runs of words in small letters, joined by single spaces."""
        joined, begins = join_words(_LOWER[self.data], self.starts, self.ends)
        first, length = begins[at], begins[at + size] - 1 - begins[at]
        offsets = np.zeros(len(at) + 1, np.int32)
        np.cumsum(length, out=offsets[1:])
        letters = joined[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], length)]
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for chunk in chunks(batch.column(1), COUNTED_BYTES):
            yield _Words(chunk, languages[chunk.first:chunk.first + chunk.rows])


def _frequent_bits(keys: DataFrame) -> Callable[[], np.ndarray]:
    """Store a bitmap of ``2**FILTER_BITS`` bits with those of the given keys set, once for all tasks to read."""
    slot = F.shiftright("key", KEY_BITS - FILTER_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    path = run_dir(keys.sparkSession, "frequent-runs")
    write_records(parts.select(F.concat(F.unhex(F.lpad(F.hex("part"), 16, "0")), "bits")), path)
    folder = mapped_folder(keys, path)

    def read() -> np.ndarray:
        bits = np.zeros(((1 << FILTER_BITS) // 8 // PART_BYTES, PART_BYTES), np.uint8)
        for name in part_files(folder()):
            records = np.fromfile(name, np.uint8).reshape(-1, 8 + PART_BYTES + 1)  # number, bits, separator
            bits[records[:, :8].copy().view(">i8").ravel() - 1] = records[:, 8:-1]
        return bits.ravel()

    return read


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _frequent_runs(docs: DataFrame, min_count: int, bitmaps: list[Callable[[], np.ndarray]]) -> Callable[[], np.ndarray]:
    """The bitmap of runs of one word more than the given bitmaps know.

    Most runs are rare, so there are nearly as many counts as words: they are shuffled in packed form."""
    buckets = partition_count(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, known = _Tally(), [read() for read in bitmaps]
        for of in _read_words(batches):
            tally.add(of.known_runs(known, len(known) + 1)[1] >> np.uint64(64 - KEY_BITS))
        keys, counts = tally.total()
        yield _rows((keys * np.uint64(buckets) >> np.uint64(KEY_BITS)).astype(np.int64), keys, counts)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, keys, counts = _gather(batches)
        yield pa.RecordBatch.from_arrays([pa.array(keys[counts[:, 0] >= min_count].view(np.int64))], ["key"])

    return _frequent_bits(docs.mapInArrow(count, _PACKED).repartitionById(buckets, F.col("bucket")).mapInArrow(frequent, "key long"))


def _paired_words(docs: DataFrame, bitmaps: list[Callable[[], np.ndarray]]) -> Callable[[], np.ndarray]:
    """The bitmap of words that belong to a frequent pair. Phrases have no others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [read() for read in bitmaps[:2]]
        for of in _read_words(batches):
            first = np.flatnonzero(of.known_runs(known, 3)[2] > 1)
            keys = np.unique(of.keys[np.concatenate([first, first + 1])] >> np.uint64(64 - KEY_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return _frequent_bits(docs.mapInArrow(find, "key long").distinct())


_RUNS = "bucket int, lang string, size long, phrases binary, counts binary"


def _merge_runs(parts: list[pa.Table]) -> pa.Table:
    """Add up the counts of runs with the same key."""
    runs = pa.concat_tables(parts)
    keys = runs["key"].to_numpy()
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    counts = np.add.reduceat(runs["count"].to_numpy()[order], first) if len(first) else np.zeros(0, np.int64)
    return runs.take(pa.array(order[first])).drop_columns("count").append_column("count", pa.array(counts))


def _pack_runs(runs: pa.Table) -> pa.RecordBatch:
    """One row for each bucket and language. Sorted phrases begin like their neighbours, so they pack well."""
    runs = runs.sort_by([("bucket", "ascending"), ("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
    lang, bucket = runs["lang"].combine_chunks().dictionary_encode(), runs["bucket"].to_numpy()
    of_lang = lang.indices.to_numpy() if len(runs) else bucket
    cuts = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(of_lang, prepend=-1) != 0))
    ends = np.append(cuts, len(runs)).astype(np.int32)
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), runs["phrase"].combine_chunks()), "\n").cast(pa.binary()).to_pylist()
    counts = runs["count"].to_numpy()
    packed = lambda data: pa.compress(data, codec="zstd", asbytes=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts], pa.int32()), runs["lang"].combine_chunks().take(pa.array(cuts)), pa.array([len(t) for t in texts], pa.int64()),
         pa.array([packed(t) for t in texts], pa.binary()),
         pa.array([packed(counts[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.binary())], [c.split()[0] for c in _RUNS.split(", ")])


def _unpack_runs(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """All runs of a partition: lang, phrase, count."""
    langs, texts, counts = [], [], []
    for batch in batches:
        for _, lang, size, phrases, packed in zip(*(column.to_pylist() for column in batch.columns)):
            text = pa.decompress(phrases, size, codec="zstd", asbytes=True)
            number = text.count(b"\n") + 1
            langs.append(pa.repeat(pa.scalar(lang, pa.string()), number))
            texts.append(pc.split_pattern(pa.array([text], pa.binary()).cast(pa.string()), "\n").values)
            counts.append(pa.array(np.frombuffer(pa.decompress(packed, 8 * number, codec="zstd", asbytes=True), np.int64)))
    return pa.table({"lang": pa.chunked_array(langs, pa.string()), "phrase": pa.chunked_array(texts, pa.string()), "count": pa.chunked_array(counts, pa.int64())})


def count_phrases(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Counts of all runs of up to ``longest`` words that occur ``min_count`` times or more in a language:
    lang, phrase, size, count. The row of size 0 counts all words of its language. Single words are only
    counted if they belong to a frequent pair."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    bitmaps: list[Callable[[], np.ndarray]] = []
    for _ in range(longest):
        bitmaps.append(_frequent_runs(docs, min_count, bitmaps))
    paired, buckets = _paired_words(docs, bitmaps), partition_count(docs)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, in_pairs, held = [read() for read in bitmaps], paired(), []
        words = Counter()
        for of in _read_words(batches):
            words.update(dict(zip(of.names, np.bincount(of.language, minlength=len(of.names)).tolist())))
            _, _, size = of.known_runs(known, longest + 1)
            at = np.flatnonzero((size > 1) | (size == 1) & _is_set(in_pairs, of.keys))
            key = of.keys[at]
            for n in range(1, longest):
                further = size[at] > n
                key[further] = mix64(key[further] * _FACTOR + of.keys[at[further] + n])
                if n == 1:  # runs that begin with the same two words meet in one bucket
                    bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            key, first, count = np.unique(key, return_index=True, return_counts=True)
            at = at[first]
            held.append(pa.table({"key": key, "bucket": bucket[first], "lang": pa.array(of.names[of.language[at]], pa.string()),
                                  "phrase": of.phrases(at, size[at]), "count": count}))
            if sum(map(len, held)) > HELD_RUNS:
                held = [_merge_runs(held)]
                if len(held[0]) > HELD_RUNS // 2:
                    yield _pack_runs(held.pop())
        if held:
            yield _pack_runs(_merge_runs(held))
        if words:  # an empty run stands for all words of a language
            yield _pack_runs(pa.table({"bucket": np.arange(len(words), dtype=np.int32) % buckets, "lang": pa.array([*words], pa.string()),
                                       "phrase": [""] * len(words), "count": [*words.values()]}))

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of all that the runs of a bucket begin with. Those of two words and more are complete."""
        runs = _unpack_runs(batches)
        words, longer = pc.add(pc.count_substring(runs["phrase"], " "), 1), runs.slice(0, 0)
        for n in range(longest, 0, -1):
            found = pa.concat_tables([runs.filter(pc.equal(words, n)), longer]).group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
            found = found.select(["lang", "phrase", "count_sum"]).rename_columns(runs.column_names)
            frequent = found.filter(pc.greater_equal(found["count"], min_count if n > 1 else 0))
            yield from frequent.add_column(2, "size", pa.repeat(pa.scalar(n, pa.int32()), len(frequent))).to_batches()
            longer = found.set_column(1, "phrase", pc.replace_substring_regex(found["phrase"], " [^ ]*$", ""))

    nodes = docs.mapInArrow(edges, _RUNS).repartitionById(buckets, F.col("bucket")).mapInArrow(flows, "lang string, phrase string, size int, count long")
    nodes = nodes.select("lang", F.nullif("phrase", F.lit("")).alias("phrase"), F.when(F.col("phrase") == "", 0).otherwise(F.col("size")).alias("size"), "count")
    counts = nodes.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))
    return materialize(counts.where((F.col("count") >= min_count) | (F.col("size") == 0)), "phrase-counts")


def _score(a: Column, parts: Column) -> Column:
    """``floor(2,000,000 a / parts)`` without overflow."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * a.cast("decimal(19,0)"), parts.cast("decimal(20,0)"))


def mine_phrases(docs: DataFrame, most: int = 2000, min_count: int = 30, covered: int = 80, longest: int = 4) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n`` all words of the language. A
    phrase goes if a longer one around it has at least ``covered`` percent of its occurrences. Texts are
    read in small letters (A-Z only); phrases do not reach across punctuation or line ends. Null texts
    count as empty, a null ``lang`` as ``und``; repeated rows count as often as they occur.
    """
    counts = count_phrases(docs, min_count, longest)
    totals = counts.where(F.col("size") == 0).select("lang", F.col("count").alias("n"))
    counts = counts.where(F.col("size") > 0)
    candidates = counts.where(F.col("size") > 1)

    part = counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias("of_part"))
    cuts = candidates.select("lang", "phrase", "size", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("part", F.expr("substring_index(phrase, ' ', cut)")).join(part, ["lang", "part"]).withColumnRenamed("of_part", "l")
    cuts = cuts.withColumn("part", F.expr("substring_index(phrase, ' ', cut - size)")).join(part, ["lang", "part"]).withColumnRenamed("of_part", "r")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score(F.col("a"), F.col("l") + F.col("r")).alias("score"), "cut", "l", "r")).alias("best"))

    inner = (candidates.where(F.col("size") > 2)
             .select("lang", "count", F.split("phrase", " ").alias("words"), "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width"))
             .select("lang", "count", "words", "width", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)).alias("at"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("width")), " ").alias("phrase")).agg(F.max("count").alias("around")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))

    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= most)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
