"""Interpolated modified Kneser-Ney model over runs of three words, counted in Spark and scored from mapped files.

Tokens are the words of the lower-cased text (A-Z only) and one end token for each text; the first word
follows an end token, and nothing comes before that. Words are known by 64-bit hashes. Three passes over
the texts count words, pairs and triples; two over the counts sum up in how many different runs each pair
and each word occurs. Each pass leaves sorted arrays in the shared folder, cut into as many files as there
are shuffle partitions. Workers map these files into memory, so that scoring takes little memory of its
own however large the model is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_dir
from .arrays import COUNTED_BYTES, chunks, hash_words, mix64
from .files import mapped_folder, part_files, write_records
from .positions import partition_count

END_HASH = np.uint64(0x5851F42D4C957F2D)
MERGE_AT = 1 << 21  # entries a task gathers before it merges equal ones
_PACKED = "bucket int, size long, keys binary, counts binary"


def _pack(values: np.ndarray) -> bytes:
    """Compress sorted or small integers: differences, stored byte place by byte place."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and add up the counts of equal keys; ``counts`` may have several columns."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    return keys[first], np.add.reduceat(counts, first, axis=0)


class _Tally:
    """Counts of keys that merge equal ones now and then."""

    def __init__(self):
        self.parts, self.size, self.floor = [], 0, MERGE_AT

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > self.floor:
            self.parts = [self.total()]
            self.size = len(self.parts[0][0])
            self.floor = 2 * self.size + MERGE_AT

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return _merge(*(np.concatenate(c) for c in zip(*self.parts)))


def _rows(bucket: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One packed row for each bucket; keys must be sorted."""
    order = np.argsort(bucket, kind="stable")
    bucket, keys, counts = bucket[order], keys[order], counts[order]
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(keys)] if len(keys) else [0]
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(bucket[a]) for a, _ in spans], pa.int32()), pa.array([b - a for a, b in spans], pa.int64()),
         pa.array([_pack(keys[a:b]) for a, b in spans], pa.binary()),
         pa.array([pa.compress(counts[a:b].astype(np.int64).tobytes(), codec="zstd", asbytes=True) for a, b in spans], pa.binary())],
        ["bucket", "size", "keys", "counts"])


def _gather(batches: Iterator[pa.RecordBatch], columns: int = 1) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge all packed rows of a partition, which belong to one bucket."""
    bucket, keys, counts = -1, np.zeros(0, np.uint64), np.zeros((0, columns), np.int64)
    parts, size = [(keys, counts)], 0
    for batch in batches:
        for b, n, k, c in zip(*(column.to_pylist() for column in batch.columns)):
            counts = np.frombuffer(pa.decompress(c, n * columns * 8, codec="zstd", asbytes=True), np.int64)
            parts.append((_unpack(k, n), counts.reshape(n, columns)))
            bucket, size = b, size + n
            if size > 2 * len(parts[0][0]) + MERGE_AT:
                parts = [_merge(*(np.concatenate(x) for x in zip(*parts)))]
                size = len(parts[0][0])
    keys, counts = _merge(*(np.concatenate(x) for x in zip(*parts)))
    return bucket, keys, counts


def _gather_rows(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All keys and values of a partition's packed rows, as they are."""
    keys, values = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for _, n, k, c in zip(*(column.to_pylist() for column in batch.columns)):
            keys.append(_unpack(k, n))
            values.append(np.frombuffer(pa.decompress(c, n * 8, codec="zstd", asbytes=True), np.int64))
    return np.concatenate(keys), np.concatenate(values)


def _record(bucket: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A file's only record: sizes, sorted keys, counts of 255 and more with their places, and a byte for each count."""
    flat = counts.ravel()
    places = np.flatnonzero(flat >= 255)
    head = np.array([bucket, len(counts), len(keys), len(places), counts.size // max(len(counts), 1)], np.int64)
    parts = head, keys, places, flat[places].astype(np.int64), np.minimum(flat, 255).astype(np.uint8)
    return pa.RecordBatch.from_arrays([pa.array([b"".join(x.tobytes() for x in parts)], pa.binary())], ["data"])


class _File:
    """The mapped arrays of a record."""

    def __init__(self, name: str):
        data = np.memmap(name, np.uint8, "r").view(np.ndarray)
        self.bucket, self.size, keys, large, self.columns = data[:40].view(np.int64).tolist()
        cuts = np.cumsum([40, 8 * keys, 8 * large, 8 * large, self.size * self.columns]).tolist()
        self.keys = data[cuts[0]:cuts[1]].view(np.uint64)
        self.places, self.large = (data[a:b].view(np.int64) for a, b in zip(cuts[1:3], cuts[2:4]))
        self.bytes = data[cuts[3]:cuts[4]].reshape(self.size, self.columns)

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """A row of counts for each of the given rows."""
        out = self.bytes[rows].astype(np.int64)
        row, column = np.nonzero(out == 255)
        out[row, column] = self.large[np.searchsorted(self.places, rows[row] * self.columns + column)]
        return out

    def all(self) -> np.ndarray:
        return self.counts(np.arange(self.size))


def _files(folder: str) -> dict[int, _File]:
    return {f.bucket: f for f in map(_File, part_files(folder))}


class _Table:
    """Finds keys in the files of ``folders``, of which the first has the keys and all have counts for them.

    Keys are numbered through all buckets; ``firsts`` has the first number of each.
    """

    def __init__(self, firsts: list[int], *folders: str):
        keyed, *more = [_files(f) for f in folders]
        self.files = {b: [f, *(m[b] for m in more)] for b, f in keyed.items()}
        self.firsts = np.array(firsts, np.int64)
        self.columns = sum(f.columns for f in next(iter(self.files.values()), []))

    def find(self, keys: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and counts of each key, given its bucket; -1 and zeros for a missing one."""
        number, counts = np.full(len(keys), -1, np.int64), np.zeros((len(keys), self.columns), np.int64)
        order = np.argsort(keys)
        order = order[np.argsort(bucket[order].astype(np.min_scalar_type(len(self.firsts))), kind="stable")]
        cuts = np.searchsorted(bucket[order], np.arange(len(self.firsts) + 1))
        for b, files in self.files.items():
            mine = order[cuts[b]:cuts[b + 1]]
            if len(mine):
                have, wanted = files[0].keys, keys[mine]
                at = np.minimum(np.searchsorted(have, wanted), len(have) - 1)
                hit = have[at] == wanted
                mine, at = mine[hit], at[hit]
                number[mine] = self.firsts[b] + at
                counts[mine] = np.concatenate([f.counts(at) for f in files], axis=1)
        return number, counts

    def entries(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Key and first count of each number."""
        numbers, back = np.unique(numbers, return_inverse=True)
        keys, counts = np.zeros(len(numbers), np.uint64), np.zeros(len(numbers), np.int64)
        for b, (file, *_) in self.files.items():
            a, z = np.searchsorted(numbers, [self.firsts[b], self.firsts[b] + file.size])
            at = numbers[a:z] - self.firsts[b]
            keys[a:z], counts[a:z] = file.keys[at], file.counts(at)[:, 0]
        return keys[back], counts[back]

    def bucket(self, numbers: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, numbers, side="right") - 1


class LanguageModel(NamedTuple):
    """Files of the model, and its totals: training ``tokens``, and distinct ``words`` and ``pairs``.

    ``discounts`` are those of words, pairs and triples; ``end`` is the number of the end token.
    """

    path: str
    word_firsts: list[int]
    pair_firsts: list[int]
    tokens: int
    words: int
    pairs: int
    end: int
    discounts: list[tuple[float, float, float]]
    unseen: float


def _find_words(words: _Table, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and counts of each word, by its hash."""
    wanted, back = np.unique(hashes, return_inverse=True)
    number, counts = words.find(wanted, _word_bucket(wanted, len(words.firsts)))
    return number[back], counts[back]


def _find_pairs(pairs: _Table, number: np.ndarray, count: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and counts of the pairs that consecutive words make, given the words' numbers and counts."""
    found, counts = np.full(len(number) - 1, -1, np.int64), np.zeros((len(number) - 1, pairs.columns), np.int64)
    seen = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0))
    before, word = number[seen], number[seen + 1]
    bucket = _pair_bucket(before, count[seen], word, tokens, len(pairs.firsts))
    found[seen], counts[seen] = pairs.find(_pair_key(before, word), bucket)
    return found, counts


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)


def _word_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of hashes, so that buckets one after the other are sorted."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pair_bucket(before: np.ndarray, before_count: np.ndarray, word: np.ndarray, tokens: int, buckets: int) -> np.ndarray:
    """By the first word, or by both if the first word makes up more than a bucket's share of all tokens."""
    hot = before_count * buckets > tokens
    return (mix64(before.astype(np.uint64) + np.where(hot, (word.astype(np.uint64) + np.uint64(1)) << np.uint64(32), np.uint64(0)))
            % np.uint64(buckets)).astype(np.int64)


def _triple_bucket(pairs: _Table, pair: np.ndarray, pair_count: np.ndarray, word: np.ndarray, tokens: int) -> np.ndarray:
    """That of the first two words, or any by the third if they make up more than a bucket's share of all tokens."""
    buckets = len(pairs.firsts)
    moved = np.where(pair_count * buckets > tokens, mix64(word.astype(np.uint64) + np.uint64(1)) % np.uint64(buckets), np.uint64(0))
    return (pairs.bucket(pair) + moved.astype(np.int64)) % buckets


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Token hashes of each chunk of texts: an end token, then each text's words and its end token.

    Yields the hashes, where texts start among them (after the first), the batch number's first row and rows.
    """
    for batch in batches:
        for chunk in chunks(batch.column("text"), COUNTED_BYTES):
            words = hash_words(chunk)
            yield np.concatenate([[END_HASH], np.insert(words.hashes, words.offsets[1:], END_HASH)]), \
                words.offsets + np.arange(len(words.offsets)), chunk.first, chunk.rows


def _discounts(of: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many keys have counts 1, 2, 3 and 4; usual values if too few do."""
    if not all(of):
        return 0.5, 1.0, 1.5
    y = of[0] / (of[0] + 2 * of[1])
    return tuple(min(max(k - (k + 1) * y * of[k] / of[k - 1], 0.0), float(k)) for k in (1, 2, 3))


def _discount(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3)]


def _classes(counts: np.ndarray) -> np.ndarray:
    """Columns that tell whether a count is 1, 2, or more."""
    return np.stack([counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count every text of ``docs`` and store the model in a new shared folder.

    A null or empty text counts as one end token, repeated rows count each time, and an empty table gives
    a model without words. The numbers of a pair and a word must fit 64 bits together.
    """
    out, buckets = run_dir(docs.sparkSession, "language-model"), partition_count(docs)
    docs = docs.select("text")
    spark = docs.sparkSession

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for hashes, *_ in _tokens(batches):
            tally.add(hashes[1:])
        keys, counts = tally.total()
        yield _rows(_word_bucket(keys, buckets), keys, counts)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, keys, counts = _gather(batches)
        if len(keys):
            yield _record(bucket, keys, counts)

    def dealt(rows: DataFrame, store: Callable, name: str) -> Callable[[], str]:
        write_records(rows.repartitionById(buckets, F.col("bucket")).mapInArrow(store, "data binary"), f"{out}/{name}")
        return mapped_folder(docs, f"{out}/{name}")

    def numbered(name: str) -> tuple[list[int], int]:
        """The first number of every bucket and of what follows the last, by sizes that Spark reads wherever the folder is."""
        files = spark.read.format("binaryFile").load(f"{out}/{name}/part-*")
        heads = [np.frombuffer(bytes.fromhex(r[0]), np.int64).tolist() for r in files.select(F.hex(F.substring("content", 1, 16))).collect()]
        sizes = dict(heads)
        *firsts, total = np.cumsum([0, *(sizes.get(b, 0) for b in range(buckets))]).tolist()
        return firsts, total

    def each_bucket(task: Callable[[int], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for b in batch.column("id").to_pylist():
                    yield from task(b)
        return spark.range(0, buckets, 1, buckets).mapInArrow(run, schema)

    word_folder = dealt(docs.mapInArrow(count_words, _PACKED), store, "words")
    word_firsts, words = numbered("words")

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        del batches
        table = _Table(word_firsts, word_folder())
        end = _find_words(table, np.array([END_HASH]))[0]
        yield pa.RecordBatch.from_pydict({"n": [sum(int(f.all().sum()) for f, in table.files.values())], "end": end})

    tokens, end = spark.range(1, numPartitions=1).mapInArrow(sum_counts, "n long, end long").first()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, tally = _Table(word_firsts, word_folder()), _Tally()
        for hashes, *_ in _tokens(batches):
            number = _find_words(table, hashes)[0]
            tally.add(_pair_key(number[:-1], number[1:]))
        keys, counts = tally.total()
        before = (keys >> np.uint64(32)).astype(np.int64)
        yield _rows(_pair_bucket(before, table.entries(before)[1], keys & np.uint64(0xFFFFFFFF), tokens, buckets), keys, counts)

    pair_folder = dealt(docs.mapInArrow(count_pairs, _PACKED), store, "pairs")
    pair_firsts, pairs = numbered("pairs")
    bits = np.uint64(words.bit_length())
    if pairs.bit_length() + words.bit_length() > 64:
        raise ValueError(f"{pairs} pairs of {words} words are too many to number their triples")

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_table, pair_table, tally = _Table(word_firsts, word_folder()), _Table(pair_firsts, pair_folder()), _Tally()
        for hashes, *_ in _tokens(batches):
            number, count = _find_words(word_table, hashes)
            pair = _find_pairs(pair_table, number, count[:, 0], tokens)[0]
            inner = number[1:-1] != end
            tally.add((pair[:-1][inner].astype(np.uint64) << bits) | number[2:][inner].astype(np.uint64))
        keys, counts = tally.total()
        pair, word = (keys >> bits).astype(np.int64), keys & ((np.uint64(1) << bits) - np.uint64(1))
        yield _rows(_triple_bucket(pair_table, pair, pair_table.entries(pair)[1], word, tokens), keys, counts)

    triple_folder = dealt(docs.mapInArrow(count_triples, _PACKED), store, "triples")

    def sum_triples(b: int) -> Iterator[pa.RecordBatch]:
        """For each pair: triples that it closes, and triples that it opens with counts 1, 2 and more."""
        word_table, pair_table = _Table(word_firsts, word_folder()), _Table(pair_firsts, pair_folder())
        keys, sums = [], []
        if b in pair_table.files:  # so that every file of pairs has one of sums
            keys, sums = [np.array([pair_firsts[b]])], [np.zeros((1, 4), np.int64)]
        file = _files(triple_folder()).get(b)
        if file:
            pair, word = (file.keys >> bits).astype(np.int64), file.keys & ((np.uint64(1) << bits) - np.uint64(1))
            opened = np.zeros((file.size, 4), np.int64)
            opened[:, 1:] = _classes(file.all()[:, 0])
            middle = pair_table.entries(pair)[0] & np.uint64(0xFFFFFFFF)
            bucket = _pair_bucket(middle, word_table.entries(middle.astype(np.int64))[1], word, tokens, buckets)
            closing, times = np.unique(pair_table.find(_pair_key(middle, word), bucket)[0], return_counts=True)
            keys += [pair, closing]
            sums += [opened, np.stack([times, *[np.zeros_like(times)] * 3], axis=1)]
        if keys:
            numbers, totals = _merge(np.concatenate(keys), np.concatenate(sums))
            yield _rows(pair_table.bucket(numbers), numbers.astype(np.uint64), totals)

    def store_sums(firsts: list[int], total: int, columns: int) -> Callable:
        def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bucket, keys, sums = _gather(batches, columns)
            if len(keys):
                dense = np.zeros(([*firsts, total][bucket + 1] - firsts[bucket], columns), np.int64)
                dense[keys.astype(np.int64) - firsts[bucket]] = sums
                yield _record(bucket, keys[:0], dense)
        return store

    pair_sums = dealt(each_bucket(sum_triples, _PACKED), store_sums(pair_firsts, pairs, 4), "pair-sums")

    def kinds(b: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of a bucket's pairs, and in how many triples each comes last; one that opens texts has its count instead."""
        file = _files(pair_folder()).get(b)
        if not file:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        opens = file.keys >> np.uint64(32) == np.uint64(end)
        return file.keys, np.where(opens, file.all()[:, 0], _files(pair_sums())[b].all()[:, 0])

    def sum_pairs(b: int) -> Iterator[pa.RecordBatch]:
        """For each word: pairs that it closes, pairs that it opens in 1, 2 and more kinds, and all these kinds."""
        keys, found = kinds(b)
        before, opened = _merge(keys >> np.uint64(32), np.column_stack([np.zeros_like(found), _classes(found), found]))
        word, times = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        closed = np.zeros((len(word), 5), np.int64)
        closed[:, 0] = times
        numbers, sums = _merge(np.concatenate([before, word]), np.concatenate([opened, closed]))
        yield _rows(np.searchsorted(word_firsts, numbers.astype(np.int64), side="right") - 1, numbers, sums)

    word_sums = dealt(each_bucket(sum_pairs, _PACKED), store_sums(word_firsts, words, 5), "word-sums")

    def count_of_counts(b: int) -> Iterator[pa.RecordBatch]:
        none = np.zeros((0, 1), np.int64)
        closed, triples = ([f.all() for k, f in _files(folder()).items() if k == b] or [none] for folder in (word_sums, triple_folder))
        for level, counts in enumerate((closed[0][:, 0], kinds(b)[1], triples[0][:, 0])):
            yield pa.RecordBatch.from_pydict({"level": [level], **{f"n{k}": [int((counts == k).sum())] for k in (1, 2, 3, 4)}})

    of = each_bucket(count_of_counts, "level long, n1 long, n2 long, n3 long, n4 long")
    of = [list(r)[1:] for r in of.groupBy("level").agg(*(F.sum(f"n{k}") for k in (1, 2, 3, 4))).orderBy("level").collect()]
    discounts = [_discounts(n) for n in of]
    saved = float(np.dot(discounts[0], [of[0][0], of[0][1], words - of[0][0] - of[0][1]])) / max(pairs, 1)
    return LanguageModel(out, word_firsts, pair_firsts, tokens, words, pairs, end, discounts, saved / (words + 1) if pairs else 1.0)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with the model's view of ``text``.

    Adds ``n_tokens`` (words and the end token), ``n_known`` (tokens seen in training), ``base_score``
    (log10 probability with add-one counts of single tokens) and ``score`` (log10 probability under the
    model). Perplexity is ``10 ** (-score / n_tokens)``. A null or empty text is an end token only.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]
    docs = docs.drop(*names)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, t) for n, t in zip(names, [T.LongType()] * 2 + [T.DoubleType()] * 2))])
    names_of = ("words", "word-sums", "pairs", "pair-sums", "triples")
    folders = [mapped_folder(docs, f"{model.path}/{name}") for name in names_of] if model.words else []

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if folders:
            at = [folder() for folder in folders]
            words, pairs = _Table(model.word_firsts, *at[:2]), _Table(model.pair_firsts, *at[2:4])
            triples = _Table([0] * len(model.pair_firsts), at[4])
        for batch in batches:
            columns = [[], [], [], []]
            for hashes, starts, *_ in _tokens([batch]):
                lengths = np.diff(starts)
                if folders:
                    number, figures = _find_words(words, hashes)
                    count, chance = figures[:, 0], _chances(model, number, figures, pairs, triples)
                else:
                    count, chance = np.zeros(len(hashes), np.int64), np.full(len(hashes) - 1, model.unseen)
                base = np.log10((count[1:] + 1) / (model.tokens + model.words + 1))
                columns[0].append(lengths)
                for column, values in zip(columns[1:], ((count[1:] > 0).astype(np.int64), base, np.log10(chance))):
                    column.append(np.add.reduceat(values, starts[:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.concatenate(c) if c else []) for c in columns)],
                                             [*batch.schema.names, *names])

    return docs.mapInArrow(score, schema)


def _chances(model: LanguageModel, number: np.ndarray, figures: np.ndarray, pairs: _Table, triples: _Table) -> np.ndarray:
    """Probability of each token but the first, given the two before, or the end token before."""
    by_word, by_pair, by_triple = model.discounts
    pair, seen = _find_pairs(pairs, number, figures[:, 0], model.tokens)
    closed, opened, total = figures[1:, 1], figures[:-1, 2:5], figures[:-1, 5]
    chance = (closed - _discount(closed, by_word)) / max(model.pairs, 1) + model.unseen
    kinds = np.where(number[:-1] == model.end, seen[:, 0], seen[:, 1])
    longer = (kinds - _discount(kinds, by_pair) + opened @ np.array(by_pair) * chance) / np.maximum(total, 1)
    chance = np.where(total > 0, longer, chance)
    inner = np.flatnonzero((pair[:-1] >= 0) & (number[1:-1] != model.end))
    before, count, word = pair[inner], seen[inner, 0], number[inner + 2]
    known = np.flatnonzero(word >= 0)
    keys = (before[known].astype(np.uint64) << np.uint64(model.words.bit_length())) | word[known].astype(np.uint64)
    found = np.zeros(len(inner), np.int64)
    found[known] = triples.find(keys, _triple_bucket(pairs, before[known], count[known], word[known], model.tokens))[1].sum(axis=1)
    kept = seen[inner, 2:5] @ np.array(by_triple)
    chance[inner + 1] = (found - _discount(found, by_triple) + kept * chance[inner + 1]) / count
    return chance
