"""Remove long passages that occur more than once, byte for byte, in any documents.

Positions are put in suffix order as far as the least length of a repeat: by a hash of the bytes that
follow. A position whose neighbour in that order follows with equal bytes starts a repeat: one with an
earlier match if a smaller position comes just before it, which is what a longest-previous-factor array
tells, and one with only later matches otherwise.

To keep that order small, every window of the least length is known by the smallest hash among its
64-byte strings. Equal windows have it in common, so windows whose smallest hash occurs nowhere else are
set aside at once; the others meet in the task that their smallest hash names. Copies of a whole document
count as repeats from the start and are represented by one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .arrays import Chunk, byte_gram_hashes, chunks, mix64
from .files import Lookup, mapped_folder, part_files, write_lookup, write_records
from .language_model import _gather, _PACKED, _rows, _Tally
from .positions import partition_count

GRAM = 64


def content_key(data: bytes) -> int:
    """A 64-bit name for a text's bytes."""
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive hashes."""
    out, have = hashes, 1
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    return np.minimum(out[:len(hashes) - width + 1], out[width - have:]) if width > have else out


def _runs(chunk: Chunk, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest hash: the hash, the first window, and the one after the last."""
    n = len(chunk.data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = _smallest(byte_gram_hashes(chunk.data, GRAM), length - GRAM + 1)
    inside, cut = np.ones(n, bool), np.zeros(n + 1, bool)
    cut[0] = cut[n] = True
    for end in chunk.offsets[1:-1]:  # windows that reach into the next text
        inside[max(0, end - length + 1):end] = False
        cut[min(end, n)] = cut[min(max(0, end - length + 1), n)] = True
    cut[1:n] |= key[1:] != key[:-1]
    at = np.flatnonzero(cut)
    first, last = at[:-1], at[1:]
    good = inside[first]
    return key[first[good]], first[good], last[good]


def _marks(chunk: Chunk, length: int) -> np.ndarray:
    """The hash of each place whose 64-byte string is the smallest of some window within one text."""
    n, width = len(chunk.data) - length + 1, length - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    hashes = byte_gram_hashes(chunk.data, GRAM)
    smallest = np.zeros(n + 2 * (width - 1), np.uint64)
    smallest[width - 1:width - 1 + n] = _smallest(hashes, width)
    for end in chunk.offsets[1:-1]:
        smallest[max(0, end - length + 1) + width - 1:end + width - 1] = 0
    return hashes[~_smallest(~smallest, width) == hashes]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(buckets)).astype(np.int64)


def _repeated_windows(texts: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For each distinct stretch of text, which of its windows occur again, in it or in any other."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    hashes = byte_gram_hashes(np.frombuffer(b"".join(texts), np.uint8), length)
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:])])
    order = np.argsort(hashes[starts], kind="stable")  # suffix order, equal ones by position
    ordered = hashes[starts[order]]
    same = ordered[1:] == ordered[:-1]
    again = np.zeros(len(starts), bool)
    again[order[1:][same]] = True  # has an earlier match
    again[order[:-1][same]] = True  # has a later one
    sizes = np.diff(offsets) - length + 1
    return [a | (n > 1) for a, n in zip(np.split(again, np.cumsum(sizes)[:-1]), counts)]


def find_repeats(docs: DataFrame, length: int = 400) -> str:
    """Find all repeats of at least ``length`` bytes; the folder of their places, by ``content_key``."""
    out, buckets = run_dir(docs.sparkSession, "repeats"), partition_count(docs)
    docs = docs.select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([content_key(t) for t in texts], pa.int64()), batch.column("doc_id")], ["id", "doc_id"])

    copies = (docs.where(F.octet_length("text") >= length).mapInArrow(digest, "id long, doc_id long").groupBy("id")
              .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n > 1"))
    first = F.unhex(F.lpad(F.hex(F.coalesce("doc_id", F.lit(-1))), 16, "0"))
    write_lookup(copies.select("id", first.alias("value")), f"{out}/copies")
    copy_folder = mapped_folder(docs, f"{out}/copies")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Chunk, list[int]]]:
        """Chunks of the texts that take part, with their keys: all but the later copies."""
        copies = Lookup(copy_folder())
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).fill_null(b"")
            keys = np.array([content_key(t) for t in texts.to_pylist()], np.int64)
            copied, lowest = copies.find(keys)
            if copies.width:
                copied &= lowest.copy().view(">i8").ravel() != batch.column("doc_id").fill_null(-1).to_numpy()
            for chunk in chunks(texts.filter(pa.array(~copied))):
                yield chunk, keys[~copied][chunk.first:chunk.first + chunk.rows]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for chunk, _ in windows(batches):
            tally.add(_marks(chunk, length))
        keys, counts = tally.total()
        yield _rows(_bucket(keys, buckets), keys, counts)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, keys, counts = _gather(batches)
        keys = keys[counts[:, 0] > 1]
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array([np.int64(bucket).tobytes() + keys.tobytes()], pa.binary())], ["data"])

    long_enough = docs.where(F.octet_length("text") >= length)
    write_records(long_enough.mapInArrow(count, _PACKED).repartitionById(buckets, F.col("bucket"))
                  .mapInArrow(shared, "data binary"), f"{out}/shared")
    shared_folder = mapped_folder(docs, f"{out}/shared")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around every run whose smallest hash others have too; equal bytes are sent once."""
        known, sent = {}, set()
        for name in part_files(shared_folder()):
            data = np.memmap(name, np.uint8, "r")
            known[int(data[:8].view(np.int64)[0])] = data[8:8 + (len(data) - 8) // 8 * 8].view(np.uint64)
        for chunk, names in windows(batches):
            keys, first, last = _runs(chunk, length)
            bucket, found = _bucket(keys, buckets), np.zeros(len(keys), bool)
            for b in np.unique(bucket):
                if b in known:
                    mine = np.flatnonzero(bucket == b)
                    at = np.minimum(np.searchsorted(known[b], keys[mine]), len(known[b]) - 1)
                    found[mine] = known[b][at] == keys[mine]
            rows = []
            text = np.searchsorted(chunk.offsets, first, side="right") - 1
            for k in np.flatnonzero(found).tolist():
                data = chunk.data[first[k]:last[k] - 1 + length].tobytes()
                name = blake2b(data, digest_size=16).digest()
                rows.append((int(bucket[k]), int(names[text[k]]), int(first[k] - chunk.offsets[text[k]]), name, None if name in sent else data))
                sent.add(name)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["bucket", "id", "start", "name", "data"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, counts, ids, starts, names = {}, {}, [], [], []
        for batch in batches:
            for _, id_, start, name, data in zip(*(c.to_pylist() for c in batch.columns)):
                if data is not None:
                    texts[name] = data
                counts[name] = counts.get(name, 0) + 1
                ids.append(id_), starts.append(start), names.append(name)
        if not texts:
            return
        spans = {}
        for name, again in zip(texts, _repeated_windows(list(texts.values()), [counts[n] for n in texts], length)):
            edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0))
            spans[name] = list(zip(edges[::2].tolist(), (edges[1::2] + length - 1).tolist()))
        found = [(i, np.array([s + a, s + b], np.int64).tobytes()) for i, s, name in zip(ids, starts, names) for a, b in spans[name]]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), pa.array([v for _, v in found], pa.binary())], ["id", "value"])

    schema = "bucket int, id long, start long, name binary, data binary"
    spans = long_enough.mapInArrow(stretches, schema).repartitionById(buckets, F.col("bucket")).mapInArrow(compare, "id long, value binary")
    everything = np.array([0, 1 << 62], np.int64).tobytes()
    write_lookup(spans.union(copies.select("id", F.lit(everything).alias("value"))), f"{out}/spans")
    return f"{out}/spans"


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take out of every text each byte that lies in a string of ``length`` bytes found elsewhere too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept`` (the remaining bytes, which need not be whole characters) for every row. Repeats are judged on
    the input, overlaps count, and all copies go. A null text counts as empty, repeated rows are copies.
    """
    folder = mapped_folder(docs, find_repeats(docs, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = Lookup(folder())
        for batch in batches:
            rows = []
            for data in batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist():
                found = spans.all_of(content_key(data)) if len(data) >= length else ()
                kept, at, runs = [], 0, 0
                for a, b in sorted(np.frombuffer(v.tobytes(), np.int64).tolist() for v in found):
                    runs += a > at or not runs
                    kept.append(data[at:max(a, at)])
                    at = max(at, min(b, len(data)))
                left = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(left), int(runs), sha256(left).hexdigest(), left))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
