"""Training-order files: fixed-length token sequences, shuffled once and stored in reading order.

Documents are turned into token ids, each closed by an end token, and laid end to end in sequences of
equal length. A keyed permutation gives every sequence a slot in the training order, so the order can
be told from the key alone. Slots are cut into ranges, one file each, in which every sequence takes the
same number of bytes: slot ``s`` is at ``(s % per_shard) * stride`` of file ``s // per_shard``. A reader
goes through the files in sequence and can resume at any slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .files import part_files, write_records
from .permutation import permute
from .tokens import END, encoder

_ZSTD_LEVEL = 5


class Shards(NamedTuple):
    """``path`` has the files; ``index`` a row for each sequence, with its slot, place and documents."""

    path: str
    index: DataFrame
    sequences: int
    per_shard: int
    length: int


def _sequences(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Lay each partition's documents end to end and cut them; the rest of the last sequence is end tokens."""
    schema = "part int, number long, doc_ids array<long>, n_tokens int, ids_crc32 long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, encode, number = TaskContext.get().partitionId(), encoder(vocabulary), 0
        rest, owners = np.zeros(0, "<u2"), []  # tokens not yet given out; documents with their last token's end

        def give(count: int):
            nonlocal rest, owners, number
            rows = []
            for k in range(count):
                ids = rest[k * room:(k + 1) * room]
                filled = len(ids)
                data = np.concatenate([ids, np.full(room - filled, END, "<u2")]).tobytes()
                own = []
                while owners:
                    own.append(owners[0][0])
                    if owners[0][1] > (k + 1) * room:
                        break
                    owners.pop(0)
                rows.append((part, number, own, filled, zlib.crc32(data), data))
                number += 1
            rest = rest[count * room:]
            owners = [(doc, end - count * room) for doc, end in owners]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        room = length - 1  # the end token that closes a sequence is written between records
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.binary()]
        names = ["part", "number", "doc_ids", "n_tokens", "ids_crc32", "ids"]
        for batch in batches:
            found, size = [rest], len(rest)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found += [encode(text or "").astype("<u2"), np.array([END], "<u2")]
                size += len(found[-2]) + 1
                owners.append((doc_id, size))
            rest = np.concatenate(found)
            if len(rest) >= room:
                yield give(len(rest) // room)
        if len(rest):
            yield give(1)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def write_shards(docs: DataFrame, vocabulary: str, length: int = 2048, per_shard: int = 4096, key: int = 41) -> Shards:
    """Write ``docs`` as shuffled sequences of ``length`` two-byte token ids into a new shared folder.

    The last id of every sequence is the end token. Null and empty texts add an end token only, repeated
    rows are all written, and an empty table gives no file. The vocabulary must have at most 65,536 ids.
    """
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "training-order")
    _sequences(docs, vocabulary, length).write.parquet(f"{out}/sequences", compression="zstd")
    table = spark.read.parquet(f"{out}/sequences")
    sizes = {r["part"]: r["count"] for r in table.groupBy("part").count().collect()}  # one row a task
    firsts, total = {}, 0
    for part in sorted(sizes):
        firsts[part], total = total, total + sizes[part]

    def slots(part: list[int], number: np.ndarray) -> np.ndarray:
        return permute(np.array([firsts[p] for p in part], np.int64) + number, total, key)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gather a task's sequences by shard and compress them together, which packs them much tighter."""
        codec = pa.Codec("zstd", compression_level=_ZSTD_LEVEL)
        for batch in batches:
            at = slots(batch.column("part").to_pylist(), batch.column("number").to_numpy())
            order = np.argsort(at, kind="stable")
            ids, at = batch.column("ids").take(pa.array(order)).to_pylist(), at[order]
            shard = at // per_shard
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(at)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(shard[a]) for a in cuts[:-1]], pa.int32()),
                 pa.array([at[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                 pa.array([codec.compress(b"".join(ids[a:b]), asbytes=True) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["shard", "slots", "data"])

    def unbundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, width = [], 2 * (length - 1)
        for batch in batches:
            for where, data in zip(batch.column("slots").to_pylist(), batch.column("data").to_pylist()):
                where = np.frombuffer(where, np.int64)
                data = pa.decompress(data, len(where) * width, codec="zstd", asbytes=True)
                found += [(int(s), data[k * width:(k + 1) * width]) for k, s in enumerate(where)]
        found.sort()
        for k in range(0, len(found), 1024):
            yield pa.RecordBatch.from_arrays([pa.array([d for _, d in found[k:k + 1024]], pa.binary())], ["ids"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = pa.array(slots(batch.column("part").to_pylist(), batch.column("number").to_numpy()))
            yield pa.RecordBatch.from_arrays([at, *(batch.column(c) for c in ("doc_ids", "n_tokens", "ids_crc32"))],
                                             ["slot", "doc_ids", "n_tokens", "ids_crc32"])

    if total:
        ids = (table.select("part", "number", "ids").mapInArrow(bundle, "shard int, slots binary, data binary")
               .repartitionById(-(-total // per_shard), F.col("shard")).mapInArrow(unbundle, "ids binary"))
        write_records(ids, f"{out}/shards", separator="\0\0")
    index = (table.select("part", "number", "doc_ids", "n_tokens", "ids_crc32")
             .mapInArrow(place, "slot long, doc_ids array<long>, n_tokens int, ids_crc32 long")
             .withColumns({"shard": F.floor(F.col("slot") / per_shard).cast("int"),
                           "byte_offset": (F.col("slot") % per_shard) * 2 * length}))
    return Shards(f"{out}/shards", index, total, per_shard, length)


def read_sequences(folder: str, first: int, per_shard: int, length: int = 2048) -> Iterator[np.ndarray]:
    """The sequences of a mounted shard folder in training order, from slot ``first`` on."""
    for k, name in enumerate(part_files(folder)[first // per_shard:]):
        rows = np.memmap(name, "<u2", "r").reshape(-1, length)
        yield from rows[first % per_shard if not k else 0:]
