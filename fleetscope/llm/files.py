"""Raw binary files in the shared folder: written by Spark's committers, memory-mapped by workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import local_path
from .positions import partition_count


def write_records(df: DataFrame, path: str, separator: str = "\n") -> None:
    """Write the single binary column of ``df``: a file for each partition with rows, its records in order.

    Each record is followed by ``separator``. Spark's text writer copies the bytes as they are, to any file
    system it knows, and a task that runs twice leaves one file.
    """
    column = df[df.columns[0]]
    df.select(column.cast("string")).write.text(path, lineSep=separator, compression="none")


def mapped_folder(df: DataFrame, path: str) -> Callable[[], str]:
    """A function that gives workers a local name for the shared folder ``path``, for memory-mapping.

    A mounted folder is read in place. Of one in another store, Spark hands each executor a copy.
    """
    if urlparse(path).scheme in ("", "file"):
        local = local_path(path)
        return lambda: local
    df.sparkSession.sparkContext.addFile(path, recursive=True)
    name = os.path.basename(path.rstrip("/"))
    return lambda: SparkFiles.get(name)


def part_files(folder: str) -> list[str]:
    """The data files of a written folder, in the order of their partitions, without empty ones."""
    files = (os.path.join(folder, name) for name in sorted(os.listdir(folder)) if name.startswith("part-"))
    return [name for name in files if os.path.getsize(name)]


def write_lookup(rows: DataFrame, path: str) -> None:
    """Write ``id`` (long) and ``value`` (binary, of one width) as sorted arrays for ``Lookup``.

    Ids are dealt by remainder to as many files as there are shuffle partitions.
    """
    buckets = partition_count(rows)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values = [], []
        for batch in batches:
            ids.append(batch.column("id").to_numpy())
            values += batch.column("value").to_pylist()
        ids = np.concatenate(ids) if ids else np.zeros(0, np.int64)
        if len(ids):
            order = np.argsort(ids, kind="stable")
            head = np.array([ids[0] % buckets, len(ids), buckets, len(values[0])], np.int64).tobytes()
            data = head + ids[order].tobytes() + b"".join([values[k] for k in order])
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

    rows = rows.select("id", "value").repartitionById(buckets, F.pmod("id", F.lit(buckets)).cast("int"))
    write_records(rows.mapInArrow(store, "data binary"), path)


class Lookup:
    """Finds the values of ids in the mapped files of ``write_lookup``."""

    def __init__(self, folder: str):
        self.files, self.buckets, self.width = {}, 1, 0
        for name in part_files(folder):
            data = np.memmap(name, np.uint8, "r")
            bucket, size, self.buckets, self.width = data[:32].view(np.int64).tolist()
            end = 32 + 8 * size
            self.files[bucket] = data[32:end].view(np.int64), data[end:end + size * self.width].reshape(size, self.width)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ids are there, and a row of bytes for each, zeros for a missing one."""
        hit, values = np.zeros(len(ids), bool), np.zeros((len(ids), self.width), np.uint8)
        bucket = ids % self.buckets
        for b, (keys, rows) in self.files.items():
            mine = np.flatnonzero(bucket == b)
            at = np.minimum(np.searchsorted(keys, ids[mine]), len(keys) - 1)
            good = keys[at] == ids[mine]
            hit[mine] = good
            values[mine[good]] = rows[at[good]]
        return hit, values

    def all_of(self, id_: int) -> np.ndarray:
        """The values of every entry with an id."""
        if id_ % self.buckets not in self.files:
            return np.zeros((0, self.width), np.uint8)
        keys, rows = self.files[id_ % self.buckets]
        return rows[np.searchsorted(keys, id_):np.searchsorted(keys, id_, side="right")]
