"""Documents with nearly the same words: an exact Jaccard join on word n-grams by PartEnum signatures.

A document's set holds its distinct runs of ``size`` words. Sets are put in bands of nearly equal size.
Within a band, two sets that are similar enough differ in at most k elements. The domain of elements is
cut into parts, two and two in groups, with more than k / 2 groups; so some group holds at most one
difference, and at least one of its parts none. Each part's content is a signature, and similar sets
share one. Documents with equal sets are one node from the start, known by its lowest id.

Nodes that share a signature are compared with the first of them, then with a few more, and at last with
each other, as long as they are not yet connected and a sketch does not rule the pair out. The first round
connects nearly all of a large group, so that the last has few pairs to test. Only tested links count, and
none between different sets is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize, run_dir
from .arrays import chunks, hash_words, mix64, slices, window_hashes
from .files import Lookup, mapped_folder, part_files, write_lookup, write_records
from .language_model import _gather_rows, _rows
from .positions import partition_count

SKETCH_BYTES = 128
# With more differences than this allowed, sets that agree in empty parts only are rarer than one in
# a billion pairs; below, such sets also get signatures of single elements.
FEW = 24
# Members of a signature's group that are compared with all later ones in each round.
HUBS = (range(0, 1), range(1, 16), range(16, 1 << 62))


def element_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of each text with a word; a shorter text is one n-gram."""
    for chunk in chunks(texts):
        words = hash_words(chunk)
        grams = window_hashes(words.hashes, size)
        for k in range(chunk.rows):
            a, b = words.offsets[k], words.offsets[k + 1]
            if b - a >= size:
                yield chunk.first + k, np.unique(grams[a:b - size + 1])
            elif b > a:
                yield chunk.first + k, window_hashes(words.hashes[a:b], int(b - a)) ^ np.uint64(b - a)


def _bounds(limit: int) -> list[int]:
    """First size of each band; each is a quarter longer than the one before, so links cross one border at most."""
    out = [1]
    while out[-1] <= limit:
        out.append(out[-1] + out[-1] // 4 + 1)
    return out


_BOUNDS = np.array(_bounds(1 << 40), np.int64)


def allowed_differences(total: int, percent: int) -> int:
    """Most elements in which two sets of ``total`` elements together differ, at a similarity of ``percent``."""
    return total * (100 - percent) // (100 + percent)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set; sets at least ``percent`` alike, but not equal, share one."""
    size, out, lone = len(elements), [], False
    band = int(np.searchsorted(_BOUNDS, size, side="right")) - 1
    bands = [band, band + 1] if 100 * size >= percent * _BOUNDS[band + 1] else [band]
    for b in bands:
        k = allowed_differences(2 * int(_BOUNDS[b + 1] - 1), percent)
        if not k:
            continue
        parts = 2 * (k // 2 + 1)
        tag = mix64(np.array([b + 1], np.uint64))[0]
        part = (mix64(elements ^ tag) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ordered = part[order]
        first = np.concatenate([[0], np.flatnonzero(np.diff(ordered)) + 1])
        sums = np.add.reduceat(mix64(elements + tag)[order], first)
        out.append(mix64(sums + tag * (ordered[first].astype(np.uint64) + np.uint64(1))))
        lone |= k <= FEW and len(first) < parts
    if lone:
        out.append(mix64(elements[:size - -(-percent * size // 100) + 1]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _sketch(elements: np.ndarray) -> bytes:
    """Parities of the elements in each of the sketch's bits: two sets differ in no fewer elements than bits."""
    bits = np.bincount((elements >> np.uint64(20)).astype(np.int64) % (8 * SKETCH_BYTES), minlength=8 * SKETCH_BYTES) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def _nodes(sets: DataFrame, out: str) -> DataFrame:
    """Documents with equal sets are one node, called by the lowest of their ids. Its size and sketch are stored."""
    nodes = (sets.where("doc_id is not null and n_shingles > 0").groupBy("content")
             .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")))
    write_lookup(nodes.select(F.col("node").alias("id"), F.col("sketch").alias("value")), f"{out}/nodes")
    return nodes.drop("sketch")


def _pairs(docs: DataFrame, out: str, hubs: range, labels: DataFrame | None, step: int, percent: int) -> DataFrame:
    """Nodes to compare: those numbered ``hubs`` in each signature's group with the later ones."""
    groups, sketches = mapped_folder(docs, f"{out}/groups"), mapped_folder(docs, f"{out}/nodes")
    known, parts = None, partition_count(docs)
    if labels is not None:
        value = F.unhex(F.lpad(F.hex("component"), 16, "0"))
        write_lookup(labels.select(F.col("node").alias("id"), value.alias("value")), f"{out}/labels-{step}")
        known = mapped_folder(docs, f"{out}/labels-{step}")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, label, files = Lookup(sketches()), Lookup(known()) if known else None, part_files(groups())
        for batch in batches:
            for name in [f for k in batch.column("id").to_pylist() for f in files[k::parts]]:
                data = np.memmap(name, np.uint8, "r")
                n = int(data[8:16].view(np.int64)[0])
                keys, nodes = data[16:16 + 8 * n].view(np.uint64), np.array(data[16 + 8 * n:16 + 16 * n].view(np.int64))
                first = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
                sizes = np.diff(np.append(first, n))
                ids, back = np.unique(nodes, return_inverse=True)
                component = ids.copy()
                if label:
                    hit, value = label.find(ids)
                    component[hit] = value.copy().view(">i8").ravel()[hit]
                rows = sketch.find(ids)[1]
                size, bits = rows[:, :8].copy().view(np.int64).ravel(), rows[:, 8:].copy().view(np.uint64)
                mine = component[back]
                mixed = np.maximum.reduceat(mine, first) != np.minimum.reduceat(mine, first)
                first, sizes = first[mixed], sizes[mixed]
                for hub in hubs:
                    first, sizes = first[sizes > hub + 1], sizes[sizes > hub + 1]
                    if not len(first):
                        break
                    for a in range(0, len(first), 4096):  # bounds the pairs held at once
                        f, more = first[a:a + 4096], sizes[a:a + 4096] - hub - 1
                        one = np.repeat(f + hub, more)
                        two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(more) - more, more)
                        keep = mine[one] != mine[two]
                        x, y = back[one[keep]], back[two[keep]]
                        x, y = (v.astype(np.int64) for v in np.divmod(np.unique(x * np.int64(len(ids)) + y), len(ids)))
                        allowed = (size[x] + size[y]) * (100 - percent) // (100 + percent)
                        keep = np.abs(size[x] - size[y]) <= allowed
                        x, y, allowed = x[keep], y[keep], allowed[keep]
                        for c in range(0, len(x), 65536):
                            i, j = x[c:c + 65536], y[c:c + 65536]
                            close = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64) <= allowed[c:c + 65536]
                            yield pa.RecordBatch.from_arrays([pa.array(ids[i[close]]), pa.array(ids[j[close]])], ["a", "b"])

    return docs.sparkSession.range(0, parts, 1, parts).mapInArrow(pair, "a long, b long").distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that links of at least ``percent`` similarity connect.

    Returns ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the lowest id that it can
    reach over links, its own included, for every row of ``docs``. Words are lower-cased (A-Z). A text with
    fewer words than ``size`` is one n-gram of its own length; one without words, or null, has an empty set
    and no link. Rows that share an id count as one document, and a null id has no component.
    """
    spark, out, buckets = docs.sparkSession, run_dir(docs.sparkSession, "similar"), partition_count(docs)
    docs = docs.select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, content, sketches = np.zeros(len(batch), np.int64), [None] * len(batch), [None] * len(batch)
            for row, elements in element_sets(batch.column("text"), size):
                sizes[row] = len(elements)
                content[row] = np.array([len(elements), mix64(elements).sum(), mix64(~elements).sum()], np.uint64).tobytes()
                sketches[row] = np.array([len(elements)], np.int64).tobytes() + _sketch(elements)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(content, pa.binary()),
                                              pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "content", "sketch"])

    digests = docs.mapInArrow(digest, "doc_id long, n_shingles long, content binary, sketch binary")
    digests.write.parquet(f"{out}/sets")
    sets = spark.read.parquet(f"{out}/sets")
    nodes = _nodes(sets, out)
    node_folder = mapped_folder(docs, f"{out}/nodes")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed signatures with their nodes."""
        chosen = Lookup(node_folder())
        for batch in slices(batches):
            ids = batch.column("doc_id").fill_null(-1).to_numpy()
            wanted, found, owners = chosen.find(ids)[0], [], []
            texts = batch.column("text").filter(pa.array(wanted))
            ids = ids[wanted]
            for row, elements in element_sets(texts, size):
                own = signatures(elements, percent)
                found.append(own)
                owners.append(np.full(len(own), ids[row]))
            if found:
                keys, nodes = np.concatenate(found), np.concatenate(owners)
                order = np.lexsort((nodes, keys))
                keys, nodes = keys[order], nodes[order]
                yield _rows(((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64), keys, nodes)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep signatures that two nodes or more share."""
        keys, nodes = _gather_rows(batches)
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes = keys[fresh], nodes[fresh]
        shared = np.zeros(len(keys), bool)
        same = keys[1:] == keys[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        keys, nodes = keys[shared], nodes[shared]
        if len(keys):
            head = np.array([0, len(keys)], np.int64).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([head + keys.tobytes() + nodes.tobytes()], pa.binary())], ["data"])

    signed = docs.mapInArrow(sign, "bucket int, size long, keys binary, counts binary")
    write_records(signed.repartitionById(buckets, F.col("bucket")).mapInArrow(group, "data binary"), f"{out}/groups")

    def elements_of(ids: DataFrame, name: str) -> DataFrame:
        """Sets of the documents with the given ids, without moving any other text."""
        write_lookup(ids.select("id", F.lit(b"").alias("value")), f"{out}/{name}")
        folder = mapped_folder(docs, f"{out}/{name}")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chosen = Lookup(folder())
            for batch in slices(batches):
                ids = batch.column("doc_id").fill_null(-1).to_numpy()
                wanted = chosen.find(ids)[0]
                rows, values = [], []
                for row, elements in element_sets(batch.column("text").filter(pa.array(wanted)), size):
                    rows.append(ids[wanted][row])
                    values.append(elements.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(values, pa.list_(pa.int64()))], ["id", "elements"])

        return docs.mapInArrow(read, "id long, elements array<long>")

    labels, links, tested = None, None, None
    for step, hubs in enumerate(HUBS):
        pairs = _pairs(docs, out, hubs, labels, step, percent)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.union(pairs)
        ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        content = materialize(elements_of(ends, f"ends-{step}").dropDuplicates(["id"]), "elements")
        common = F.size(F.array_intersect("x", "y"))
        found = (pairs.join(content.select(F.col("id").alias("a"), F.col("elements").alias("x")), "a")
                 .join(content.select(F.col("id").alias("b"), F.col("elements").alias("y")), "b")
                 .withColumn("common", common)
                 .where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b"))
        found = materialize(found, "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        labels = materialize(connected_components(links), "components")
    result = sets.join(nodes, "content", "left")
    if labels is not None:
        result = result.join(labels, "node", "left").withColumn("node", F.coalesce("component", "node"))
    return result.select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of connected documents, the one with the lowest id stays.

    All columns are kept. Every row is a document of its own, whether its id is repeated or null; one without
    an id stays only if no connected one has an id. Rows without words are connected to none, so they stay.
    """
    # Row numbers are stored, since a second reading could deal the rows anew.
    rows = materialize(docs.withColumns({"_row": F.monotonically_increasing_id(), "_hash": F.xxhash64("text")}), "rows")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), size, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_hash", "_row")
    first = (rows.select("_row", "_hash", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
             .groupBy("component_id").agg(F.min_by("_row", order).alias("id")))
    path = f"{run_dir(docs.sparkSession, 'similar')}/kept"
    write_lookup(first.select("id", F.lit(b"").alias("value")), path)
    folder, names = mapped_folder(docs, path), docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = Lookup(folder())
        for batch in slices(batches):
            yield batch.filter(pa.array(kept.find(batch.column("_row").to_numpy())[0])).select(names)

    return rows.drop("_hash").mapInArrow(keep, docs.schema)
