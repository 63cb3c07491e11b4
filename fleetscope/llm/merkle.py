"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

A paragraph is a line. A section ends at a blank line or after a paragraph whose hash says so, so
that an edit moves no border elsewhere. The leaves are phrases of up to eight words, hashed with
the blanks that follow them. A fingerprint is the root's hash, which equals another exactly when the
texts are equal, followed by short hashes of the leaves in their places. Comparing two fingerprints
from the root down finds the branches that differ, and the share of equal leaves says how alike the
texts are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .positions import partition_count

ROOT_DIGITS, LEAF_DIGITS = 32, 6
_PHRASE = re.compile(rb"[^\x20\x09-\x0D]*+(?:[\x20\x09-\x0D]++[^\x20\x09-\x0D]++){0,7}+[\x20\x09-\x0D]*+")


def _digest(data: bytes, size: int = 8) -> bytes:
    return blake2b(data, digest_size=size).digest()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text: root hash, then ``/`` before each section and ``.`` between paragraphs."""
    sections, paragraphs, hashes, tree = [], [], [], []
    lines = (text or "").encode().split(b"\n")
    for k, line in enumerate(lines):
        leaves = [_digest(phrase) for phrase in _PHRASE.findall(line) if phrase]
        node = _digest(b"p" + b"".join(leaves))
        hashes.append(node)
        paragraphs.append("".join([leaf.hex()[:LEAF_DIGITS] for leaf in leaves]))
        if not leaves or node[0] % 8 == 0 or k == len(lines) - 1:
            sections.append(".".join(paragraphs))
            tree.append(_digest(b"s" + b"".join(hashes)))
            paragraphs, hashes = [], []
    return "/".join([_digest(b"r" + b"".join(tree), ROOT_DIGITS // 2).hex(), *sections])


def _leaves(print_: str) -> list[str]:
    digits = print_[ROOT_DIGITS:].replace("/", "").replace(".", "")
    return [digits[k:k + LEAF_DIGITS] for k in range(0, len(digits), LEAF_DIGITS)]


def likeness(one: str, other: str) -> float:
    """From 0 to 1, the share of leaves that two fingerprints have in common; 1 for equal roots."""
    if one[:ROOT_DIGITS] == other[:ROOT_DIGITS]:
        return 1.0
    a, b = _leaves(one), _leaves(other)
    counts = Counter(a)
    common = 0
    for leaf in b:
        if counts.get(leaf, 0):
            counts[leaf] -= 1
            common += 1
    return 2 * common / max(1, len(a) + len(b))


def changed_paragraphs(old: str, new: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``new`` that ``old`` does not have, branch by branch."""
    if old[:ROOT_DIGITS] == new[:ROOT_DIGITS]:
        return []
    known = set(old.split("/")[1:])
    paragraphs = {p for section in known for p in section.split(".")}
    found, at = [], 0
    for section in new.split("/")[1:]:
        parts = section.split(".")
        if section not in known:
            found += [at + k for k, p in enumerate(parts) if p not in paragraphs]
        at += len(parts)
    return found


def fingerprint_documents(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """All rows and columns of ``docs`` with the fingerprint of ``text``; a null text counts as empty."""
    docs = docs.drop(name)

    def stamp(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t) for t in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])

    return docs.mapInArrow(stamp, T.StructType([*docs.schema.fields, T.StructField(name, T.StringType())]))


def _bucket(cuts: list[int], first: int = 0) -> Column:
    """How many of the sorted ``cuts`` are not above the id, by halving; null ids come last."""
    if not cuts:
        return F.lit(first)
    mid = len(cuts) // 2
    return F.when(F.col("doc_id") < cuts[mid], _bucket(cuts[:mid], first)).otherwise(
        _bucket(cuts[mid + 1:], first + mid + 1))


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal ``doc_id`` and ``text`` to partitions of neighbouring ids, each followed by the next document.

    Ids are cut at their quantiles. A partition's rows come in order of id and text, with ``last`` false,
    then with ``last`` true the rows that may follow them: those with the lowest id of the next bucket.
    """
    parts = partition_count(docs)
    at = [k / parts for k in range(1, parts)]
    cuts = docs.select(F.percentile_approx("doc_id", at, F.lit(10_000))).first()[0] if at else []
    docs = docs.select("doc_id", "text", _bucket(sorted(set(cuts or []))).alias("bucket"))
    lowest = docs.groupBy("bucket").agg(F.min("doc_id").alias("lowest")).orderBy("bucket").collect()
    ring = [(r.bucket, r.lowest, lowest[k - 1].bucket) for k, r in enumerate(lowest)]
    ring = docs.sparkSession.createDataFrame(ring, "bucket int, lowest long, previous int")
    here, back = F.struct("bucket", F.lit(False).alias("last")), F.struct(F.col("previous").alias("bucket"), F.lit(True).alias("last"))
    return (docs.join(F.broadcast(ring), "bucket")  # one row for each partition at most
            .select("doc_id", "text", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("lowest")), F.array(here, back))
                                                .otherwise(F.array(here))).alias("to"))
            .select("doc_id", "text", "to.bucket", "to.last")
            .repartitionById(parts, F.col("bucket"))
            .sortWithinPartitions("bucket", "last", F.col("doc_id").asc_nulls_last(), "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, a copy whose second half comes from the next document, and compare.

    The next document is the one with the next higher ``doc_id``; the first one follows the last.
    The edited text is the text with its last floor(n/2) characters replaced by as many from the start
    of the next. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, their likeness
    ``near_edited``, the likeness ``near_next`` to the next document, and ``edited_from``, the first
    changed paragraph (null if none). A null text counts as empty; null ids come last; rows with equal
    ids follow each other by text.
    """
    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
              "near_edited double, near_next double, edited_from long"

    def finish(row, following):
        doc_id, text, own = row
        half = len(text) // 2
        edited = text[:len(text) - half] + following[1][:half]
        new = fingerprint(edited)
        changed = changed_paragraphs(own, new)
        return (doc_id, len(text), sha256(edited.encode()).hexdigest(), own, new, likeness(own, new),
                likeness(own, following[2]), changed[0] if changed else None)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, bucket = None, None
        names, types = zip(*((f.name, f.type) for f in pa_schema))
        for batch in batches:
            out = []
            for doc_id, text, b, last in zip(*(c.to_pylist() for c in batch.columns)):
                if last and (waiting is None or b != bucket):
                    continue  # a second row that could follow, or a bucket already finished
                row = (doc_id, text or "", fingerprint(text))
                if waiting is not None:
                    out.append(finish(waiting, row))
                waiting, bucket = (None if last else row), b
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(types), types)], names)

    pa_schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                           ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                           ("near_edited", pa.float64()), ("near_next", pa.float64()), ("edited_from", pa.int64())])
    return _with_next(docs).mapInArrow(walk, columns)
