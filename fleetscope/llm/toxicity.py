"""Toxicity classifier: a linear model over character n-grams scaled by naive Bayes ratios.

Features are hashed runs of bytes of the lower-cased text, present or absent in a document. Each
is scaled by the logarithm of how much more often toxic than other documents have it, and a
logistic regression is fitted on the scaled features. Training reads labelled documents only, at
most ``max_rows`` of them; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrays import Chunk, byte_gram_hashes, chunks

GRAM_SIZES = (4, 5)
HASH_BITS = 20
# The labelled sample is bounded, and so are the tasks that count its features.
SAMPLE_TASKS = 12


class ToxicityModel(NamedTuple):
    """Weights of the chosen features, by their hashed number, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(chunk: Chunk, sizes=GRAM_SIZES) -> list[np.ndarray]:
    """Hashed numbers of the n-grams at each position, for each size."""
    return [(byte_gram_hashes(chunk.data, n, fold_case=True) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
            for n in sizes]


def _present(chunk: Chunk, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Per text, the distinct feature numbers, only those marked in ``wanted`` if given."""
    found, rows = [], []
    for size, grams in zip(GRAM_SIZES, _grams(chunk)):
        at = np.flatnonzero(wanted[grams]) if wanted is not None else np.arange(len(grams))
        row = np.searchsorted(chunk.offsets, at, side="right") - 1
        inside = at + size <= chunk.offsets[row + 1]
        found.append(grams[at[inside]])
        rows.append(row[inside])
    keys = np.unique((np.concatenate(rows) << HASH_BITS) | np.concatenate(found))
    cuts = np.searchsorted(keys, np.arange(chunk.rows + 1) << HASH_BITS)
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield keys[a:b] & ((1 << HASH_BITS) - 1)


def _gram_counts(rows: DataFrame) -> DataFrame:
    """For each feature, how many toxic and other documents have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            labels = batch.column("toxic").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                for k, present in enumerate(_present(chunk)):
                    totals[int(labels[chunk.first + k])][present] += 1
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[1][seen]), pa.array(totals[0][seen])],
                                         ["feature", "toxic", "other"])

    return (rows.mapInArrow(count, "feature long, toxic long, other long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _logistic_regression(rows: list[np.ndarray], labels: np.ndarray, n: int, scale: np.ndarray,
                         penalty: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on the mean log loss plus a squared penalty on the weights."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    value = scale[feature]
    norm = np.bincount(doc, value ** 2, len(rows)).max(initial=0) + 1
    step = 1 / (norm / 4 + penalty)
    w, b = np.zeros(n), 0.0
    last = (w, b)
    for k in range(steps):
        ahead = k / (k + 3)
        v, c = w + ahead * (w - last[0]), b + ahead * (b - last[1])
        error = 1 / (1 + np.exp(-(np.bincount(doc, value * v[feature], len(rows)) + c))) - labels
        slope = np.bincount(feature, value * error[doc], n) / len(rows) + penalty * v
        last, (w, b) = (w, b), (v - step * slope, c - step * error.mean())
    return w, b


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_features: int = 512,
                 min_documents: int = 5, smoothing: float = 1.0, penalty: float = 1e-4) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents of ``labels`` (``doc_id``, ``toxic``), chosen by a hash of the id.

    Features are kept when at least ``min_documents`` documents have them, at most ``max_features`` of
    those that tell the classes apart best. Labels that are null or have no document are skipped;
    without a label of each class every document gets the share of toxic labels, or 0.5 without any.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("toxic", "text")
    rows = rows.repartition(SAMPLE_TASKS)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        share = toxic / (toxic + other) if toxic + other else 0.5
        share = min(max(share, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))

    ratio = F.log((F.col("toxic") + smoothing) / (toxic + 2 * smoothing)) - F.log(
        (F.col("other") + smoothing) / (other + 2 * smoothing))
    best = (_gram_counts(rows).where(F.col("toxic") + F.col("other") >= min_documents)
            .select("feature", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("other"))).alias("gain"))
            .orderBy(F.desc("gain"), "feature").limit(max_features).toPandas().sort_values("feature"))
    features, scale = best["feature"].to_numpy(np.int64), best["ratio"].to_numpy(float)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << HASH_BITS, bool)
        wanted[features] = True
        for batch in batches:
            found = [np.searchsorted(features, present).astype(np.int32)
                     for chunk in chunks(batch.column("text")) for present in _present(chunk, wanted)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    table = rows.mapInArrow(sparse, "toxic int, features array<int>").toPandas()
    present = [np.asarray(f, np.int64) for f in table["features"]]
    weights, intercept = _logistic_regression(present, table["toxic"].to_numpy(float), len(features), scale, penalty)
    return ToxicityModel(features, weights * scale, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with ``score_col``, the chance from 0 to 1 that the text is toxic.

    A null or empty text has no feature and gets the score of the intercept alone. Repeated rows are
    scored one by one. A column already called ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = np.zeros(1 << HASH_BITS, bool), np.zeros(1 << HASH_BITS)
        wanted[model.features], weight[model.features] = True, model.weights
        for batch in batches:
            total = np.array([weight[present].sum() for chunk in chunks(batch.column("text"))
                              for present in _present(chunk, wanted)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total + model.intercept, -500, 500))), pa.float64())],
                [*batch.schema.names, score_col])

    return docs.mapInArrow(score, schema)
