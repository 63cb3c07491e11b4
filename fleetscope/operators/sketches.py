"""Heavy hitters with bounded count error, by Spark's mergeable frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED = 10_000


def approx_top(values: DataFrame, column: str, top: int = 5, tracked: int = TRACKED) -> DataFrame:
    """The ``top`` most frequent values of a column and their estimated counts; nulls are left out.

    A task keeps at most ``tracked`` values, whatever their number. With no more distinct values than
    that, the counts are exact; beyond, they err by a small multiple of the row count over ``tracked``.
    """
    best = F.call_function("approx_top_k", F.col(column), F.lit(top), F.lit(tracked))
    return (values.where(F.col(column).isNotNull()).agg(F.explode(best).alias("found"))
            .select(F.col("found.item").alias(column), F.col("found.count").alias("count_estimate")))
