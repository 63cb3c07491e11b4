"""Running totals within groups that may hold any share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def partition_count(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which the user sets to suit the data."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_total(df: DataFrame, keys: Sequence[str], amount: Column, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``keys`` that come before.

    The order within ``keys`` is by a hash of ``order`` and then by ``order``; rows equal in all of it
    are interchangeable. Each group is dealt to as many buckets as there are shuffle partitions, so no
    task gets a whole group; a table of one row for each group and bucket carries the sums across.
    ``keys`` must not be null.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(partition_count(df))).cast("int")
    df = df.withColumns({"_bucket": bucket, "_amount": amount.cast("long")})
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*keys, "_bucket").agg(F.sum("_amount").alias("_total"))
              .select(*keys, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(starts, [*keys, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_bucket", "_amount", "_within", "_start"))
