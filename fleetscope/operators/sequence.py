"""Per-key ordered scans that never put one key's rows into one task.

"The previous row of the same asset" is usually written as ``lag`` over a window partitioned by
the asset. One asset may however send a large share of all readings, and such a window sorts all
of that asset's rows in a single task. A narrow count finds these hot keys. Only their rows are split
by a *bucket* of the order column (a block of ``seq`` numbers, or a slice of time); the window runs per
(key, bucket), and what crosses buckets comes from a summary with one row per hot key and bucket. All
other keys are one bucket each, and their rows are shuffled once.

Key columns must be non-null; callers drop or map null keys first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket widths: one million sequence numbers hold at most one million rows; ten minutes
# of readings of one vehicle stay small even for a vehicle that reports many times a second.
SEQ_BUCKET = 1_000_000
TIME_BUCKET_SECONDS = 600

# Keys with more rows than this are split. There are fewer of them than rows / HOT_ROWS, so that even
# 10^12 rows have at most 200,000 hot keys, a few MB to broadcast.
HOT_ROWS = 5_000_000

_B = "_bucket"


def seq_bucket(seq_col: str = "seq", width: int = SEQ_BUCKET) -> Column:
    return F.floor(F.col(seq_col) / F.lit(width))


def time_bucket(ts_col: str, seconds: int = TIME_BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000))


def _split_hot(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add the bucket of each row of a hot key, null on the rows of all other keys."""
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > HOT_ROWS)
    return df.join(F.broadcast(hot), list(keys), "left").withColumn(
        _B, F.when(F.col("_rows").isNotNull(), bucket)).drop("_rows")


def _orders(order: Sequence, descending: bool = False) -> list[Column]:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for every ``v`` in ``values``: its value on the previous row of the same
    key in ``order`` (null on a key's first row)."""
    return _neighbour(df, keys, order, values, bucket, prefix, forward=False)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
              bucket: Column, prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v``: the value on the next row of the same key in ``order``."""
    return _neighbour(df, keys, order, values, bucket, prefix, forward=True)


def _neighbour(df, keys, order, values, bucket, prefix, forward):
    keys, order, values = list(keys), list(order), list(values)
    d = _split_hot(df, keys, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*_orders(order))
    shift = F.lead if forward else F.lag
    d = d.withColumn("_edge", shift(F.lit(1)).over(w).isNull())
    for v in values:
        d = d.withColumn(prefix + v, shift(F.col(v)).over(w))
    pick = F.min_by if forward else F.max_by
    summary = d.where(F.col(_B).isNotNull()).groupBy(*keys, _B).agg(
        pick(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_end"))
    ws = Window.partitionBy(*keys).orderBy(F.col(_B))
    summary = summary.select(*keys, _B, shift(F.col("_end")).over(ws).alias("_carry"))
    d = d.join(summary, on=[*keys, _B], how="left")
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col("_edge"), F.col("_carry")[v]).otherwise(F.col(prefix + v)))
    return d.drop(_B, "_edge", "_carry")


def with_last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the same key up to and including this row."""
    keys, order = list(keys), list(order)
    d = _split_hot(df, keys, bucket)
    w = (Window.partitionBy(*keys, _B).orderBy(*_orders(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_within", F.last(F.col(value), ignorenulls=True).over(w))
    # every (key, bucket) gets a summary row, also buckets holding only nulls
    last_in_bucket = F.max(F.when(F.col(value).isNotNull(), F.struct(
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v"))))
    summary = d.where(F.col(_B).isNotNull()).groupBy(*keys, _B).agg(last_in_bucket.alias("_end"))
    ws = Window.partitionBy(*keys).orderBy(F.col(_B)).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _B, F.last(F.col("_end._v"), ignorenulls=True).over(ws).alias("_carry"))
    d = d.join(summary, on=[*keys, _B], how="left")
    return d.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry"))).drop(_B, "_within", "_carry")


def with_running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: dict[str, Column],
                      bucket: Column) -> DataFrame:
    """Add a column for each of ``sums``: its total over the key's rows up to and including this one."""
    keys, names = list(keys), list(sums)
    d = _split_hot(df, keys, bucket).withColumns({f"_v_{n}": c.cast("long") for n, c in sums.items()})
    summary = d.where(F.col(_B).isNotNull()).groupBy(*keys, _B).agg(*[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in names])
    w = (Window.partitionBy(*keys, _B).orderBy(*_orders(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ws = Window.partitionBy(*keys).orderBy(F.col(_B)).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _B, *[F.sum(f"_s_{n}").over(ws).alias(f"_before_{n}") for n in names])
    d = d.withColumns({n: F.sum(f"_v_{n}").over(w) for n in names}).join(summary, on=[*keys, _B], how="left")
    return d.withColumns({n: F.col(n) + F.coalesce(F.col(f"_before_{n}"), F.lit(0)) for n in names}).drop(
        _B, *[f"{p}_{n}" for n in names for p in ("_v", "_before")])


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based position of the row within its key in ``order``."""
    return with_running_sums(df, keys, order, {out: F.lit(1)}, bucket)
