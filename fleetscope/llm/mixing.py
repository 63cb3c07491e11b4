"""Mix the sources of a corpus to target sizes.

The words of each source are laid end to end and cut into blocks of fixed length. Every output
shard draws how many blocks of each source it gets from a multinomial distribution. The draws of a
source are numbered across the shards, and a pseudorandom permutation of the source's blocks, a new
one for each pass over them, says which block a draw takes; its inverse says which draws take a block.
So a block comes again only when its source is used up, and texts need not be joined with the draws.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .permutation import permute, unpermute
from .positions import partition_count, running_total

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def count_words(text: str = "text") -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: Mapping[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                 most: float = 2.0) -> dict[str | None, float]:
    """Divide ``share`` times the total size among sources by weight, none above ``most`` times its size.

    Sources take the weights in turn, by code point with null last. What a source cannot take goes to
    the others by weight, again and again until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets = dict.fromkeys(names, 0.0)
    left, open_ = share * sum(sizes.values()), set(names)
    while open_ and left > 0:
        scale = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if scale * weight[s] >= most * sizes[s]}
        if not full:
            targets.update({s: scale * weight[s] for s in open_})
            break
        targets.update({s: most * sizes[s] for s in full})
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


class Draws(NamedTuple):
    """How often a source is drawn: ``count`` blocks, of which the last gives its first ``last_words``."""

    blocks: int
    count: int
    last_words: int


def plan_draws(size: int, target: float, block_words: int, key: int) -> Draws:
    """Draws that give exactly the rounded target, taking the source's short last block into account."""
    blocks, wanted = math.ceil(size / block_words), round(target)
    if not size or not wanted:
        return Draws(blocks, 0, 0)
    passes, rest = divmod(wanted, size)
    short_at = int(unpermute(np.array([blocks - 1]), blocks, key + passes)[0])
    missing = blocks * block_words - size
    words = lambda n: n * block_words - missing * (short_at < n)
    n = math.ceil(rest / block_words)
    n += words(n) < rest
    if not n:
        short_at = int(unpermute(np.array([blocks - 1]), blocks, key + passes - 1)[0])
        return Draws(blocks, passes * blocks, block_words - missing * (short_at == blocks - 1))
    return Draws(blocks, passes * blocks + n, words(n) - words(n - 1) - (words(n) - rest))


def shard_counts(draws: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) in each shard (row): multinomial draws that use every count up."""
    rng, left = np.random.default_rng(seed), np.array(draws, np.int64)
    out = np.zeros((shards, len(left)), np.int64)
    for k in range(shards):
        need = -(-int(left.sum()) // (shards - k))
        while need:
            got = np.minimum(rng.multinomial(need, left / left.sum()), left)
            out[k] += got
            left -= got
            need -= int(got.sum())
    return out


def _slice_words(text: pd.Series, first: pd.Series, count: pd.Series) -> pd.Series:
    """The part of a text from word ``first`` on with ``count`` words."""
    import re
    word = re.compile(WORD)

    def cut(t, a, n):
        if t is None:
            return t
        spans = [m.span() for m in word.finditer(t)][int(a):int(a + n)]
        return t[spans[0][0]:spans[-1][1]]

    return pd.Series([cut(*row) for row in zip(text, first, count)], dtype=object)


def mix_sources(docs: DataFrame, targets: Mapping[str | None, float], sizes: Mapping[str | None, int],
                block_words: int = 2048, seed: int = 29, unused: bool = False) -> DataFrame:
    """The mixed corpus: a row for each stretch of a document in a drawn block.

    Rows keep the columns of ``docs``, with ``text`` cut to the stretch, and get ``mix_shard`` and
    ``mix_slot`` (the place of the block in the training order), ``mix_offset`` (words before the
    stretch in its block), ``mix_words``, ``mix_size`` (words of the whole document), and ``mix_row``,
    which tells apart rows of ``docs`` that look alike. ``sizes`` has the words of each source. With ``unused``, documents and stretches that
    no draw takes stay as rows with null slots and 0 words.

    Nulls: a null text has no words, null is a source of its own, and a null id is kept. A source
    without words or target is not drawn. There are as many output shards as shuffle partitions.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    keys = [seed + (k << 20) for k in range(len(names))]
    plans = [plan_draws(sizes[s], targets[s], block_words, key) for s, key in zip(names, keys)]
    shards = partition_count(docs)
    counts = shard_counts([p.count for p in plans], shards, seed)
    firsts, slots = np.cumsum(counts, axis=0) - counts, np.cumsum(counts, axis=1) - counts
    shard_size = counts.sum(axis=1)
    shard_first = np.cumsum(shard_size) - shard_size

    def draws_of(source: pa.Array, block: pa.Array) -> pa.Array:
        """For each block of a source, the draws that take it: their places in the mix, and their words."""
        source, block = source.to_numpy(), block.to_numpy()
        rows, shard, slot, take = ([np.zeros(0, np.int64)] for _ in range(4))
        for k in np.unique(source):
            blocks, count, last_words = plans[k]
            own = np.flatnonzero((source == k) & (block < blocks))
            for p in range(-(-count // blocks) if len(own) else 0):
                number = p * blocks + unpermute(block[own], blocks, keys[k] + p)
                drawn = number < count
                number = number[drawn]
                at = np.searchsorted(firsts[:, k], number, side="right") - 1
                rows.append(own[drawn])
                shard.append(at)
                slot.append(slots[at, k] + number - firsts[at, k])
                take.append(np.where(number == count - 1, last_words, block_words))
        rows, shard, slot, take = map(np.concatenate, (rows, shard, slot, take))
        for s in np.unique(shard):  # shuffles the sources within the shard
            own = shard == s
            slot[own] = shard_first[s] + permute(slot[own], int(shard_size[s]), seed + int(s))
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(len(source) + 1)).astype(np.int32)
        found = [pa.array(shard[order].astype(np.int32)), pa.array(slot[order]), pa.array(take[order])]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(found, ["mix_shard", "mix_slot", "_take"]))

    find_draws = F.arrow_udf(draws_of, "array<struct<mix_shard: int, mix_slot: long, _take: long>>")
    spark = docs.sparkSession
    numbered = spark.createDataFrame(list(enumerate(names)), "_source int, _name string")
    rows = (docs.drop("mix_shard", "mix_slot", "mix_offset", "mix_words", "mix_row", "mix_size")
            .withColumns({"_size": count_words(), "_tie": F.xxhash64("text")})
            .join(F.broadcast(numbered), F.col("source").eqNullSafe(F.col("_name"))).drop("_name"))
    rows = running_total(rows, ["_source"], F.col("_size"), ["doc_id", "_tie"], "_first")
    last = F.greatest(F.col("_first"), F.col("_first") + F.col("_size") - 1)
    blocks = F.sequence(F.floor(F.col("_first") / block_words), F.floor(last / block_words))
    start = F.col("_block") * block_words
    # a long text is split once, so that each of its stretches takes only its own words along
    words = F.when(F.floor(last / block_words) > F.floor(F.col("_first") / block_words), F.split("text", WORD_END))
    stretch = F.array_join(F.slice("_words", F.col("_from") + 1, F.col("_room")), "")
    pieces = (rows.withColumns({"mix_row": F.struct("_source", "_first", "_tie", "doc_id"), "_words": words})
              .withColumn("_block", F.explode(blocks))
              .withColumns({"_from": F.greatest(start - F.col("_first"), F.lit(0)).cast("int"),
                            "mix_offset": F.greatest(F.col("_first") - start, F.lit(0))})
              .withColumn("_room", (F.least(start + block_words - F.col("_first"), F.col("_size")) - F.col("_from")).cast("int"))
              .withColumn("text", F.when(F.col("_words").isNull(), F.col("text"))
                          .otherwise(F.regexp_replace(stretch, r"^[\x20\x09-\x0D]+", "")))
              .drop("_words", "_from"))
    each = F.explode_outer if unused else F.explode
    mixed = pieces.withColumn("_draw", each(find_draws("_source", "_block"))).select("*", "_draw.*").drop("_draw")
    words = F.greatest(F.least(F.col("_room"), F.col("_take") - F.col("mix_offset")), F.lit(0))
    mixed = mixed.withColumn("mix_words", F.when((F.col("_size") > 0) & F.col("_take").isNotNull(), words).otherwise(0))
    if not unused:
        mixed = mixed.where("mix_words > 0")
    cut = F.pandas_udf(_slice_words, "string")
    # only a source's last block may be taken in part: no other text goes to Python
    whole = F.col("mix_words") == F.col("_room")
    part = cut(F.when(~whole, F.col("text")), F.lit(0), "mix_words")
    return (mixed.withColumn("text", F.when(whole, F.col("text")).otherwise(part))
            .withColumnRenamed("_size", "mix_size")
            .drop("_source", "_block", "_take", "_tie", "_first", "_room"))


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Words of each source; the result has one entry for each distinct source."""
    rows = docs.select("source", count_words().alias("size")).groupBy("source").agg(F.sum("size").alias("size"))
    return {r["source"]: r["size"] for r in rows.collect()}
