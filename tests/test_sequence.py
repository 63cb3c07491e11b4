"""Per-key scans equal pandas when one key holds most rows and is split, and when no key is."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import sequence


@pytest.fixture(scope="module")
def rows():
    """Made-up readings: one vehicle sends nine in ten, some sequence blocks are empty, some values null."""
    seq = [n * 7 % 1009 + (500 if n % 5 else 0) * 10 for n in range(600)]
    frame = pd.DataFrame({"key": ["hot" if n % 10 else f"k{n % 3}" for n in range(600)], "seq": seq,
                          "value": [None if n % 4 == 0 else float(n) for n in range(600)]})
    return frame.drop_duplicates("seq")


@pytest.mark.parametrize("hot_rows", [100, 10_000])
def test_scans_match_pandas(spark, rows, monkeypatch, hot_rows):
    monkeypatch.setattr(sequence, "HOT_ROWS", hot_rows)
    table = spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "key string, seq long, value double")
    bucket = sequence.seq_bucket("seq", 100)
    out = sequence.with_previous(table, ["key"], ["seq"], ["seq"], bucket)
    out = sequence.with_next(out, ["key"], ["seq"], ["seq"], bucket)
    out = sequence.with_last_non_null(out, ["key"], ["seq"], "value", bucket, "known")
    out = sequence.with_running_sums(out, ["key"], ["seq"], {"pos": F.lit(1), "total": F.coalesce("value", F.lit(0))}, bucket)
    got = out.toPandas().sort_values("seq").reset_index(drop=True)

    want = rows.sort_values("seq").reset_index(drop=True)
    by_key = want.groupby("key")
    want["prev_seq"], want["next_seq"] = by_key["seq"].shift(1), by_key["seq"].shift(-1)
    want["known"], want["pos"] = by_key["value"].ffill(), by_key.cumcount() + 1
    want["total"] = want["value"].fillna(0).groupby(want["key"]).cumsum()
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)
