"""Traffic alerts and the bucketed per-key scans they rest on."""

import random

import pandas as pd
from pyspark.sql import functions as F

from fleetscope.operators import alerts, sequence

ROWS = "seq long, Asset_ID string, Traffic_Status string, Shipment_Status string"
CASE = [(0, "A", "Clear", "In Transit"), (1, "A", "Heavy", "In Transit"), (2, "B", "Heavy", "Delayed"),
        (3, "A", "Heavy", "In Transit"), (4, "A", "Heavy", "Delivered"), (5, "B", "Heavy", "In Transit"),
        (6, "B", None, "In Transit"), (7, "A", "heavy", "In Transit"), (8, "A", "Heavy", "In Transit")]


def test_transitions(spark):
    df = spark.createDataFrame(CASE, ROWS)
    got = sorted((r.seq, r.level, r.message) for r in alerts.traffic_alerts(df).collect())
    assert [(s, lv) for s, lv, _ in got] == [(1, "CRITICAL"), (4, "INFO"), (5, "CRITICAL"), (6, "INFO"), (8, "CRITICAL")]
    assert got[0][2] == "CRITICAL ALERT: Asset A is stuck in Heavy Traffic while In Transit!"
    assert got[1][2] == "INFO: Asset A traffic has cleared."


def test_episodes(spark):
    df = spark.createDataFrame(CASE, ROWS).withColumn("Timestamp", F.timestamp_seconds(F.col("seq") * 60))
    got = sorted(tuple(r) for r in alerts.critical_episodes(df).select(
        "Asset_ID", "start_seq", "end_seq", "readings").collect())
    assert got == [("A", 1, 4, 2), ("A", 8, None, 1), ("B", 5, 6, 1)]


def test_bucketed_scans_match_pandas(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["hot", "hot", "hot", "a", "b"]), rng.choice([None, rng.randint(0, 5)]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    bucket = sequence.seq_bucket("seq", width=7)
    prev = {r.seq: r.prev_v for r in sequence.with_previous(df, ["k"], ["seq"], ["v"], bucket).collect()}
    nxt = {r.seq: r.next_v for r in sequence.with_next(df, ["k"], ["seq"], ["v"], bucket).collect()}
    last = {r.seq: r.f for r in sequence.with_last_non_null(df, ["k"], ["seq"], "v", bucket, "f").collect()}
    pos = {r.seq: r.pos for r in sequence.with_position(df, ["k"], ["seq"], bucket).collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "k", "v"]).sort_values("seq")
    for _, g in pdf.groupby("k"):
        vs = list(g.v.astype(object).where(g.v.notna(), None))
        seqs = list(g.seq)
        filled = None
        for i, s in enumerate(seqs):
            assert prev[s] == (vs[i - 1] if i > 0 else None)
            assert nxt[s] == (vs[i + 1] if i + 1 < len(vs) else None)
            filled = vs[i] if vs[i] is not None else filled
            assert last[s] == filled
            assert pos[s] == i + 1


def test_time_bucketed_previous_matches_pandas(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot", "hot", "a"]), 1_700_000_000 + rng.randint(0, 5000)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, k string, t long").withColumn("ts", F.timestamp_seconds("t"))
    got = {r.seq: r.prev_seq for r in sequence.with_previous(
        df, ["k"], ["ts", "seq"], ["seq"], sequence.time_bucket("ts", seconds=90)).collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "k", "t"]).sort_values(["k", "t", "seq"])
    for _, g in pdf.groupby("k"):
        seqs = list(g.seq)
        for i, s in enumerate(seqs):
            assert got[s] == (seqs[i - 1] if i > 0 else None)
