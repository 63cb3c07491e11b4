"""Held-out quality of the models and error bounds of the approximate reports, on sf0.01."""

import math
import tempfile

from pyspark.sql import functions as F

from fleetscope.operators import places, sketches
from fleetscope.operators import reports
from fleetscope.plans.reports import labelled_readings
from fleetscope.sources.tables import read_telemetry


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    allp = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    ranks, i = {}, 0
    while i < len(allp):
        j = i
        while j < len(allp) and allp[j][0] == allp[i][0]:
            j += 1
        for k in range(i, j):
            ranks.setdefault(allp[k][0], (i + j + 1) / 2)
        i = j
    rank_sum = sum(ranks[p] for p in pos)
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_approximations_within_bounds(spark, sf01):
    lab = labelled_readings(spark, sf01, ["Asset_ID", "Waiting_Time"]).cache()
    exact = {r.Asset_ID: r.places for r in places.asset_place_counts(lab).collect()}
    for r in places.approx_distinct_places_per_asset(lab).collect():
        e = exact[r.Asset_ID]
        assert abs(r.places_estimate - e) <= max(1, 0.05 * e) and (e != 0 or r.places_estimate == 0)
    values = {}
    for r in lab.where(F.col("Waiting_Time").isNotNull()).select("City", "Waiting_Time").collect():
        values.setdefault(r.City, []).append(r.Waiting_Time)
    for r in places.approx_wait_quantiles_by_place(lab).collect():
        vs = sorted(values[r.City])
        n = len(vs)
        assert r.waits == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_heavy_hitters_bounds(spark, sf01):
    qual = reports.qualifying_reasons(read_telemetry(spark, sf01)).repartition(7)
    exact = {r[0]: r[1] for r in qual.groupBy("Logistics_Delay_Reason").count().collect()}
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c5 = counts[4] if len(counts) >= 5 else 0
    got = {r[0]: r[1] for r in sketches.approx_top(qual, "Logistics_Delay_Reason", 5).collect()}
    assert len(got) == min(5, len(exact))
    for reason, est in got.items():
        assert abs(est - exact[reason]) <= 0.01 * n
        assert exact[reason] >= c5 - 0.02 * n
    for reason, c in exact.items():
        if c > c5 + 0.02 * n:
            assert reason in got


def test_heavy_hitters_of_equally_frequent_values(spark):
    got = sketches.approx_top(spark.range(1000).selectExpr("concat('reason ', id) as reason"), "reason").collect()
    assert len({r.reason for r in got}) == 5 and {r.count_estimate for r in got} == {1}
    assert sketches.approx_top(spark.createDataFrame([(None,)], "reason string"), "reason").collect() == []
