"""Hand-worked cases of the batch reports and rankings."""

import random

from pyspark.sql import functions as F

from fleetscope.operators import places, reports

SCORES = "Asset_ID string, Asset_Utilization double, Logistics_Delay int, Logistics_Delay_Reason string"


def test_asset_scores_and_top_reasons(spark):
    rows = [("Truck_1", 80.0, 1, "Weather"), ("Truck_1", 70.25, 0, "Weather"), ("Truck_2", 60.0, 1, "None"),
            ("Truck_2", None, 1, "Traffic"), ("Truck_10", 90.5, 1, "Weather"), ("Truck_10", 91.5, None, None),
            (None, 50.0, 1, None), ("Truck_3", None, 1, "none"), ("Truck_3", None, 2, "Weather")]
    df = spark.createDataFrame(rows, SCORES)
    got = [tuple(r) for r in reports.asset_scores(df).collect()]
    assert got == [(None, 50.0, 1), ("Truck_1", 75.13, 1), ("Truck_10", 91.0, 1), ("Truck_2", 60.0, 2),
                   ("Truck_3", None, 1)]
    top = [tuple(r) for r in reports.top_delay_reasons(df).collect()]
    assert top == [("Weather", 2), ("Traffic", 1), ("none", 1)]
    share = {r[0]: (r[1], r[2]) for r in reports.delay_reason_share(df).collect()}
    assert share == {"Weather": (2, 2 / 6), None: (2, 2 / 6), "Traffic": (1, 1 / 6), "none": (1, 1 / 6)}


def test_route_rankings_keep_ties(spark):
    means = [60, 59, 58, 57, 56, 55, 54, 53, 52, 51, 51, 50]
    rows = [(f"P{i}", float(m)) for i, m in enumerate(means)] + [("Nowhere", None)]
    df = spark.createDataFrame(rows, "City string, Waiting_Time double")
    got = sorted((r.rank, r.City) for r in places.route_rankings(df).collect())
    assert [r for r, _ in got] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]


def test_wait_percentiles_nearest_rank(spark):
    rows = [("A", w) for w in [5, 1, 3, 2, 4, -1, 9999, 3]] + [("B", 7)]
    df = spark.createDataFrame(rows, "City string, Waiting_Time int")
    got = {r.City: (r.waits, r.p50, r.p90) for r in places.wait_percentiles_by_place(df).collect()}
    assert got == {"A": (8, 3, 9999), "B": (1, 7, 7)}
