"""Hub scores and route components against exact small-graph solutions."""

import numpy as np

from fleetscope.operators import movement

EDGES = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 4), ("e", "f", 1),
         ("f", "e", 2), ("g", "e", 1), ("Ä", "h", 1)]


def test_pagerank_matches_linear_solution(spark):
    df = spark.createDataFrame(EDGES, "from_city string, to_city string, transitions long")
    got = {r.City: r.score for r in movement.place_hub_rank(df).collect()}
    nodes = sorted({e[0] for e in EDGES} | {e[1] for e in EDGES})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in EDGES:
        out[idx[a]] += w
    for a, b, w in EDGES:
        m[idx[b], idx[a]] += 0.85 * w / out[idx[a]]
    for u in range(n):
        if out[u] == 0:
            m[:, u] += 0.85 / n
    s = np.linalg.solve(np.eye(n) - m, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - s[i]) <= 1e-4 * s[i]


def test_components_smallest_label(spark):
    df = spark.createDataFrame(EDGES, "from_city string, to_city string, transitions long")
    got = {r.City: r.component for r in movement.place_route_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "e", "Ä": "h", "h": "h"}


def test_components_of_a_long_chain(spark):
    rows = [(f"n{k:04d}", f"n{k + 1:04d}", 1) for k in range(5000)]
    df = spark.createDataFrame(rows, "from_city string, to_city string, transitions long")
    got = movement.place_route_components(df).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [("n0000", 5001)]
