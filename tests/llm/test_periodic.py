"""Periodic runs against a search of every period at every word."""

import numpy as np

from fleetscope.llm import periodic


def runs_by_brute_force(text, exponent=4, shortest=6):
    words = (text or "").encode().split()
    found = []
    for q in range(1, len(words) // exponent + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length, stretch = end - at + q, words[at:end + q]
            if length >= max(shortest, exponent * q) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed_by_brute_force(text, runs):
    words = (text or "").encode().split()
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def made_up_texts():
    rng = np.random.default_rng(5)
    for k in range(150):
        words = [f"w{x}" for x in rng.integers(0, (2, 5, 40)[k % 3], int(rng.integers(0, 90)))]
        for _ in range(int(rng.integers(0, 4))):  # repeat a few words, some of them within another run
            at, period = int(rng.integers(0, len(words) + 1)), int(rng.integers(1, 12))
            words[at:at] = (words[at:at + period] or ["x"]) * int(rng.integers(2, 30))
        yield ("  ", "\n", " ")[k % 3].join(words)


def test_runs_equal_brute_force(spark, odd, empty):
    texts = [*made_up_texts(), *made_up_texts(), *(r["text"] for r in odd.collect())]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, start string").repartition(5)
    got = periodic.collapse_runs(periodic.find_runs(docs)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for row in got:
        want = runs_by_brute_force(row["text"]) if len(row["text"] or "") < 20_000 else None
        runs = [tuple(r) for r in row["runs"]]
        assert want is None or runs == want
        assert row["collapsed"] == collapsed_by_brute_force(row["text"], runs) and row["start"] == "kept"
    assert periodic.collapse_runs(periodic.find_runs(empty)).count() == 0


def test_long_texts_and_periods(spark):
    base = [f"w{k}" for k in range(3000)]
    texts = [" ".join(base * 4 + base[:7]), " ".join(["a", "b"] * 20_000), " ".join(base * 3)]
    found = periodic.find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r["runs"]] for r in found] == [[(0, 12_007, 3000)], [(0, 40_000, 2)], []]
