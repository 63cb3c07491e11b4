"""Phrase mining against counting every run of words."""

import re
from collections import Counter

import numpy as np

from fleetscope.llm import phrases


def phrases_by_brute_force(rows, most, min_count, covered=80):
    total, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    best = {}
    for (lang, *words), a in found.items():
        longer = [b for (other, *more), b in found.items() if other == lang and len(more) > len(words)
                  and any(more[k:k + len(words)] == words for k in range(len(more)))]
        if any(100 * b >= covered * a for b in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, k + 1, p.decode(), -a, l, r, total[lang], -score)
            for lang, of in best.items() for k, (score, a, p, l, r) in enumerate(sorted(of)[:most])}


def test_phrases_equal_brute_force(spark, odd, empty):
    rng = np.random.default_rng(6)  # made-up texts with a few set phrases
    rows = []
    for k in range(300):
        words = [f"{'wW'[x % 2]}{x // 2}" for x in (rng.random(60) ** 3 * 60).astype(int)]
        for phrase in (["new", "york"], ["as", "soon", "as", "it"], ["ÄÖ", "ü", "😀"]):
            if rng.random() < 0.5:
                words[int(rng.integers(0, 60)):1] = phrase
        for mark in ",.\n!":
            words[int(rng.integers(0, 60))] += mark
        rows.append((("en", "de", None, "und")[k % 4], ("  ", "\t", " ")[k % 3].join(words)))
    rows += [(r["lang"], r["text"]) for r in odd.collect() if len(r["text"] or "") < 20_000]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(6)
    for most, min_count in ((2000, 8), (5, 30)):
        got = phrases.mine_phrases(docs, most, min_count).collect()
        assert len(got) > 5 and {tuple(r) for r in got} == phrases_by_brute_force(rows, most, min_count)
    assert phrases.mine_phrases(empty).count() == 0


def test_scores_are_exact_for_large_counts(spark):
    a, parts = 4_611_686_018_427_387_905, 9_223_372_036_854_775_807
    row = spark.createDataFrame([(a, parts)], "a long, parts long").select(phrases._score(*map(phrases.F.col, ("a", "parts")))).first()
    assert row[0] == 2_000_000 * a // parts


def test_counts_of_rare_runs_are_not_shuffled_one_by_one(spark, monkeypatch):
    found = []
    monkeypatch.setattr(phrases, "_frequent_bits", found.append)
    docs = spark.range(3000).selectExpr("'en' as lang", "concat('rare', id, ' common') as text")
    phrases._frequent_runs(docs, 2, [])
    assert found[0].count() == 1
    assert "hashpartitioning(key" not in found[0]._jdf.queryExecution().executedPlan().toString()


def test_runs_are_shuffled_once_and_in_packed_form(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(phrases, "materialize", lambda rows, name: counted.append(rows) or rows)
    monkeypatch.setattr(phrases, "HELD_RUNS", 8)
    docs = spark.createDataFrame([("en", f"as soon as it x{k % 9}") for k in range(90)], "lang string, text string").repartition(3)
    rows = {(r["phrase"], r["count"]) for r in phrases.count_phrases(docs, 30, 4).collect()}
    assert {("as soon as it", 90), ("soon as it", 90), ("as", 180), (None, 450)} <= rows
    assert "explode" not in counted[0]._jdf.queryExecution().executedPlan().toString()
