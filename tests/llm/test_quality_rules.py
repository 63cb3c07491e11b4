"""The rule ensemble on held-out texts, and the rules read from trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import quality_rules
from fleetscope.llm.quality_rules import Limit


def test_quality_on_held_out_rows(spark, odd, empty):
    rng = np.random.default_rng(8)  # made-up texts: the poor ones are full of symbols or say one thing again and again
    words = [f"{a}{b}" for a in ("ta", "lo", "mi", "ren", "sou") for b in ("ker", "pan", "dil", "ost")]
    rows = []
    for k in range(600):
        text = list(rng.choice(words, int(rng.integers(20, 200))))
        text = ([w + "###" for w in text], text[:2] * 60, text, text)[k % 4]
        rows.append((k, " ".join(text), int(k % 4 > 1)))
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rules.fit_quality(data, data.where("doc_id < 400").select("doc_id", "quality"))
    scored = quality_rules.score_quality(data.where("doc_id >= 400"), model).collect()
    assert all((r["score"] >= 0.3) == bool(r["quality"]) for r in scored)
    assert 0 < len(model.rules) == len(model.describe()) < 60
    got = quality_rules.score_quality(odd, model)
    assert got.where("score between 0 and 1").count() == odd.count() and got.columns == odd.columns
    nothing = quality_rules.fit_quality(empty, data.select("doc_id", "quality"))
    assert quality_rules.score_quality(odd, nothing).where("score = 0.5").count() == odd.count()
    assert quality_rules.score_quality(empty, nothing).count() == 0


def test_statistics_of_a_text(spark):
    text = "One two,  two!!\n\n12 ##\n12 ##"
    row = spark.createDataFrame([(text,), ("",), (None,)], "t string").select(quality_rules.statistics(F.col("t")).alias("s")).collect()
    s = row[0]["s"]
    assert (s["words"], s["symbols"], s["exclamations"], s["digits"]) == (7, 4 / 28, 2 / 28, 4 / 28)
    assert (s["capitals"], s["punctuation"], s["words_per_line"], s["symbols_per_word"]) == (1 / 28, 1 / 28, 7 / 3, 6 / 7)
    assert (s["new_words"], s["new_lines"]) == pytest.approx((np.log(6) / np.log(8), np.log(3) / np.log(4)))
    assert row[1] == row[2] and set(row[1]["s"]) == {0.0}


def test_rules_are_the_paths_of_trees():
    tree = """RandomForestClassificationModel: numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 0 <= 3.0)
      Predict: 0.0
     Else (feature 0 > 3.0)
      Predict: 1.0
    Else (feature 0 > 5.0)
     Predict: 1.0"""
    low, high = (lambda v: Limit("words", False, v)), (lambda v: Limit("words", True, v))
    assert quality_rules.tree_rules(tree) == {(low(5.0),), (low(3.0),), (low(5.0), high(3.0)), (high(5.0),)}
