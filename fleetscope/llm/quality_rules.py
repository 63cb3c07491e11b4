"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Trees are grown on labelled texts, and every path of a tree becomes a rule: a conjunction of limits on
statistics such as the share of symbols or of repeated words. A logistic regression with a lasso
penalty weighs the rules and leaves most of them out. What remains is compiled into one Spark column
expression, so scoring is a plain projection. Training reads at most ``max_rows`` labelled texts.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .columns import bound, words

# Statistics of a text by name. A share is of all characters, words or lines; a share of nothing is 0.
# New words are the logarithm of the distinct words over that of all, which hardly falls as a text grows.
STATISTICS = ("words", "characters_per_word", "symbols", "exclamations", "digits", "capitals", "punctuation", "bars",
              "new_words", "new_lines", "words_per_line", "symbols_per_word")


def statistics(text: Column) -> Column:
    """A struct of the statistics of a text, each worked out in time that grows with its length."""
    text = F.coalesce(text, F.lit(""))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")

    def measure(x: Column) -> Column:
        found, lines, marks = x["words"], x["lines"], x["marks"]

        def of_chars(kind: str) -> Column:
            return share(F.length(marks) - F.length(F.translate(marks, kind, "")), F.length(text))

        return F.struct(
            F.size(found).cast("double").alias("words"), share(F.length(text), F.size(found)).alias("characters_per_word"),
            of_chars("#*$%&<>@^~=_{}[]\\").alias("symbols"), of_chars("!").alias("exclamations"),
            of_chars("0123456789").alias("digits"), of_chars("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals"),
            of_chars(".,;:?").alias("punctuation"), of_chars("|").alias("bars"),
            share(F.log1p(F.size(F.array_distinct(found))), F.log1p(F.size(found))).alias("new_words"),
            share(F.log1p(F.size(F.array_distinct(lines))), F.log1p(F.size(lines))).alias("new_lines"),
            share(F.size(found), F.size(lines)).alias("words_per_line"),
            share(F.length(marks) - F.length(F.translate(marks, "!#*$%&<>@^~=_{}[]\\|", "")), F.size(found)).alias("symbols_per_word"))

    return bound(F.struct(
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        # what is left of a text without its small letters, other letters and blanks is short
        F.regexp_replace(text, r"[a-z\x{80}-\x{10FFFF}\x20\x09-\x0D]+", "").alias("marks")), measure)


class Limit(NamedTuple):
    """One condition of a rule: ``statistic <= value``, or ``> value`` if ``above``."""

    statistic: str
    above: bool
    value: float

    def column(self, of: Column) -> Column:
        return of[self.statistic] > self.value if self.above else of[self.statistic] <= self.value


class RuleEnsemble(NamedTuple):
    """Rules with their weights, and the intercept of the log odds of good quality."""

    rules: tuple[tuple[tuple[Limit, ...], float], ...]
    intercept: float

    def score(self, of: Column) -> Column:
        """The chance of good quality as an expression over a struct of statistics."""
        odds = F.lit(self.intercept)
        for limits, weight in self.rules:
            odds += F.when(_all(limits, of), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def describe(self) -> list[str]:
        """The rules as text, heaviest first."""
        ordered = sorted(self.rules, key=lambda r: -abs(r[1]))
        return [f"{weight:+.3f} if " + " and ".join(f"{x.statistic} {'>' if x.above else '<='} {x.value:.4g}" for x in limits)
                for limits, weight in ordered]


def _all(limits: tuple[Limit, ...], of: Column) -> Column:
    out = F.lit(True)
    for limit in limits:
        out = out & limit.column(of)
    return out


_SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)$")


def tree_rules(description: str, names: tuple[str, ...] = STATISTICS) -> set[tuple[Limit, ...]]:
    """Every path from a root, to a leaf or short of it, in the printed form of a fitted tree model.

    Limits of one path on the same side of the same statistic are merged into the tighter one.
    """
    rules, path = set(), []
    for line in description.splitlines():
        found = _SPLIT.match(line)
        if not found:
            if "Tree" in line:
                path = []
            continue
        depth = len(found[1])
        path = [(d, x) for d, x in path if d < depth] + [(depth, Limit(names[int(found[2])], found[3] == ">", float(found[4])))]
        tight: dict[tuple[str, bool], float] = {}
        for _, x in path:
            key = (x.statistic, x.above)
            tight[key] = x.value if key not in tight else (max if x.above else min)(tight[key], x.value)
        rules.add(tuple(sorted(Limit(*key, value) for key, value in tight.items())))
    return rules


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 3,
                penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Fit on at most ``max_rows`` documents of ``labels`` (``doc_id``, ``quality``), chosen by a hash of the id.

    Labels that are null or have no document are skipped. Repeated labels count as often as they occur.
    Without a label of each class every text gets the share of good ones, or 0.5 without any.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = materialize(rows.select("label", statistics(F.col("text")).alias("s")).select("label", "s.*"), "quality-sample")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, total = sizes.get(1.0, 0), sum(sizes.values())
    share = min(max(good / total if total else 0.5, 1e-3), 1 - 1e-3)
    constant = RuleEnsemble((), math.log(share / (1 - share)))
    if len(sizes) < 2:
        return constant
    # few partitions: the sample is bounded, and each step of the fits below is a job over it; the order
    # makes the fits the same in every run
    rows = materialize(rows.repartition(1).sortWithinPartitions("label", *STATISTICS), "quality-sorted")
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed).fit(table)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:  # no statistic tells the classes apart
        return constant
    held = rows.select("label", *(_all(rule, F.struct(*STATISTICS)).cast("double").alias(f"rule{k}") for k, rule in enumerate(rules)))
    table = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, standardization=False).fit(table)
    weights = fitted.coefficients.toArray().tolist()
    return RuleEnsemble(tuple((r, w) for r, w in zip(rules, weights) if w), float(fitted.intercept))


def score_quality(docs: DataFrame, model: RuleEnsemble, score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with ``score_col``, the chance from 0 to 1 that the text is good.

    A null text counts as empty; every statistic of an empty text is 0. A column already called
    ``score_col`` is replaced. Any other column is left alone, whatever its name.
    """
    return docs.withColumn(score_col, bound(statistics(F.col("text")), model.score))
