"""Personal data in texts, found by weak supervision with DataFrame functions only.

Fixed patterns give the spans that are always reported. Wider patterns propose further candidates.
Three labelers vote on every candidate: its form, a gazetteer (top-level domains, card issuers, phone
prefixes, address ranges) and the words around it; each may abstain. Expectation-maximisation over the
counts of equal votes estimates how reliable each labeler is, and so how likely each pattern of votes
means personal data. A logistic regression trained on these likelihoods decides about the candidates.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import bound, running

KINDS = ("email", "ip", "card", "phone")

# Spans that are always reported. The look-behinds skip places inside a run of characters in which no
# match can start, which keeps the search linear; possessive repeats match the same spans.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Further candidates: written-out addresses, IPv6, cards and phone numbers beside other digits or
# without a country code.
WIDER = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}+"
             r"(?:\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?<![0-9]\.)(?:[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}|[0-9]{14,19})(?!\.?[0-9])",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?|(?<![0-9+.-]))(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"

# What the gazetteer knows.
KNOWN = {
    "email": r"(?i)(?:\.|dot\x20|dot\)|dot\])\x20?(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ch|at|it|nl|us|ca|mx|ar)$",
    "ip": r"^(?!0|127\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)",
    "phone": r"^(?:\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9])",
}
# Words before a span that speak for its kind, and words that speak against any.
NEAR = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|schreib\w*)\b[^\n]{0,20}$",
    "ip": r"(?i)\b(?:ip|host|server|address|login|adresse)\b[^\n]{0,20}$",
    "card": r"(?i)\b(?:card|visa|mastercard|payment|karte|carte|tarjeta)\b[^\n]{0,20}$",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|telefon|t[ée]l[ée]phone|tel[ée]fono)\b[^\n]{0,20}$",
}
AGAINST = r"(?i)\b(?:version|order|isbn|invoice|serial|sku|part|build|release)\b[^\n]{0,12}$"
AROUND = 48  # characters before a span in which context words count

VOTES = ("form", "known", "near")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _well_formed(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        return match.rlike(_IPV4)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _found(docs: DataFrame, kind: str, pattern: str, base: bool) -> DataFrame:
    """Add an array of the matches of ``pattern`` with their places, in characters, and votes."""
    name = f"_{kind}_{'base' if base else 'wide'}"
    text, sign = F.col("_text"), {"email": "@" if base else "at", "phone": "+" if base else "-"}.get(kind)
    none = F.array().cast("array<string>")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if sign and base:
        matches = F.when(text.contains(sign), matches).otherwise(none)
    docs = docs.withColumn(f"{name}_m", matches)
    # the text between matches tells where they are
    docs = docs.withColumn(f"{name}_p", F.when(F.size(f"{name}_m") > 0, F.split(text, pattern, -1)).otherwise(none))
    docs = docs.withColumn(f"{name}_m", _zip(match=F.col(f"{name}_m"), before=F.slice(f"{name}_p", F.lit(1), F.size(f"{name}_m"))))
    ends = running(F.transform(f"{name}_m", lambda x: F.length(x["before"]) + F.length(x["match"])), lambda a, b: a + b, 0)

    def span(x: Column) -> Column:
        match, before, end = x["of"]["match"], x["of"]["before"], x["end"]
        before = F.substring(before, F.greatest(F.length(before) - AROUND + 1, F.lit(1)), F.lit(AROUND))
        vote = lambda yes: F.when(yes, 1).otherwise(-1)
        form = _well_formed(kind, match) if base or kind in ("card", "phone") else F.lit(True)
        return F.struct((end - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        (form & F.lit(base)).alias("base"), vote(form).alias("form"),
                        vote(_digits(match).rlike(KNOWN[kind]) if kind == "card" else match.rlike(KNOWN[kind])).alias("known"),
                        F.when(before.rlike(NEAR[kind]), 1).when(before.rlike(AGAINST), -1).otherwise(0).alias("near"))

    return docs.withColumn(name, F.transform(_zip(of=F.col(f"{name}_m"), end=ends), span)).drop(f"{name}_m", f"{name}_p")


def _zip(**arrays: Column) -> Column:
    """Arrays of one length as an array of structs with the given names."""
    return F.arrays_zip(*(a.alias(name) for name, a in arrays.items()))


def _reach_before(spans: Column) -> Column:
    """For each span, in order of start, the furthest end of those before it."""
    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest, 0)
    return F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(spans))


def find_candidates(docs: DataFrame, name: str = "candidates") -> DataFrame:
    """All rows and columns of ``docs`` with an array of candidate spans and their votes.

    A null text has none. Candidates of the wider patterns that touch a certain span are left out. Work on
    one text hardly grows faster than its length, however many matches it has.
    """
    docs = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    for kind in KINDS:
        docs = _found(docs, kind, BASE[kind], True)
        docs = _found(docs, kind, WIDER[kind], False)
    parts = [f"_{k}_{w}" for k in KINDS for w in ("base", "wide")]
    sure = F.filter(F.concat(*parts[::2]), lambda s: s["base"])

    def apart(spans: Column) -> Column:
        end = running(F.transform(spans, lambda s: F.when(s["base"], s["end"]).otherwise(0)), F.greatest, 0)
        far = (1 << 31) - 1
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["base"], s["start"]).otherwise(far))
        kept = F.filter(_zip(span=spans, before=end, after=F.reverse(running(starts, F.least, far))), lambda x: x["span"]["base"] | (
            (x["before"] <= x["span"]["start"]) & (x["after"] >= x["span"]["end"])))
        return F.transform(kept, lambda x: x["span"])

    return docs.withColumn(name, bound(F.array_sort(F.concat(sure, *parts[1::2])), apart)).drop("_text", *parts)


class SpanClassifier(NamedTuple):
    """Weights of a candidate's features, and how reliable the votes of each kind's labelers are."""

    weights: dict[str, float]
    intercept: float
    reliability: dict[str, dict[str, float]]


def _likelihoods(rows: list[dict], steps: int = 60) -> tuple[list[float], dict[str, float]]:
    """Expectation-maximisation over counted vote patterns of one kind.

    Returns how likely each pattern means personal data, and each labeler's share of right votes. A few
    imagined votes, mostly right, keep labelers that hardly vote near their starting point.
    """
    right = dict.fromkeys(VOTES, 0.9)
    wrong = dict.fromkeys(VOTES, 0.2)  # chance of a vote for personal data where there is none
    prior, chances = 0.5, []
    for _ in range(steps):
        chances = []
        for row in rows:
            odds = math.log(prior / (1 - prior))
            for v in VOTES:
                if row[v]:
                    odds += math.log(right[v] / wrong[v]) if row[v] > 0 else math.log((1 - right[v]) / (1 - wrong[v]))
            chances.append(1 / (1 + math.exp(-max(min(odds, 50), -50))))
        total = sum(r["count"] for r in rows)
        prior = (5 + sum(p * r["count"] for p, r in zip(chances, rows))) / (10 + total)
        for v in VOTES:
            for table, start, share in ((right, 0.9, lambda p: p), (wrong, 0.2, lambda p: 1 - p)):
                yes = sum(share(p) * r["count"] for p, r in zip(chances, rows) if r[v] > 0)
                cast = sum(share(p) * r["count"] for p, r in zip(chances, rows) if r[v])
                table[v] = (20 * start + yes) / (20 + cast)
    return chances, {v: prior * right[v] + (1 - prior) * (1 - wrong[v]) for v in VOTES}


_FEATURES = [f"{v}_{s}" for v in VOTES for s in ("yes", "no")] + list(KINDS)


def _features(row: dict) -> dict[str, float]:
    out = {f"{v}_{s}": float(row[v] == n) for v in VOTES for s, n in (("yes", 1), ("no", -1))}
    return out | {k: float(row["kind"] == n) for n, k in enumerate(KINDS)}


def fit_spans(found: DataFrame, name: str = "candidates") -> SpanClassifier:
    """Learn from the votes on all candidates; the counts have at most 72 rows.

    Without any candidate the classifier accepts nothing but the certain spans.
    """
    votes = (found.select(F.explode(name).alias("s")).select("s.kind", *(f"s.{v}" for v in VOTES))
             .groupBy("kind", *VOTES).count().collect())
    votes = sorted((r.asDict() for r in votes), key=lambda r: [r["kind"], *(r[v] for v in VOTES)])
    rows, reliability = [], {}
    for n, kind in enumerate(KINDS):
        own = [r for r in votes if r["kind"] == n]
        chances, reliability[kind] = _likelihoods(own) if own else ([], {})
        for row, chance in zip(own, chances):
            known = list(_features(row).values())
            rows += [(1.0, chance * row["count"], *known), (0.0, (1 - chance) * row["count"], *known)]
    if not rows:
        return SpanClassifier({}, -1.0, reliability)
    table = found.sparkSession.createDataFrame(rows, ", ".join(f"{c} double" for c in ("label", "weight", *_FEATURES)))
    table = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(table.where("weight > 0"))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(table)
    return SpanClassifier(dict(zip(_FEATURES, fitted.coefficients.toArray().tolist())), float(fitted.intercept), reliability)


def accept_spans(found: DataFrame, classifier: SpanClassifier, name: str = "candidates") -> DataFrame:
    """Keep the certain spans and those the classifier finds more likely than not, in order of start.

    Of accepted spans that touch each other, none of them certain, the first one stays.
    """
    def likely(span: Column) -> Column:
        score = F.lit(classifier.intercept)
        for feature, weight in classifier.weights.items():
            if feature in KINDS:
                score += F.when(span["kind"] == KINDS.index(feature), weight).otherwise(0.0)
            else:
                vote, side = feature.rsplit("_", 1)
                score += F.when(span[vote] == (1 if side == "yes" else -1), weight).otherwise(0.0)
        return score > 0

    def first(spans: Column) -> Column:
        kept = F.filter(_zip(span=spans, reach=_reach_before(spans)), lambda x: x["span"]["base"] | (x["reach"] <= x["span"]["start"]))
        return F.transform(kept, lambda x: x["span"])

    return found.withColumn(name, bound(F.filter(name, lambda s: s["base"] | likely(s)), first))


def redact(docs: DataFrame, name: str = "candidates") -> DataFrame:
    """Replace every span of ``name`` in ``text`` by its kind in angle brackets, and drop the spans."""
    kinds = F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def write(text: Column) -> Column:  # an array of characters: a place in it is found at once
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(text, start + 1, end - start), "")

        parts = F.transform(_zip(span=F.col(name), reach=_reach_before(F.col(name))), lambda x: F.when(
            x["span"]["start"] >= x["reach"], F.concat(between(x["reach"], x["span"]["start"]), F.get(kinds, x["span"]["kind"]))).otherwise(""))
        return F.concat(F.array_join(parts, ""), between(F.array_max(F.transform(name, lambda s: s["end"])), F.size(text)))

    return docs.withColumn("text", F.when(F.size(name) > 0, bound(F.split("text", ""), write)).otherwise(F.col("text"))).drop(name)
