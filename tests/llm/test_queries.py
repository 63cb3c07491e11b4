"""The queries' own columns against what they promise, computed text by text."""

import hashlib
import re
import time
import zlib

import pytest

from fleetscope.llm import personal_data, queries

# Made-up addresses and numbers, some of them not well formed.
TEXTS = [
    "write to joe@x.example.com, call +1 (473) 555-8136 or +49 30 1234567890; host 65.228.206.89 and 300.1.1.1",
    "cards 4111 1111 1111 1111 and 4111 1111 1111 1112, both twice: 4111111111111111 4111111111111111", "",
    None, "é😀 a@b.c d@e.f g@h.i +123 1.2.3.4.5", "+12025550123@mail.example.org 10.0.0.1", "no data at all",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    words = [" ".join(f"w{(k * j) % 17}" for j in range(k)) for k in range(60)]
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(TEXTS + words)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, k % 2, k % 2) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def luhn(digits):
    folded = [int(d) if k % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for k, d in enumerate(reversed(digits))]
    return sum(folded) % 10 == 0


def base_spans(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    }
    found = [(m.start(), list(kinds).index(kind), m.end(), kind) for kind, (pattern, good) in kinds.items()
             for m in re.finditer(pattern, text or "") if good(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_counts_and_digests(spark, folder):
    for row in queries.personal_data_spans(spark, folder).collect():
        spans = base_spans(TEXTS[row["doc_id"]]) if row["doc_id"] < len(TEXTS) else []
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(s[0] == kind for s in spans), (row, kind)
        written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row["spans"].split(","))


def test_many_matches_in_one_text(spark):
    text = " ".join(f"u{k}@mail.example.org" for k in range(20_000))  # made-up addresses
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.time()
    found = personal_data.find_candidates(docs)
    row = personal_data.redact(personal_data.accept_spans(found, personal_data.fit_spans(found))).first()
    assert row["text"] == " ".join(["<email>"] * 20_000) and time.time() - start < 60


@pytest.mark.parametrize("query, fold, rest, least", [
    ("toxicity_scores", 3, 1, 0.7), ("quality_scores", 5, 0, 0.3), ("language_model_scores", 7, 2, None)])
def test_held_out_rows_and_predictions(spark, folder, query, fold, rest, least):
    rows = getattr(queries, query)(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 60
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % fold == rest)
        if least:
            assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= least)
        else:
            assert row["score"] < 0 and row["base_score"] < 0


def test_mixed_sources_take_what_they_promise(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 60 and all(r["taken"] <= 2 * r["size"] for r in rows)
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in ("s0", "s1", "s2")}
    assert all(r["source_size"] == sizes[r["source"]] for r in rows)
    taken = {r["source"]: r["target"] for r in rows}
    assert sum(taken.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in taken.items():
        assert sum(r["taken"] for r in rows if r["source"] == source) == pytest.approx(target, abs=1)
