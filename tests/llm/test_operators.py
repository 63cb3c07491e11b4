"""Operators against brute-force versions, exact round trips and held-out accuracy."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import (arrays, language_model, merkle, mixing, packing, personal_data, quality, repeats,
                            shards, similarity_join, tokens, toxicity)
from fleetscope.llm.permutation import permute, unpermute


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("n", [1, 2, 3, 100, 4097])
def test_permutation_is_one_to_one(n):
    places = permute(np.arange(n), n, 5)
    assert sorted(places) == list(range(n))
    assert (unpermute(places, n, 5) == np.arange(n)).all()


def test_shards_hold_every_token_in_order_of_slots(spark, odd, empty):
    vocabulary = tokens.read_vocabulary()
    made = shards.write_shards(odd, vocabulary, length=64, per_shard=50)
    index = made.index.orderBy("slot").collect()
    rows = list(shards.read_sequences(made.path[len("file:"):] if made.path.startswith("file:") else made.path, 0, 50, 64))
    assert [r["slot"] for r in index] == list(range(made.sequences)) and len(rows) == made.sequences
    assert all(zlib.crc32(row[:-1].tobytes()) == r["ids_crc32"] and row[-1] == tokens.END for row, r in zip(rows, index))
    encode = tokens.encoder(vocabulary)
    assert sum(r["n_tokens"] for r in index) == sum(len(encode(r["text"] or "")) + 1 for r in odd.collect())
    assert shards.write_shards(empty, vocabulary).index.count() == 0


def test_mix_meets_targets_and_limits(odd, empty):
    sizes = mixing.source_sizes(odd)
    targets = mixing.target_sizes(sizes)
    mixed = mixing.mix_sources(odd, targets, sizes, block_words=64)
    for source, size in sizes.items():
        rows = mixed.where(F.col("source").eqNullSafe(F.lit(source))).agg(F.sum("mix_words"), F.sum(mixing.count_words())).first()
        assert (rows[0] or 0) == (rows[1] or 0) == round(targets[source]) <= 2 * size
    taken = by_id(mixed.groupBy("doc_id").agg(F.sum("mix_words").alias("n"), F.first("mix_size").alias("size")))
    assert all(r["n"] <= 2 * r["size"] for r in taken.values())
    assert mixing.mix_sources(empty, {}, {}).count() == 0


def test_targets_reshare_what_a_source_cannot_take():
    assert mixing.target_sizes({"a": 10, "b": 100, None: 100}) == {"a": 20, "b": pytest.approx(590 / 3), None: pytest.approx(295 / 3)}


def similar_by_brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    return {d: (len(sets[d]), component[d]) for d in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents_equal_brute_force(spark, odd, size, percent):
    rng = np.random.default_rng(3)
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    for k in range(100, 220):  # edited copies of a few texts, some of them short
        words = [f"w{n}" for n in range(k % 4 * 60, k % 4 * 60 + (12, 30, 80, 200)[k % 4])]
        for _ in range(int(rng.integers(0, 8))):
            words[int(rng.integers(0, len(words)))] = f"new{int(rng.integers(0, 50))}"
        rows.append((k, " ".join(words)))
    got = by_id(similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in got.items()} == similar_by_brute_force(rows, size, percent)


def test_one_of_each_group_stays(odd, empty):
    kept = similarity_join.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in odd.collect()} - {6, 7, 8, 12}
    assert similarity_join.keep_one_of_each(empty).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = {name: " ".join(f"{name}{k}" for k in range(60)) for name in "abcd"}  # made-up texts
    rows = [(1, text["a"]), (1, text["a"]), (1, text["a"]), (2, text["a"] + " more"), (2, text["b"]), (None, text["b"]),
            (None, text["c"]), (None, text["c"]), (None, text["d"]), (3, text["d"]), (4, None), (None, "")]
    kept = similarity_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    want = [(1, text["a"]), (2, text["b"]), (None, text["c"]), (3, text["d"]), (4, None), (None, "")]
    assert Counter(map(tuple, kept.collect())) == Counter(want)


def test_repeats_equal_brute_force(spark, odd, empty):
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()] + [(50, "q" + "ab" * 250), (51, "é" * 300), (52, "z" * 399)]
    texts = [(t or "").encode()[:5000] for _, t in rows]
    rows = [(d, t.decode(errors="ignore")) for (d, _), t in zip(rows, texts)]
    texts = [t.encode() for _, t in rows]
    found = Counter(t[k:k + 400] for t in texts for k in range(len(t) - 399))
    got = by_id(repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 399):
            if found[text[k:k + 400]] > 1:
                gone[k:k + 400] = True
        left = bytes(c for c, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        row = got[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), len(text) - len(left), spans)
        assert row["kept_sha256"] == hashlib.sha256(left).hexdigest()
    assert repeats.remove_repeats(empty).count() == 0


def test_packing_is_gapless_and_near_the_bound(spark, odd, empty):
    vocabulary = tokens.read_vocabulary()
    pieces = packing.tokenize_pieces(odd, vocabulary, 256, ids=True)
    packed = packing.pack_pieces(pieces, 256).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (packed["offset"] == ends - packed["length"]).all() and ends.max() <= 256
    encode = tokens.encoder(vocabulary)
    for row in odd.collect():
        own = packed[packed["doc_id"] == row["doc_id"]].sort_values("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*encode(row["text"] or "").tolist(), tokens.END]
        assert (own["length"].iloc[1:] == 256).all()
    assert packing.pack_pieces(packing.tokenize_pieces(empty, vocabulary)).count() == 0
    counts = {n: 40 for n in range(10, 1500, 3)}
    places = packing.plan_packing(counts, 2048)
    assert Counter({n: 40 for n in counts}) == sum((Counter({p.length: p.count}) for p in places), Counter())
    assert max(p.sequence + p.count for p in places) <= 1.01 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_token_ids_equal_the_tokenizer():
    import os

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs, ours = Tokenizer.from_file(path), tokens.encoder(tokens.read_vocabulary(path))
    for text in ("", "I'm  12\n\n x", "a<|endoftext|>b", "ñ ß 日本 😀", " " * 5000, "a" * 5000):
        assert ours(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_fingerprints_compare_with_edits(odd, empty):
    rows = sorted((r["doc_id"], r["text"] or "") for r in odd.collect())
    got = by_id(merkle.compare_with_edits(odd))
    for k, (doc_id, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[:len(text) - half] + rows[(k + 1) % len(rows)][1][:half]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id]["fingerprint"] == merkle.fingerprint(text)
        assert (got[doc_id]["near_edited"] == 1) == (text == edited)
    assert merkle.compare_with_edits(empty).count() == 0


def test_fingerprints_locate_edits():
    lines = [f"line {k} of a text with some words" for k in range(60)]
    old = merkle.fingerprint("\n".join(lines))
    lines[17] = "another line"
    assert merkle.changed_paragraphs(old, merkle.fingerprint("\n".join(lines))) == [17]
    assert merkle.fingerprint("a b") != merkle.fingerprint("a  b")


def test_toxicity_on_held_out_rows(spark, odd, empty):
    rng = np.random.default_rng(1)  # made-up texts in which one word marks the toxic ones
    words = [f"{a}{b}" for a in ("ta", "lo", "mi", "ren", "sou") for b in ("ker", "pan", "dil", "ost")]
    rows = [(k, " ".join([*rng.choice(words, 60), *["vilegrub"] * (k % 3 == 0), *rng.choice(words, 60)]), int(k % 3 == 0)) for k in range(600)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data, data.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(data.where("doc_id >= 400"), model).collect()
    assert all((r["score"] >= 0.7) == bool(r["toxic"]) for r in scored)
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == odd.count()
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, data.select("doc_id", "toxic"))).count() == 0


def test_quality_measures_and_order(odd, empty):
    got = by_id(quality.quality_cascade(odd, measures=quality.MEASURED))
    for row in odd.collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        figures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(got[row["doc_id"]][m] for m in quality.MEASURED) == figures
        assert got[row["doc_id"]]["kept"] == (not any(rule(quality.Measures(text.encode())) for rule in quality.RULES.values()))
    assert set(quality.cascade_order(odd)) == set(quality.RULES)
    assert quality.quality_cascade(empty).count() == 0


def test_personal_data_spans(spark, odd, empty):
    # made-up addresses and numbers
    text = "é😀 mail joe@x.example.com%a@b.c, 300.1.1.1 65.228.206.89 4012888888881881 or +1 (473) 555-8136 4111111111111111."
    data = spark.createDataFrame([(1, text)] * 3 + [(2, None)], "doc_id long, text string")
    found = personal_data.find_candidates(data)
    accepted = personal_data.accept_spans(found, personal_data.fit_spans(found))
    spans = [(personal_data.KINDS[s["kind"]], text[s["start"]:s["end"]], s["base"]) for s in by_id(accepted)[1]["candidates"]]
    assert spans == [("email", "joe@x.example.com", True), ("email", "%a@b.c", True), ("ip", "65.228.206.89", True),
                     ("card", "4012888888881881", False), ("phone", "+1 (473) 555-8136", False), ("card", "4111111111111111", False)]
    assert by_id(personal_data.redact(accepted))[1]["text"] == "é😀 mail <email><email>, 300.1.1.1 <ip> <card> or <phone> <card>."
    assert personal_data.find_candidates(odd).where(F.size("candidates") > 0).count() == 0
    none = personal_data.find_candidates(empty)
    assert personal_data.accept_spans(none, personal_data.fit_spans(none)).count() == 0


def test_language_model(spark, odd, empty):
    rng = np.random.default_rng(2)  # made-up sentences: each word tells the next
    rows = [(k, " ".join(f"w{(int(a) + j) % 50}" for j in range(30))) for k, a in enumerate(rng.integers(0, 50, 300))]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.fit_language_model(data.where("doc_id < 200"))
    counts = Counter(w for k, t in rows if k < 200 for w in [*t.split(), None])
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts))
    for r in language_model.score_texts(data.where("doc_id >= 200"), model).collect():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*r["text"].split(), None])
        assert r["base_score"] == pytest.approx(base) and r["score"] > r["base_score"] / 2
        assert r["n_tokens"] == r["n_known"] == 31
    assert language_model.score_texts(odd, model).where("score < 0").count() == odd.count()
    nothing = language_model.fit_language_model(empty)
    assert language_model.score_texts(odd, nothing).count() == odd.count()


def kneser_ney_by_brute_force(texts):
    """Log10 probability of a text under an interpolated modified Kneser-Ney model over three words."""
    runs = [Counter(), Counter(), Counter()]
    for words in ([None, *t.split(), None] for t in texts):
        runs[2].update(zip(words, words[1:], words[2:]))
        runs[1].update([(None, words[1])])
    runs[1].update(t[1:] for t in runs[2])
    runs[0].update((w,) for _, w in {*runs[1]})
    discounts = [[0, *language_model._discounts([sum(c == k for c in r.values()) for k in (1, 2, 3, 4)])] for r in runs]

    def chance(run):
        if not run:
            return 1 / (len(runs[0]) + 1)
        counts, by = runs[len(run) - 1], discounts[len(run) - 1]
        after = [c for r, c in counts.items() if r[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        kept = sum(by[min(c, 3)] for c in after)
        return (counts[run] - by[min(counts[run], 3)] + kept * chance(run[1:])) / sum(after)

    def score(text):
        words = [None, *text.split(), None]
        return sum(math.log10(chance(tuple(words[max(k - 2, 0):k + 1]))) for k in range(1, len(words)))
    return score


def test_language_model_equals_brute_force(spark):
    rng = np.random.default_rng(4)  # made-up texts, some without words, and one word in most pairs
    texts = [" ".join("the" if a < 4 else f"w{int(a * a) // 9}" for a in rng.integers(0, 16, n)) for n in rng.integers(0, 30, 90)]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.fit_language_model(data.where("doc_id < 60"))
    want = kneser_ney_by_brute_force(texts[:60])
    got = by_id(language_model.score_texts(data, model))
    assert [got[k]["score"] for k in range(90)] == pytest.approx([want(t) for t in texts])


def test_a_mix_takes_whole_texts_as_they_are(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_slice_words", lambda text, *rest: text.where(text.isna(), "cut"))
    docs = spark.createDataFrame([(k, f"text  {k}\n", "web") for k in range(20)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"web": 40.0}, {"web": 40})
    assert {(r.doc_id, r.text) for r in mixed.collect()} == {(k, f"text  {k}\n") for k in range(20)}


def test_a_mix_hands_on_only_the_words_of_a_stretch(spark, monkeypatch):
    text = "\t" + " \n".join(f"w{k}" for k in range(95)) + " "
    docs = spark.createDataFrame([(1, text, "web")], "doc_id long, text string, source string")
    taken = {r.text for r in mixing.mix_sources(docs, {"web": 95.0}, {"web": 95}, block_words=10).collect()}
    assert taken == {" \n".join(f"w{k}" for k in range(a, min(a + 10, 95))) for a in range(0, 95, 10)}
    monkeypatch.setattr(mixing, "_slice_words", lambda text, *rest: text)
    uncut = mixing.mix_sources(docs, {"web": 93.0}, {"web": 95}, block_words=10).collect()
    assert max(len(r.text.split()) for r in uncut) == 10


def test_a_mix_moves_texts_only_once(spark):
    docs = spark.createDataFrame([(k, f"text {k}", "web") for k in range(20)], "doc_id long, text string, source string")
    plan = mixing.mix_sources(docs, {"web": 40.0}, {"web": 40})._jdf.queryExecution().executedPlan().toString()
    moved_by = {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)}
    assert moved_by == {"_source, _bucket", "_source"}  # the latter moves sums only


def test_similar_documents_have_one_stored_sketch_each(spark, monkeypatch):
    stored = {}
    write = similarity_join.write_lookup
    monkeypatch.setattr(similarity_join, "write_lookup", lambda rows, path: (stored.update({path.split("/")[-1]: rows}), write(rows, path)))
    words = [f"w{k}" for k in range(200)]
    docs = spark.createDataFrame([(k, " ".join([*words, f"end{k}"])) for k in range(12)], "doc_id long, text string")
    assert {r.component_id for r in similarity_join.similar_documents(docs).collect()} == {0}
    assert not {"shared", "sketches"} & stored.keys()
    sketches = stored["nodes"].collect()
    assert sorted(r.id for r in sketches) == [*range(12)] and {len(r.value) for r in sketches} == {8 + similarity_join.SKETCH_BYTES}


def test_rows_are_held_in_small_batches():
    batch = pa.RecordBatch.from_pydict({"id": [*range(10)]})
    parts = [*arrays.slices(iter([batch, batch.slice(0, 0)]), rows=4)]
    assert [len(p) for p in parts] == [4, 4, 2] and pa.Table.from_batches(parts).column("id").to_pylist() == [*range(10)]
