"""Each operator applied to the tables of a folder, with the settings meant for production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import (language_model, merkle, mixing, packing, periodic, personal_data, phrases, quality, quality_rules,
               repeats, shards, similarity_join, tokens, toxicity)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _fold(n: int) -> Column:
    """A document's fold from 0 to n-1, by a checksum of its id; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def training_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as shuffled token sequences; a row for each sequence, with its place and documents."""
    return shards.write_shards(documents(spark, base_dir), tokens.read_vocabulary()).index


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all sources to target sizes; a row for each document with the words that the mix takes of it."""
    docs = documents(spark, base_dir).select("doc_id", "text", "source")
    sizes = mixing.source_sizes(docs)
    targets = mixing.target_sizes(sizes)
    mixed = mixing.mix_sources(docs, targets, sizes, unused=True)
    rows = [(s, sizes[s], float(targets[s])) for s in sizes]
    by_source = spark.createDataFrame(rows, "name string, source_size long, target double")
    taken = mixed.groupBy("mix_row", "doc_id", "source").agg(F.first("mix_size").alias("size"), F.sum("mix_words").alias("taken"))
    return (taken.join(by_source, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; a row for each piece with its place."""
    pieces = packing.tokenize_pieces(documents(spark, base_dir), tokens.read_vocabulary())
    return packing.pack_pieces(materialize(pieces, "pieces"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint all documents and edited copies, and compare them."""
    return merkle.compare_with_edits(documents(spark, base_dir))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model that leaves out a third of the labels."""
    docs, held_out = documents(spark, base_dir).select("doc_id", "text"), _fold(3) == 1
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all documents by the quality cascade, with the figures behind its first rules."""
    judged = quality.quality_cascade(documents(spark, base_dir), measures=quality.MEASURED)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality.MEASURED, failed.alias("base_failed"), "kept")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a language model that leaves out a seventh of them."""
    docs, held_out = documents(spark, base_dir).select("doc_id", "text"), _fold(7) == 2
    model = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find personal data in all documents; a row for each, with counts and digests of its spans."""
    found = materialize(personal_data.find_candidates(documents(spark, base_dir)).select("doc_id", "candidates"), "personal-data")
    spans = personal_data.accept_spans(found, personal_data.fit_spans(found))
    kinds = F.array(*(F.lit(k) for k in personal_data.KINDS))
    written = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("candidates", lambda s: s["base"])

    def count(kind: str) -> Column:
        number = personal_data.KINDS.index(kind)
        return F.size(F.filter(base, lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("candidates")).alias("spans"))


def similar_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose sets of three-word runs are 90 % alike."""
    return similarity_join.similar_documents(documents(spark, base_dir), size=3, percent=90)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove every 400-byte passage that occurs elsewhere too from all documents."""
    return repeats.remove_repeats(documents(spark, base_dir)).drop("kept")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for quality with a model that leaves out a fifth of the labels."""
    docs, held_out = documents(spark, base_dir).select("doc_id", "text"), _fold(5) == 0
    model = quality_rules.fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out))
    return quality_rules.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Find periodic runs of words; a row for each document with its longest run and digests of all runs
    and of the text in which only the first period of each is left."""
    found = periodic.collapse_runs(periodic.find_runs(docs.select("doc_id", "text")))
    longest = F.col("longest")
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "collapsed", "runs", F.array_min(ranked)["run"].alias("longest"), F.array_join(lines, "").alias("lines")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest["start"].alias("start"), longest["length"].alias("length"),
        longest["period"].alias("period"), F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best, over all documents."""
    return phrases.mine_phrases(documents(spark, base_dir))
