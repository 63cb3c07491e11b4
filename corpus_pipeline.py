"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays, personal data is replaced by
its kind, sources are mixed to target sizes, and the mix is packed into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import mixing, packing, personal_data, similarity_join, tokens, toxicity
from fleetscope.session import materialize

TOXIC = 0.7  # documents that score this or more go


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score every document with a classifier fitted on the labels, and drop the toxic ones."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, "_score").where(F.col("_score") < TOXIC).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word runs are 80 % alike."""
    return similarity_join.keep_one_of_each(docs, size=5, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = materialize(personal_data.find_candidates(docs, "_spans"), "personal-data")
    classifier = personal_data.fit_spans(found, "_spans")
    redacted = personal_data.redact(personal_data.accept_spans(found, classifier, "_spans"), "_spans")
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources; a document comes as often, and as far, as the mix takes it."""
    sizes = mixing.source_sizes(docs)
    mixed = mixing.mix_sources(docs, mixing.target_sizes(sizes), sizes)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a sequence of 2,048 tokens."""
    pieces = packing.tokenize_pieces(docs, tokens.read_vocabulary())
    return packing.pack_pieces(materialize(pieces, "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
