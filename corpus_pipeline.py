"""From raw documents to packed training sequences, one written table after each stage.

Every stage but the last returns the columns of its documents, whatever their
names.  A null text counts as empty, so the quality rules drop it.  Repeated
rows are judged alike; the near-copy stage keeps one of them.  An empty table
passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picforge.llm import divergence, packing, randomness, shingle_join, toxicity
from picforge.llm.tables import read, renamed, written


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and garbled documents."""
    plain, as_before = renamed(docs, ["text", "lang", "source"])
    judged = divergence.with_quality(plain, divergence.language_references(plain))
    return as_before(judged.where("kept"))


def toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents; the lexicon is learned from the labelled ones that are left."""
    labels = toxicity.training_labels(read(spark, tables_dir, "labels"),
                                      ~toxicity.held_out(F.col("doc_id")))
    plain, as_before = renamed(docs, ["doc_id", "text"])
    scored = toxicity.with_toxicity(plain, toxicity.learn_lexicon(plain, labels))
    return as_before(scored.where(F.col("score") < toxicity.THRESHOLD))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents that share four fifths of their five-word shingles."""
    plain, as_before = renamed(docs, ["doc_id", "text"])
    return as_before(shingle_join.without_near_copies(plain))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    plain, as_before = renamed(docs, ["text", "n_chars"])
    found = randomness.with_secret_spans(plain)
    return as_before(found.withColumn("text", randomness.redacted(F.col("text"), F.col("spans")))
                     .withColumn("n_chars", F.length("text").cast("long")))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the texts and place their pieces into sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, packing.tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_best_fit(pieces)


STAGES = [("quality rules", quality), ("toxicity", toxic), ("near copies", near_copies),
          ("secrets", secrets), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it has written."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
