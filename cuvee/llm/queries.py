"""The document operators as queries of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import (collocations, exact_dedup, licenses, merkle, packing, parity_join, quality_model, quality_rules,
                       sentencepiece_lattice, simhash, substring_dedup, toxicity, url_rules)

WORD = r"[^\x20\x09-\x0D]+"
# Hosts and paths whose verdict is settled.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def n_words(text: str = "text"):
    """Words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the limits and lie near their group's centre."""
    return quality_rules.quality_verdicts(_table(spark, data_dir, "documents"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents"))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeats of earlier ones."""
    return substring_dedup.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the training sequences; equal texts are one
    cluster."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(docs.select("doc_id", n_words().alias("n_words"), "source",
                                    F.xxhash64("text").alias("cluster")))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in each document."""
    return licenses.license_matches(_table(spark, data_dir, "documents"))


def _fold(folds: int):
    """A document's cross-validation fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    labels = _table(spark, data_dir, "labels").filter(_fold(5) != 0)
    scores = quality_model.quality_scores(_table(spark, data_dir, "documents"),
                                          labels.select("doc_id", F.col("quality").alias("good")))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    labels = _table(spark, data_dir, "labels").filter(_fold(3) != 1)
    scores = toxicity.toxicity_scores(_table(spark, data_dir, "documents"), labels.select("doc_id", "toxic"))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed and mined rules."""
    return url_rules.url_verdicts(_table(spark, data_dir, "pages"), URL_RULES)


def tokenize(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to.  The model is
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_lattice.encode(_table(spark, data_dir, "documents"), model_file)
    return sentencepiece_lattice.decode(encoded, model_file)


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's leaf and proof in the manifest of the corpus."""
    return merkle.merkle_manifest(_table(spark, data_dir, "documents"))


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of documents that share most of their shingles."""
    return parity_join.jaccard_groups(_table(spark, data_dir, "documents"))
