"""The text operators applied to the tables of a data folder, with digests of
what they return."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.jobs.common import table
from docflow.llm import byte_pairs, copied_bytes, importance, manifest, mixing, near_duplicates, ngram_filter, passages, pseudonyms, quality, vector_groups, vector_search

RANKS = "byte_bpe_50k.tiktoken"


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without word passages that start earlier in the corpus."""
    return passages.without_repeats(table(spark, data_dir, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle=4)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's probability under a model of six sevenths of the corpus."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = ngram_filter.score(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data."""
    return pseudonyms.pseudonymize(table(spark, data_dir, "documents"), pseudonyms.session_key(spark)).select("doc_id", "text")


def copied_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without byte strings that earlier documents hold."""
    return copied_bytes.without_copies(table(spark, data_dir, "documents")).drop("kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    sized = table(spark, data_dir, "documents").withColumn("size", mixing.word_count(F.col("text")))
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded and decoded again; the rank file lies in the folder
    that TOKENIZER_DIR names."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    done = byte_pairs.tokenized(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return done.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    trusted = table(spark, data_dir, "labels").where("quality = 1")
    return quality.rate(table(spark, data_dir, "documents").select("doc_id", "text"), trusted).drop("text")


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of
    those drawn: a twentieth of the documents of 20 words or more."""
    return importance.drawn(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), percent=5).drop("n_words")


def table_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the documents, checked against a copy in which every
    third row or so has lost its capital letters."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(altered, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    rows = manifest.manifest(table(spark, data_dir, "documents"), received={"text": text})
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), manifest.folded(F.col("received_leaf"), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label that are near copies of each other."""
    return vector_groups.near_vectors(table(spark, data_dir, "embeddings"), least=0.93)
