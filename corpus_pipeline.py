"""From raw documents to training tokens, in five stages.

Quality rules drop bad documents, one document of each group of near-duplicates
stays, personal data become pseudonyms, the sources are mixed to their target
weights, and the texts are encoded. Each stage works on all that the one before
kept; its result is written to the shared checkpoint folder and read again. Empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.jobs.common import table
from docflow.llm import byte_pairs, mixing, near_duplicates, pseudonyms, quality
from docflow.llm.queries import RANKS
from docflow.llm.tables import settled

ROW = "_row"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; labelled good ones are trusted.
    Those without text go; repeated rows are judged alike."""
    trusted = table(spark, data_dir, "labels").where("quality = 1")
    # Whole rows go along, as the rules' own columns may have the same names.
    rated = quality.rate(docs.select("doc_id", "text", F.struct("*").alias("document")), trusted)
    return rated.where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates. Rows are told apart by their
    number, so ids may repeat or be null; rows without words all stay."""
    numbered = settled(docs.withColumn(ROW, F.monotonically_increasing_id()))
    found = near_duplicates.near_duplicates(numbered.select(F.col(ROW).alias("doc_id"), "text"))
    gone = settled(found.where(~F.col("kept")).select(F.col("doc_id").alias(ROW)))
    return numbered.join(gone, ROW, "left_anti").select(docs.columns)


def hide_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data; all rows stay."""
    return pseudonyms.pseudonymize(docs, pseudonyms.session_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. Rows without a
    source are a source of their own; those without words take no part."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, which decode to the text again; a null
    text has none."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return byte_pairs.tokenized(docs, ranks).drop("decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", hide_people),
    ("mixing sources", mix_sources),
    ("byte pairs", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir))
    return docs
