"""The corpus pipeline's stages over small tables with odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docflow.llm import byte_pairs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: good ones, copies under other and under the same
    ids, null ids, junk and nothing; half of the good ones are labelled."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(600)]
    prose = lambda: " ".join(rng.choice(vocabulary) for _ in range(80))
    texts = [prose() for _ in range(60)]
    near = texts[0].replace(texts[0].split()[40], "changed", 1)
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, texts[0]), (101, near), (1, texts[0]), (2, texts[2]), (None, texts[3]), (None, prose()), (3, prose())]
    rows += [(200, None), (201, ""), (202, "too short"), (203, "again and again " * 60)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", None if k % 5 == 0 else "web", len(t or ""), "clash") for k, (i, t) in enumerate(rows)]
    spark.createDataFrame(docs, DOCS).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


def test_every_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == 67
    single = stages["near-duplicates"](spark, kept, folder)
    # The six rows that repeat another one's text go, whatever their ids.
    assert single.columns == docs.columns and single.count() == 62 == single.select("text").distinct().count()
    assert single.where("doc_id is null").count() + single.where("doc_id = 3").count() >= 2
    hidden = stages["personal data"](spark, single, folder)
    mixed = stages["mixing sources"](spark, hidden, folder)
    assert hidden.columns == mixed.columns == docs.columns and hidden.count() == 62
    assert {r.text for r in mixed.collect()} <= {r.text for r in hidden.collect()}


def test_the_pipeline_ends_in_tokens_of_its_texts(spark, folder):
    done = corpus_pipeline.run(spark, folder)
    assert done.count() > 60 and done.where("token_ids is null").count() == 0
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    words = {i: piece for piece, i in ranks.items()}
    for r in done.limit(5).collect():
        ids = [int.from_bytes(r.token_ids[k : k + 4], "little") for k in range(0, len(r.token_ids), 4)]
        assert b"".join(words[i] for i in ids).decode() == r.text


def test_an_empty_corpus_stays_empty(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).where(F.lit(False)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
