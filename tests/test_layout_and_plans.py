"""Partition layouts and the shape of the physical plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docflow.functions import documents as D
from docflow.jobs import collections, profiles
from docflow.operators.layout import distribute
from docflow.sources.docstore import DocumentStore


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def dump(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "doc_store.parquet"))


def test_keep_layout_adds_no_exchange(spark, sf001):
    df = dump(spark, sf001)
    kept = distribute(df)
    assert kept is df
    assert "Exchange" not in plan_text(kept)


def test_round_robin_gives_exactly_n_balanced_partitions(spark, sf001):
    df = dump(spark, sf001)
    spread = distribute(df, num_partitions=8)
    assert spread.rdd.getNumPartitions() == 8
    counts = [r["n"] for r in spread.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(counts) == df.count()
    assert max(counts) - min(counts) <= 2 * df.rdd.getNumPartitions()


def test_hash_by_key_keeps_each_key_in_one_partition(spark, sf001):
    df = dump(spark, sf001)
    for laid_out in (distribute(df, partition_by=["database", "collection"]), distribute(df, 16, ["database", "collection"])):
        per_key = laid_out.withColumn("p", F.spark_partition_id()).groupBy("database", "collection").agg(
            F.countDistinct("p").alias("parts")
        )
        assert {r["parts"] for r in per_key.collect()} == {1}
    assert distribute(df, 16, ["database", "collection"]).rdd.getNumPartitions() == 16


def test_collection_filters_reach_the_parquet_scan(spark, sf001):
    store = DocumentStore(dump(spark, sf001))
    plan = plan_text(store.scan("shop", "orders").select("doc_id", "body"))
    assert "EqualTo(database,shop)" in plan and "EqualTo(collection,orders)" in plan
    assert "ReadSchema: struct<doc_id:string,database:string,collection:string,body:string>" in plan


def test_python_work_is_arrow_batched(spark, sf001):
    for df in (
        collections.infer_collection_schema(spark, sf001),
        collections.document_leaf_values(spark, sf001),
        profiles.field_presence_profile(spark, sf001),
        collections.extract_with_declared_schema(spark, sf001),
    ):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan
        assert "ArrowEvalPython" in plan


def test_latest_versions_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = plan_text(profiles.latest_document_versions(spark, sf001))
    assert "partial_max" in plan


def test_each_body_is_parsed_once_for_inference_and_once_for_reading(spark):
    # Made-up documents, more than are in hand at a time, and a body that is none.
    rows = [("d", "c", f'{{"n": {k}, "gone": {str(k % 2 == 1).lower()}}}') for k in range(600)] + [("d", "c", "[1]")]
    store = DocumentStore(spark.createDataFrame(rows, "database string, collection string, body string").coalesce(1))
    source = store.collection("d", "c", options={"filter": '{"gone": {"$ne": true}}'})
    kept = source.read(spark)
    assert plan_text(kept).count("ArrowEvalPython") == 1
    assert sorted(r.n for r in kept.collect()) == list(range(0, 600, 2))
    assert store.infer_all()["d", "c"][0] == 600


def test_splitting_a_field_gives_a_row_for_each_document(spark):
    # Made-up bodies.
    bodies = spark.createDataFrame([('{"a": 1.50, "b": 2}',), ('{"b": 3}',), ("[4]",), ("{",), (None,)], "body string")
    parts = bodies.select(D.split_field(F.col("body"), "a").alias("p"))
    assert plan_text(parts).count("ArrowEvalPython") == 1
    assert [(r.p.value, r.p.rest) for r in parts.collect()] == [("1.50", '{"b":2}'), (None, '{"b":3}')]
