"""Upsert by id against a brute-force latest-version pick."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docflow.jobs import collections


def test_the_job_keeps_the_latest_version_of_every_id(spark, sf001):
    result = collections.upsert_collection_by_id(spark, sf001)
    assert result.count() == result.select("_id").distinct().count()
    from docflow.jobs.common import store

    docs = store(spark, sf001).collection("shop", "orders", carry=("synced_at",)).read(spark)
    latest = docs.groupBy("_id").agg(F.max("_store_synced_at").alias("synced_at"))
    assert sorted(tuple(r) for r in result.select("_id", "synced_at").collect()) == sorted(
        tuple(r) for r in latest.collect()
    )
