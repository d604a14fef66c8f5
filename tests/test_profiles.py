"""Store profiles against brute force over the odd tables and sf0.01."""

from __future__ import annotations

import collections
import os

import pytest

from docflow.jobs import collections as collection_jobs
from docflow.jobs import profiles
from tests.oracle import assert_same
from tests.test_jobs import _independent_schema, _loads

WRAPPERS = {"$oid": "oid", "$date": "date", "$numberDecimal": "decimal", "$numberLong": "long"}


def kind(value) -> str:
    """The JSON kind of a value as the test's own reader gives it."""
    if isinstance(value, tuple):
        return "integer" if value[0] == "int" else "number"
    if isinstance(value, dict):
        return WRAPPERS.get(next(iter(value)), "object") if len(value) == 1 else "object"
    return {bool: "boolean", str: "string", list: "array"}[type(value)]


def is_json(body) -> bool:
    """Whether a body that isn't an object is JSON at all."""
    return _loads(body) is not None or body.strip(" \t\n\r") == "null"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def dump_rows(spark, folder):
    return spark.read.parquet(os.path.join(folder, "doc_store.parquet")).collect()


def test_collection_sizes(spark, folder):
    want = collections.defaultdict(lambda: [0, set(), 0, 0, None, None])
    for r in dump_rows(spark, folder):
        w = want[(r["database"], r["collection"])]
        w[0] += 1
        w[1].add(r["doc_id"])
        w[2] += isinstance(_loads(r["body"]), dict)
        w[3] += len(r["body"].encode("utf-8"))
        w[4] = r["synced_at"] if w[4] is None else min(w[4], r["synced_at"])
        w[5] = r["synced_at"] if w[5] is None else max(w[5], r["synced_at"])
    got = {(r[0], r[1]): tuple(r[2:]) for r in profiles.collection_size_stats(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3], v[4], v[5]) for k, v in want.items()}


def test_field_presence_and_conflicts(spark, folder):
    presence = collections.Counter()
    nulls = collections.Counter()
    kinds = collections.defaultdict(set)
    valued = collections.Counter()
    for r in dump_rows(spark, folder):
        doc = _loads(r["body"])
        for key, value in doc.items() if isinstance(doc, dict) else ():
            k = (r["database"], r["collection"], key)
            presence[k] += 1
            if value is None:
                nulls[k] += 1
            else:
                kinds[k].add(kind(value))
                valued[k] += 1
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in profiles.field_presence_profile(spark, folder).collect()}
    assert got == {k: (n, nulls[k]) for k, n in presence.items()}
    conflicts = {(r[0], r[1], r[2]): (list(r[3]), r[4]) for r in profiles.field_type_conflicts(spark, folder).collect()}
    assert conflicts == {k: (sorted(v), valued[k]) for k, v in kinds.items() if len(v) >= 2}


def test_quarantine_plus_documents_is_the_whole_dump(spark, folder):
    rows = dump_rows(spark, folder)
    quarantined = collection_jobs.quarantine_malformed_documents(spark, folder).collect()
    want = sorted(
        (r["doc_id"], r["body"], "not_object" if is_json(r["body"]) else "unparseable")
        for r in rows
        if not isinstance(_loads(r["body"]), dict)
    )
    assert sorted((r["doc_id"], r["body"], r["reason"]) for r in quarantined) == want


@pytest.mark.parametrize(
    "job,sql",
    [
        (profiles.duplicate_document_ids, profiles.DUPLICATE_IDS_SQL),
        (profiles.latest_document_versions, profiles.LATEST_VERSIONS_SQL),
        (profiles.collection_registry_coverage, profiles.REGISTRY_COVERAGE_SQL),
    ],
    ids=["duplicates", "latest", "coverage"],
)
def test_profiles_match_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_inferred_schema_of_orders(spark, folder):
    bodies = [r["body"] for r in dump_rows(spark, folder) if (r["database"], r["collection"]) == ("shop", "orders")]
    got = {r["field"]: (r["data_type"], r["documents"]) for r in collection_jobs.infer_collection_schema(spark, folder).collect()}
    assert got == _independent_schema(bodies)
