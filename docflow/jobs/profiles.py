"""Jobs that profile the document store dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.jobs.common import JSON_OBJECT_BODY_SQL, store, table
from docflow.plans import profiling


def collection_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size up every collection before choosing partition counts and keys."""
    return profiling.collection_sizes(store(spark, data_dir))


def field_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-level field is present, and null, per collection."""
    return profiling.field_presence(store(spark, data_dir))


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields holding more than one JSON kind within a collection."""
    return profiling.field_type_conflicts(store(spark, data_dir))


def duplicate_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document ids occurring more than once, copies told from versions."""
    return profiling.duplicate_ids(store(spark, data_dir))


def latest_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest exported version of every document."""
    return profiling.latest_versions(store(spark, data_dir))


def collection_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered collections against those present in the store."""
    return profiling.registry_coverage(table(spark, data_dir, "coll_registry"), store(spark, data_dir))


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each keyed collection its largest partition key value
    holds, before choosing hash or round-robin layouts."""
    return profiling.partition_key_skew(table(spark, data_dir, "coll_registry"), store(spark, data_dir))


# Reference SQL (DuckDB over the same tables) for the profiles it can state.
REGISTRY_COVERAGE_SQL = """
SELECT COALESCE(r.database, s.database) AS database,
       COALESCE(r.collection, s.collection) AS collection,
       r.database IS NOT NULL AS registered,
       COALESCE(s.rows, 0) AS rows
FROM (SELECT DISTINCT database, collection FROM coll_registry) r
FULL OUTER JOIN (SELECT database, collection, COUNT(*) AS rows FROM doc_store GROUP BY ALL) s
  ON r.database = s.database AND r.collection = s.collection
"""

DUPLICATE_IDS_SQL = """
SELECT database, collection, doc_id,
       SUM(copies)::BIGINT AS rows,
       COUNT(DISTINCT body) AS distinct_bodies,
       (SUM(copies) - COUNT(*))::BIGINT AS exact_repeats
FROM (SELECT database, collection, doc_id, body, synced_at, modified_at, size_bytes, shard, COUNT(*) AS copies
      FROM doc_store GROUP BY ALL) g
GROUP BY database, collection, doc_id
HAVING SUM(copies) > 1
"""

LATEST_VERSIONS_SQL = """
SELECT doc_id, database, collection, body, synced_at, modified_at, size_bytes, shard
FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY database, collection, doc_id
      ORDER BY synced_at DESC, body DESC, modified_at DESC NULLS LAST,
               size_bytes DESC NULLS LAST, shard DESC NULLS LAST) AS rn
  FROM doc_store)
WHERE rn = 1
"""

COLLECTION_SIZES_SQL = f"""
SELECT database, collection, COUNT(*) AS rows, COUNT(DISTINCT doc_id) AS distinct_ids,
       COUNT(*) FILTER (WHERE {JSON_OBJECT_BODY_SQL}) AS documents,
       SUM(octet_length(encode(body)))::BIGINT AS body_bytes,
       MIN(synced_at) AS first_synced, MAX(synced_at) AS last_synced
FROM doc_store GROUP BY database, collection
"""

# Keys are looked up by JSON pointer (with '~' and '/' escaped), so dots and
# other characters stay part of the name; a repeated key counts once.
FIELD_PRESENCE_SQL = f"""
WITH docs AS (
  SELECT database, collection, body, unnest(list_distinct(json_keys(body))) AS field
  FROM doc_store WHERE {JSON_OBJECT_BODY_SQL}
)
SELECT database, collection, field, COUNT(*) AS documents,
       COUNT(*) FILTER (WHERE json_type(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')) = 'NULL') AS nulls
FROM docs GROUP BY database, collection, field
"""

# The kind of each non-null top-level value.  DuckDB reads integers beyond
# 64 bits as doubles, which would count them as numbers; the tables hold none.
FIELD_TYPE_CONFLICTS_SQL = f"""
WITH docs AS (
  SELECT database, collection, body, unnest(list_distinct(json_keys(body))) AS field
  FROM doc_store WHERE {JSON_OBJECT_BODY_SQL}
), vals AS (
  SELECT database, collection, field,
         json_extract(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS v
  FROM docs
), kinds AS (
  SELECT database, collection, field,
         CASE json_type(v)
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN CASE
               WHEN json_keys(v) = ['$oid'] THEN 'oid'
               WHEN json_keys(v) = ['$date'] THEN 'date'
               WHEN json_keys(v) = ['$numberDecimal'] THEN 'decimal'
               WHEN json_keys(v) = ['$numberLong'] THEN 'long'
               ELSE 'object' END
           WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer'
           ELSE 'number' END AS kind
  FROM vals WHERE json_type(v) <> 'NULL'
)
SELECT database, collection, field, list_sort(list_distinct(list(kind))) AS kinds, COUNT(*) AS documents
FROM kinds GROUP BY database, collection, field
HAVING COUNT(DISTINCT kind) >= 2
"""
