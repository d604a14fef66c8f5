"""Profiles of a document store dump, for sizing and cleaning extracts.

Every profile is one or two aggregations.  Per-document work (parsing the
body) happens once per row in a pandas UDF; grouping happens in Spark with
partial aggregation on the map side, so a collection holding a large share
of the rows adds no more shuffle volume than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions import documents as D

KEYS = ["database", "collection"]


def collection_sizes(store) -> DataFrame:
    """Per (database, collection): rows, distinct ids, JSON-object documents,
    total UTF-8 bytes of the bodies and the first and last sync time."""
    frame = store.parsing()
    return frame.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("doc_id").alias("distinct_ids"),
        F.sum(D.is_document(F.col(store.body)).cast("bigint")).alias("documents"),
        F.sum(F.octet_length(store.body)).cast("bigint").alias("body_bytes"),
        F.min("synced_at").alias("first_synced"),
        F.max("synced_at").alias("last_synced"),
    )


def _top_level(store) -> DataFrame:
    return store.parsing().select(*KEYS, F.explode(D.top_level_kinds(F.col(store.body))).alias("f")).select(
        *KEYS, F.col("f.field").alias("field"), F.col("f.kind").alias("kind")
    )


def field_presence(store) -> DataFrame:
    """Per (database, collection, top-level key): documents having the key
    and, of those, documents where it is JSON null."""
    return _top_level(store).groupBy(*KEYS, "field").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum((F.col("kind") == "null").cast("bigint")).alias("nulls"),
    )


def field_type_conflicts(store) -> DataFrame:
    """Top-level keys whose non-null values have two or more JSON kinds
    within a collection, with the kinds and the documents holding a value."""
    values = _top_level(store).where(F.col("kind") != "null")
    grouped = values.groupBy(*KEYS, "field").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.count(F.lit(1)).alias("documents"),
    )
    return grouped.where(F.size("kinds") >= 2)


def duplicate_ids(store) -> DataFrame:
    """Ids occurring in more than one row of a collection: rows, distinct
    bodies and exact repeats (rows minus distinct whole rows)."""
    frame = store.frame
    ids = KEYS + ["doc_id"]
    # Only ids that occur again have their whole rows compared; exact copies are
    # collapsed before the shuffle.
    again = frame.groupBy(*ids).count().where("count > 1")
    frame = frame.join(again.select(*ids), ids, "left_semi").select(*frame.columns)
    whole = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = whole.groupBy(*ids).agg(
        F.sum("_copies").alias("rows"),
        F.countDistinct(store.body).alias("distinct_bodies"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_id.where(F.col("rows") > 1).select(
        *ids, "rows", "distinct_bodies", (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats")
    )


def latest_versions(store) -> DataFrame:
    """One row per (database, collection, doc_id): the greatest synced_at,
    then the greatest body in code-point order, then modified_at, size_bytes
    and shard, nulls lowest.  A max over a struct is combined map-side, so
    an id with many versions costs no more than one with few."""
    frame = store.frame
    order = ["synced_at", store.body, "modified_at", "size_bytes", "shard"]
    best = frame.groupBy(*KEYS, "doc_id").agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(
        "doc_id", *KEYS, *[F.col(f"_best.{c}").alias(c) for c in (store.body, "synced_at", "modified_at", "size_bytes", "shard")]
    )


def registry_coverage(registry: DataFrame, store) -> DataFrame:
    """Per (database, collection) in the registry or the store: whether it
    is registered and its rows in the store (0 when none)."""
    registered = registry.select(*KEYS).distinct().withColumn("registered", F.lit(True))
    present = store.frame.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"))
    joined = registered.join(present, KEYS, "full_outer")
    return joined.select(
        *KEYS,
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


KEY_SKEW_COLUMNS = (
    "database string, collection string, partition_by array<string>, documents bigint, "
    "key_values bigint, largest_key_rows bigint, largest_share double"
)


def partition_key_skew(registry: DataFrame, store) -> DataFrame:
    """Per registered collection with partition keys: its documents, the
    number of distinct key values, and the documents holding the largest key
    value with their share.  Hash-partitioning by those keys puts every
    document of a key value into one partition, so a large share warns that
    round-robin is the better layout for that collection.

    A key value is the list of the keys' texts (as document_leaf_values
    writes them); documents lacking a key, or holding null, share the null
    text for it.  Counting is one aggregation per key value, combined on the
    map side, so a value held by a third of the documents adds one row per
    task to the shuffle.
    """
    keyed = registry.where(F.size("partition_by") > 0).select(*KEYS, "partition_by").distinct()
    # The distinct key lists come from the registry, a small table of metadata.
    key_lists = [list(r[0]) for r in keyed.select("partition_by").distinct().collect()]
    if not key_lists:
        return registry.sparkSession.createDataFrame([], KEY_SKEW_COLUMNS)
    names = sorted({n for keys in key_lists for n in keys})
    # Only keyed collections are parsed: the join comes before any Python work.
    docs = store.parsing(store.frame.join(keyed, KEYS)).where(D.is_document(F.col(store.body)))
    picked = docs.withColumn("_picked", D.pick_fields(F.col(store.body), names))
    key_value = None
    for keys in key_lists:
        value = F.array(*[F.col("_picked").getField(n).getField("text") for n in keys])
        matches = F.col("partition_by") == F.array(*[F.lit(n) for n in keys])
        key_value = F.when(matches, value) if key_value is None else key_value.when(matches, value)
    per_value = picked.groupBy(*KEYS, "partition_by", key_value.alias("key_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_value.groupBy(*KEYS, "partition_by").agg(
        F.sum("rows").cast("bigint").alias("documents"),
        F.count(F.lit(1)).cast("bigint").alias("key_values"),
        F.max("rows").cast("bigint").alias("largest_key_rows"),
    ).withColumn("largest_share", F.col("largest_key_rows") / F.col("documents"))
