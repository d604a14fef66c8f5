"""Jobs that extract collections of the document store dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow import session
from docflow.errors import StageError
from docflow.functions import documents as D
from docflow.jobs.common import JSON_OBJECT_BODY_SQL, store, table, view_name
from docflow.operators import views
from docflow.operators.extract import extract
from docflow.operators.load import load
from docflow.operators.upsert import latest_per_key
from docflow.plans import export
from docflow.sources.collection import Collection

# The collection most jobs below work on, and its declared schema.
DATABASE = "shop"
COLLECTION = "orders"
ORDERS_SCHEMA = "orders_v3"


def _schema_view(spark: SparkSession, data_dir: str) -> str:
    view = view_name("schema_columns")
    views.publish(table(spark, data_dir, "schema_columns"), view)
    return view


def _registry_row(spark, data_dir, database, collection):
    rows = (
        table(spark, data_dir, "coll_registry")
        .where((F.col("database") == database) & (F.col("collection") == collection))
        .limit(1)
        .collect()
    )
    return rows[0] if rows else None


def extract_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop.orders into a view with inferred columns, using the
    registry's declared schema, layout and persist flag, and show it cell by
    cell: one row per document and column with the value as JSON."""
    reg = _registry_row(spark, data_dir, DATABASE, COLLECTION)
    source = store(spark, data_dir).collection(DATABASE, COLLECTION, options=dict(reg["read_options"] or {}), carry=("doc_id",))
    result = extract(
        spark,
        source,
        view=view_name("shop_orders"),
        schema_view=_schema_view(spark, data_dir),
        schema_name=reg["schema_name"],
        num_partitions=reg["num_partitions"],
        partition_by=list(reg["partition_by"] or []),
        persist=bool(reg["persist"]),
    )
    df = result.df
    fields = [f for f in df.schema.fields if f.name != "_store_doc_id"]
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("field"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                D.json_text(F.col(f"`{f.name}`")).alias("value_json"),
            )
            for f in fields
        ]
    )
    return df.select(F.col("_store_doc_id").alias("doc_id"), F.explode(cells).alias("c")).select("doc_id", "c.*")


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shop.orders exactly as stored, passing the registry's read
    options to the source unchanged."""
    reg = _registry_row(spark, data_dir, DATABASE, COLLECTION)
    dump = f"{data_dir.rstrip('/')}/doc_store.parquet"
    from docflow.sources.docstore import DocumentStore

    opened = DocumentStore.read(spark, dump, options=dict(reg["read_options"] or {}))
    return opened.scan(DATABASE, COLLECTION).select("doc_id", "body")


def infer_collection_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and document counts inferred from every document
    of shop.orders."""
    dump = store(spark, data_dir)
    rows = dump.parsing(dump.scan(DATABASE, COLLECTION))
    return D.inferred_fields(rows, "body", keys=["database", "collection"]).select(
        "database", "collection", "field", "data_type", "documents"
    )


def sampled_schema_inference(spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 17) -> DataFrame:
    """Column types of shop.orders inferred from a fixed-seed sample of its
    rows, to spare a full scan; documents counts the sampled documents."""
    dump = store(spark, data_dir)
    rows = dump.parsing(dump.scan(DATABASE, COLLECTION).sample(fraction=fraction, seed=seed))
    return D.inferred_fields(rows, "body", keys=["database", "collection"]).select(
        "database", "collection", "field", "data_type", "documents", F.lit(fraction).alias("sampling_ratio")
    )


def empty_collection_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archive.orders_2019, which has no documents, with declared
    schema orders_v3 and the registry's layout: zero rows of the declared
    columns, published as a view."""
    reg = _registry_row(spark, data_dir, "archive", "orders_2019")
    result = extract(
        spark,
        store(spark, data_dir).collection("archive", "orders_2019"),
        view=view_name("archive_orders_2019"),
        schema_view=_schema_view(spark, data_dir),
        schema_name=ORDERS_SCHEMA,
        num_partitions=reg["num_partitions"] if reg else None,
        partition_by=["status"],
        persist=bool(reg["persist"]) if reg else False,
    )
    assert result.stats["records"] == 0
    return result.df


def missing_collection_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract local.none, which exists nowhere, without a declared schema:
    the extract fails with the zero-columns error and publishes nothing."""
    view = view_name("missing")
    failed, records = False, None
    try:
        extract(spark, store(spark, data_dir).collection("local", "none"), view=view)
    except StageError as exc:
        failed = True
        records = exc.stats.get("records")
    published = views.view_exists(spark, view)
    return spark.createDataFrame([(failed, published, records)], "failed boolean, view_published boolean, records bigint")


def empty_collection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each registered collection without documents, run its extract
    and report whether it gave an empty typed frame or the zero-columns
    error."""
    docs = store(spark, data_dir).documents().groupBy("database", "collection").agg(F.count(F.lit(1)).alias("n"))
    registry = table(spark, data_dir, "coll_registry")
    empty = registry.join(docs, ["database", "collection"], "left_anti").select(
        "coll_id", "database", "collection", "schema_name"
    )
    schema_view = _schema_view(spark, data_dir)
    source_store = store(spark, data_dir)
    rows = []
    for r in empty.orderBy("coll_id").collect():
        view = view_name(f"empty_{r['coll_id']}")
        try:
            extract(
                spark,
                source_store.collection(r["database"], r["collection"]),
                view=view,
                schema_view=schema_view if r["schema_name"] else None,
                schema_name=r["schema_name"],
            )
            outcome = "empty_typed"
        except StageError:
            outcome = "error"
        rows.append((r["database"], r["collection"], r["schema_name"], outcome))
    return spark.createDataFrame(rows, "database string, collection string, schema_name string, outcome string")


def export_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every registered collection with its own settings and write
    each to its own folder; one outcome per registry row."""
    return export.export_all(
        spark,
        table(spark, data_dir, "coll_registry"),
        store(spark, data_dir),
        _schema_view(spark, data_dir),
        session.scratch_dir(spark, "export"),
    )


def extract_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of extracting shop.orders into 'orders_view' with 8
    partitions and persist on."""
    result = extract(
        spark, store(spark, data_dir).collection(DATABASE, COLLECTION), view="orders_view", num_partitions=8, persist=True
    )
    s = result.stats
    return spark.createDataFrame(
        [(s["outputView"], s["persist"], s["outputColumns"], s["numPartitions"], s.get("records"), s["inputFiles"])],
        "output_view string, persist boolean, output_columns int, num_partitions int, records bigint, input_files int",
    )


def persist_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish doc_store as a view with persist on at memory-and-disk: the
    frame is cached and counted at once."""
    view = view_name("doc_store_cached")
    result = extract(spark, table(spark, data_dir, "doc_store"), view=view, persist=True, storage_level="MEMORY_AND_DISK")
    cached = bool(spark.catalog.isCached(view))
    return spark.createDataFrame([(result.stats["records"], cached)], "records bigint, cached boolean")


def extract_with_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop.orders typed by declared schema orders_v3 instead of
    inference; values that don't fit their declared type become null."""
    result = extract(
        spark,
        store(spark, data_dir).collection(DATABASE, COLLECTION),
        view=view_name("orders_declared"),
        schema_view=_schema_view(spark, data_dir),
        schema_name=ORDERS_SCHEMA,
        enforce_schema=True,
    )
    return result.df


NESTED_ORDERS = (
    "_id string, shipping struct<city:string,zip:string,geo:struct<lat:double,lon:double>>, "
    "items array<struct<sku:string,qty:bigint,price:double>>, tags array<string>"
)


def extract_with_nested_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop.orders typed by a declared schema with nested objects and
    arrays; a value that doesn't fit becomes null, its neighbours stay."""
    source = store(spark, data_dir).collection(DATABASE, COLLECTION)
    schema = T.StructType.fromDDL(NESTED_ORDERS)
    return extract(spark, source, view=view_name("orders_nested"), schema=schema, enforce_schema=True).df


def extract_with_source_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the larger orders that went through, and of them only status,
    total and currency, by a filter and a projection among the read options."""
    reg = _registry_row(spark, data_dir, DATABASE, COLLECTION)
    options = {
        **dict(reg["read_options"] or {}),
        "filter": '{"total": {"$gte": 500}, "status": {"$nin": ["CANCELLED", "REFUNDED"]}}',
        "projection": '{"status": 1, "total": 1, "currency": 1}',
    }
    wanted = {"_id": "string", "status": "string", "total": "double", "currency": "string"}
    declared = T.StructType([T.StructField(name, T.StringType()) for name in wanted])
    source = store(spark, data_dir).collection(DATABASE, COLLECTION, options=options)
    df = extract(spark, source, view=view_name("large_orders"), schema=declared).df
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in wanted.items()])


def paid_orders_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders of shop.orders (status text, trimmed and case-folded,
    equal to 'paid') with their order number and customer id."""
    dump = store(spark, data_dir)
    rows = dump.parsing(dump.scan(DATABASE, COLLECTION))
    picked = rows.select("doc_id", D.pick_fields(F.col("body"), ["status", "orderNo", "customerId"]).alias("p"))
    status = F.lower(F.regexp_replace(F.col("p.status.text"), r"(?U)^\s+|\s+$", ""))
    paid = picked.where((F.col("p.status.kind") == "string") & (status == "paid"))
    return paid.select(
        "doc_id",
        F.when(F.col("p.orderNo.kind") == "integer", F.col("p.orderNo.text").try_cast("bigint")).alias("order_no"),
        F.col("p.customerId.text").alias("customer_id"),
    )


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of the items array of shop.orders documents."""
    dump = store(spark, data_dir)
    rows = dump.parsing(dump.scan(DATABASE, COLLECTION))
    return rows.select("doc_id", F.explode(D.order_items(F.col("body"))).alias("i")).select("doc_id", "i.*")


def document_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf value of shop.orders documents with its dotted path."""
    dump = store(spark, data_dir)
    rows = dump.parsing(dump.scan(DATABASE, COLLECTION))
    return rows.select("doc_id", F.explode(D.leaf_values(F.col("body"))).alias("l")).select("doc_id", "l.*")


def quarantine_malformed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside, in a folder of their own, the rows whose body is not a JSON
    object, with the reason; they never reach an extracted view."""
    quarantined = store(spark, data_dir).quarantine().select(
        "doc_id", "database", "collection", "synced_at", "body", "reason"
    )
    collection = Collection(session.scratch_dir(spark, "quarantine"), "store", "quarantine", "parquet")
    load(spark, quarantined, collection)
    return collection.load(spark)


def infer_events_props_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested schema of the JSON properties of the shared events table."""
    events = session.spread_for_python(table(spark, data_dir, "events").select("props"))
    return D.inferred_fields(events, "props").select("field", "data_type", F.col("documents").alias("rows"))


# Reference SQL (DuckDB over the same tables).
ORDERS_SCAN_SQL = "SELECT doc_id, body FROM doc_store WHERE database = 'shop' AND collection = 'orders'"
CACHED_COUNT_SQL = "SELECT COUNT(*) AS records, TRUE AS cached FROM doc_store"
MISSING_COLLECTION_SQL = "SELECT TRUE AS failed, FALSE AS view_published, 0::BIGINT AS records"


def upsert_collection_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace-by-id loading of shop.orders in two deliveries.

    The whole collection is extracted with its store sync time.  Documents
    synced before the midpoint of the collection's sync range form the
    first delivery, loaded into a new Parquet collection; the rest are then
    upserted by ``_id``, so each id ends with its latest synced version.
    Returns the collection read back.
    """
    from docflow.operators.upsert import upsert

    source = store(spark, data_dir).collection(DATABASE, COLLECTION, carry=("synced_at",))
    docs = source.read(spark).withColumnRenamed("_store_synced_at", "synced_at")
    bounds = docs.agg(F.min("synced_at").alias("lo"), F.max("synced_at").alias("hi")).first()
    if bounds["lo"] is None:
        return docs
    cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    first = docs.where(F.col("synced_at") < F.lit(cutoff))
    second = docs.where(F.col("synced_at") >= F.lit(cutoff))
    collection = Collection(session.scratch_dir(spark, "upsert"), DATABASE, COLLECTION, "parquet")
    upsert(spark, first, collection, key="_id", order_by=["synced_at"])
    upsert(spark, second, collection, key="_id", order_by=["synced_at"], schema=docs.schema)
    return collection.load(spark, schema=docs.schema)


def documents_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat tables for a warehouse: one per collection for its documents and one
    for each array inside them, each written to a folder of its own.  A row's
    ``position`` leads to the row that holds its array."""
    dump = store(spark, data_dir)
    rows = dump.parsing().select("database", "collection", "doc_id", F.explode(D.table_rows(F.col("body"))).alias("r")).select("database", "collection", "r.table_path", "doc_id", "r.position", "r.cells")
    tables = Collection(session.scratch_dir(spark, "tables"), "warehouse", "documents", "parquet")
    load(spark, rows.withColumn("table", F.concat_ws("/", "database", "collection", "table_path")), tables, partition_by=["table"])
    return tables.load(spark, rows.schema).select(rows.columns)


def product_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's orders, quantity and revenue over the current versions of
    the shop's orders, loaded into a report collection."""
    dump = store(spark, data_dir)

    def current(database: str, name: str) -> DataFrame:
        docs = dump.documents(database, name).select("doc_id", "synced_at", "body")
        return extract(spark, latest_per_key(docs, "doc_id", ["synced_at", "body"]), view=view_name(name)).df

    items = current(DATABASE, COLLECTION).select("doc_id", F.explode(D.order_items(F.col("body"))).alias("i")).where("i.sku is not null")
    # First per order, so that an order counts once; both steps sum up before they shuffle.
    sales = items.groupBy("doc_id", "i.sku").agg(F.sum("i.qty").alias("quantity"), F.sum(F.col("i.qty") * F.col("i.price")).alias("revenue"))
    sales = sales.groupBy("sku").agg(F.count("*").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    title = D.pick_fields(F.col("body"), ["title"])["title"].alias("title")
    products = current("catalog", "products").select(F.col("doc_id").alias("sku"), title).withColumn("in_catalogue", F.lit(True))
    report = products.join(sales, "sku", "full").select(
        "sku",
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
        F.when(F.col("title.kind") == "string", F.col("title.text")).alias("title"),
        *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("orders", "long"), ("quantity", "long"), ("revenue", "double"))],
    )
    place = Collection(session.scratch_dir(spark, "report"), DATABASE, "product_sales", "parquet")
    load(spark, report, place)
    return place.load(spark)


# Reference SQL (DuckDB) for the order jobs, reading values by JSON path.
ORDER_ITEMS_SQL = f"""
WITH d AS (
  SELECT doc_id, json_extract(body, '$.items') AS items
  FROM doc_store
  WHERE database = 'shop' AND collection = 'orders' AND {JSON_OBJECT_BODY_SQL}
    AND json_type(body, '$.items') = 'ARRAY'
), e AS (
  SELECT doc_id, i AS item_index, json_extract(items, '$[' || i || ']') AS el
  FROM d, range(json_array_length(items)::BIGINT) AS t(i)
)
SELECT doc_id, item_index::INT AS item_index,
       CASE WHEN json_type(el, '$.sku') = 'VARCHAR' THEN json_extract_string(el, '$.sku') END AS sku,
       CASE WHEN json_type(el, '$.qty') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(el, '$.qty') AS BIGINT)
            WHEN json_type(el, '$.qty') = 'VARCHAR' AND regexp_matches(json_extract_string(el, '$.qty'), '^[0-9]+$')
              THEN TRY_CAST(json_extract_string(el, '$.qty') AS BIGINT) END AS qty,
       CASE WHEN json_type(el, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract(el, '$.price')::DOUBLE END AS price
FROM e
"""
PAID_ORDERS_SQL = f"""
WITH d AS (
  SELECT doc_id, body FROM doc_store
  WHERE database = 'shop' AND collection = 'orders' AND {JSON_OBJECT_BODY_SQL}
    AND json_type(body, '$.status') = 'VARCHAR'
    AND lower(regexp_replace(json_extract_string(body, '$.status'), '^\\s+|\\s+$', '', 'g')) = 'paid'
)
SELECT doc_id,
       CASE WHEN json_type(body, '$.orderNo') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(body, '$.orderNo') AS BIGINT) END AS order_no,
       CASE json_type(body, '$.customerId')
         WHEN 'NULL' THEN NULL
         WHEN 'VARCHAR' THEN json_extract_string(body, '$.customerId')
         WHEN 'OBJECT' THEN CASE WHEN json_keys(json_extract(body, '$.customerId')) = ['$oid']
                                 THEN json_extract_string(body, '$.customerId."$oid"')
                                 ELSE json_extract(body, '$.customerId')::VARCHAR END
         ELSE json_extract(body, '$.customerId')::VARCHAR END AS customer_id
FROM d
"""

QUARANTINE_SQL = f"""
SELECT doc_id, database, collection, synced_at, body,
       CASE WHEN json_valid(body) THEN 'not_object' ELSE 'unparseable' END AS reason
FROM doc_store WHERE NOT ({JSON_OBJECT_BODY_SQL})
"""

EMPTY_OUTCOMES_SQL = f"""
SELECT r.database, r.collection, r.schema_name,
       CASE WHEN r.schema_name IS NOT NULL
                 AND EXISTS (SELECT 1 FROM schema_columns s WHERE s.schema_name = r.schema_name)
            THEN 'empty_typed' ELSE 'error' END AS outcome
FROM coll_registry r
WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM doc_store WHERE {JSON_OBJECT_BODY_SQL}) d
                  WHERE d.database = r.database AND d.collection = r.collection)
"""


# Reference SQL (DuckDB) for shop.orders typed by orders_v3: one expression per
# declared column, reading the value by JSON path.
def _as_text_sql(k: str) -> str:
    v = f"json_extract(body, '$.{k}')"
    return f"""CASE json_type(body, '$.{k}')
         WHEN 'NULL' THEN NULL
         WHEN 'VARCHAR' THEN json_extract_string(body, '$.{k}')
         WHEN 'OBJECT' THEN CASE WHEN json_keys({v}) = ['$oid'] AND json_type({v}, '$."$oid"') = 'VARCHAR'
                                 THEN json_extract_string({v}, '$."$oid"') ELSE {v}::VARCHAR END
         ELSE {v}::VARCHAR END AS {k}"""


def _wrapper_sql(k: str, key: str):
    """(is a one-key wrapper, JSON type of its content, its content as text)."""
    v = f"json_extract(body, '$.{k}')"
    return (
        f"json_type(body, '$.{k}') = 'OBJECT' AND json_keys({v}) = ['{key}']",
        f"json_type({v}, '$.\"{key}\"')",
        f"json_extract_string({v}, '$.\"{key}\"')",
    )


_LONG = _wrapper_sql("orderNo", "$numberLong")
_DECIMAL = _wrapper_sql("total", "$numberDecimal")
_DATE = _wrapper_sql("placedAt", "$date")

DECLARED_ORDERS_SQL = f"""
SELECT {_as_text_sql('_id')},
       CASE WHEN json_type(body, '$.orderNo') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(body, '$.orderNo') AS BIGINT)
            WHEN {_LONG[0]} AND {_LONG[1]} = 'VARCHAR' THEN TRY_CAST({_LONG[2]} AS BIGINT) END AS orderNo,
       {_as_text_sql('customerId')},
       {_as_text_sql('status')},
       CASE WHEN json_type(body, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(body, '$.total') AS DECIMAL(18,2))
            WHEN {_DECIMAL[0]} AND {_DECIMAL[1]} = 'VARCHAR' THEN TRY_CAST({_DECIMAL[2]} AS DECIMAL(18,2)) END AS total,
       {_as_text_sql('currency')},
       CASE WHEN {_DATE[0]} THEN CASE {_DATE[1]}
                 WHEN 'VARCHAR' THEN TRY_CAST({_DATE[2]} AS TIMESTAMPTZ)
                 WHEN 'BIGINT' THEN make_timestamptz(TRY_CAST({_DATE[2]} AS BIGINT) * 1000)
                 WHEN 'UBIGINT' THEN make_timestamptz(TRY_CAST({_DATE[2]} AS BIGINT) * 1000)
                 WHEN 'OBJECT' THEN CASE
                   WHEN json_keys(json_extract(body, '$.placedAt."$date"')) = ['$numberLong']
                   THEN make_timestamptz(
                     TRY_CAST(json_extract_string(body, '$.placedAt."$date"."$numberLong"') AS BIGINT) * 1000) END
                 END END AS placedAt,
       CASE WHEN json_type(body, '$.gift') = 'BOOLEAN' THEN json_extract(body, '$.gift')::BOOLEAN END AS gift,
       {_as_text_sql('notes')},
       {_as_text_sql('legacyRef')}
FROM doc_store WHERE database = 'shop' AND collection = 'orders' AND {JSON_OBJECT_BODY_SQL}
"""
