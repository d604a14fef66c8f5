"""Jobs that load tables into collections and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.jobs.common import table, target, view_name
from docflow.operators import views
from docflow.operators.extract import extract
from docflow.operators.load import load


def orders_status_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``orders`` into a JSON document collection (Overwrite), extract it
    back as a view and count orders and total price by status.  Each price is
    rounded half-up to cents before summing, as decimal(18,2)."""
    orders = table(spark, data_dir, "orders")
    source = view_name("orders_in")
    views.publish(orders, source)
    collection = target(spark, "orders_round_trip", "orders", format="json", database="shop")
    load(spark, source, collection)
    out_view = view_name("orders_out")
    extract(spark, collection, view=out_view)
    return spark.sql(
        f"""
        SELECT o_orderstatus,
               COUNT(*) AS orders,
               CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
        FROM `{out_view}`
        GROUP BY o_orderstatus
        """
    )


def _typed_view(spark: SparkSession, data_dir: str, name: str = "typed_rows", label: str = "typed") -> tuple[DataFrame, str]:
    frame = table(spark, data_dir, name)
    view = view_name(label)
    views.publish(frame, view)
    return frame, view


def load_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``typed_rows`` by view name into a new Parquet collection under
    the default mode (Overwrite) and read the target back: every value and
    type unchanged, nulls, microseconds, NaN and -0.0 included."""
    frame, view = _typed_view(spark, data_dir)
    collection = target(spark, "load_collection", "typed_rows")
    load(spark, view, collection)
    return collection.load(spark)


def round_trip_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``typed_rows`` as JSON documents (null fields kept, instants with
    microseconds) and extract them back with schema inference; columns come
    back sorted by name with JSON-inferred types."""
    _, view = _typed_view(spark, data_dir)
    collection = target(spark, "round_trip", "typed_rows", format="json")
    load(spark, view, collection)
    return extract(spark, collection, view=view_name("typed_json")).df


def _two_loads(spark, data_dir, label, mode, first_mode="Overwrite"):
    """Load typed_rows into a new target, then replica_rows into it in
    ``mode``; returns the target and the second load's outcome."""
    _, first_view = _typed_view(spark, data_dir)
    _, second_view = _typed_view(spark, data_dir, "replica_rows", "replica")
    collection = target(spark, label, "typed_rows")
    load(spark, first_view, collection, mode=first_mode)
    try:
        result = load(spark, second_view, collection, mode=mode)
        return collection, result, None
    except Exception as exc:
        return collection, None, exc


def overwrite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_rows into a new target, then replica_rows in mode Overwrite: the
    target holds exactly replica_rows afterwards."""
    collection, _, error = _two_loads(spark, data_dir, "overwrite_load", "Overwrite")
    if error is not None:
        raise error
    return collection.load(spark)


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_rows into a new target, then replica_rows in mode Append: the
    target holds both, each row as often as it occurs in the two."""
    collection, _, error = _two_loads(spark, data_dir, "append_load", "Append")
    if error is not None:
        raise error
    return collection.load(spark)


def error_if_exists_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_rows into a new target in mode ErrorIfExists, then replica_rows in
    the same mode, which fails and writes nothing: the target still holds
    exactly typed_rows."""
    collection, _, error = _two_loads(spark, data_dir, "error_if_exists_load", "ErrorIfExists", "ErrorIfExists")
    if error is None:
        raise RuntimeError("the second ErrorIfExists load was expected to fail")
    return collection.load(spark)


def ignore_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_rows into a new target in mode Ignore, then replica_rows in the
    same mode, which silently writes nothing: the target holds typed_rows."""
    collection, result, error = _two_loads(spark, data_dir, "ignore_load", "Ignore", "Ignore")
    if error is not None:
        raise error
    assert result.stats["recordsWritten"] == 0
    return collection.load(spark)


def write_and_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed_rows with a partition count of 3 and aggregate the frame
    the load returns, which is its unrepartitioned input."""
    _, view = _typed_view(spark, data_dir)
    result = load(spark, view, target(spark, "write_and_continue", "typed_rows"), num_partitions=3)
    return result.df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast("decimal(38,18)").alias("amount_sum"),
        F.countDistinct("label").alias("distinct_labels"),
    )


def load_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each order's customer and sorted lines in it, and load the documents
    into a new collection."""
    lines = table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("_id"),
        F.struct(
            F.col("l_linenumber").alias("number"), F.col("l_partkey").alias("part"), F.col("l_quantity").alias("quantity"),
            F.col("l_extendedprice").alias("price"), F.col("l_shipdate").alias("shipped"),
        ).alias("line"),
    )
    lines = lines.groupBy("_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    orders = table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("_id"), F.col("o_orderstatus").alias("status"), F.col("o_totalprice").alias("total"),
        F.col("o_orderdate").alias("ordered"), F.col("o_custkey").alias("key"),
    )
    customers = table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("key"), F.struct(F.col("c_custkey").alias("key"), F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment")).alias("customer")
    )
    documents = orders.join(customers, "key", "left").join(lines, "_id", "left").select(
        "_id", "status", "total", "ordered", "customer", F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)).alias("lines")
    )
    place = target(spark, "orders", "documents")
    load(spark, documents, place)
    return place.load(spark)


ORDER_DOCUMENTS_SQL = """
SELECT o_orderkey AS _id, o_orderstatus AS status, o_totalprice AS total, o_orderdate AS ordered,
       CASE WHEN c_custkey IS NOT NULL THEN {'key': c_custkey, 'name': c_name, 'segment': c_mktsegment} END AS customer,
       coalesce(lines, []) AS lines
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN (
  SELECT l_orderkey, list({'number': l_linenumber, 'part': l_partkey, 'quantity': l_quantity,
                           'price': l_extendedprice, 'shipped': l_shipdate}
              ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST,
                       l_extendedprice NULLS FIRST, l_shipdate NULLS FIRST) AS lines
  FROM lineitem GROUP BY l_orderkey
) ON l_orderkey = o_orderkey
"""


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of a load of view 'typed_view' partitioned by flag in
    mode Overwrite: input view, keys, lower-case mode and rows written."""
    frame = table(spark, data_dir, "typed_rows")
    views.publish(frame, "typed_view")
    collection = target(spark, "load_statistics", "typed_rows")
    stats = load(spark, "typed_view", collection, partition_by=["flag"]).stats
    row = [(stats["inputView"], stats["partitionBy"], stats["saveMode"], stats["recordsWritten"])]
    return spark.createDataFrame(
        row, "input_view string, partition_by array<string>, save_mode string, records_written bigint"
    )


def load_with_partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed_rows with a partition count of 4 and no keys; report the
    rows read back, the non-empty data files and whether the copy is exact."""
    from docflow.operators import reconcile

    frame, view = _typed_view(spark, data_dir)
    collection = target(spark, "load_with_count", "typed_rows")
    load(spark, view, collection, num_partitions=4)
    back = collection.load(spark)
    same_schema = [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in frame.schema.fields]
    differences = reconcile.strict_diff(frame, back).limit(1).count() if same_schema else 1
    return back.withColumn("_file", F.input_file_name()).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.countDistinct("_file").cast("int").alias("data_files"),
    ).withColumn("lossless", F.lit(differences == 0))


def load_keys_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed_rows with keys ['flag'] and a count of 3: keys group rows
    into files but make no sub-folders.  One row per flag value with its
    rows in the target and the number of files holding them."""
    _, view = _typed_view(spark, data_dir)
    collection = target(spark, "load_keys_with_count", "typed_rows")
    load(spark, view, collection, num_partitions=3, partition_by=["flag"])
    back = collection.load(spark).withColumn("_file", F.input_file_name())
    return back.groupBy("flag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_file").cast("int").alias("files"),
    )


def key_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders with one sub-folder per o_orderstatus and read the 'F'
    folder back with the original column types; the key keeps its text."""
    orders = table(spark, data_dir, "orders")
    view = view_name("orders_by_status")
    views.publish(orders, view)
    collection = target(spark, "key_partitioned_write", "orders")
    load(spark, view, collection, partition_by=["o_orderstatus"])
    back = collection.load(spark, schema=orders.schema)
    return back.where(F.col("o_orderstatus") == "F").select(*[F.col(f"`{c}`") for c in orders.columns])


def self_overwrite_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed_rows into T, extract T and load the result back into T in
    mode Overwrite.  The load sees that its input reads from T and refuses
    before deleting anything, so T keeps typed_rows."""
    from docflow.errors import StageError

    _, view = _typed_view(spark, data_dir)
    collection = target(spark, "self_overwrite", "typed_rows")
    load(spark, view, collection)
    extracted = extract(spark, collection, view=view_name("typed_back")).df
    refused = False
    try:
        load(spark, extracted, collection, mode="Overwrite")
    except StageError:
        refused = True
    rows_after = collection.load(spark).count()
    return spark.createDataFrame([(refused, rows_after)], "refused boolean, rows_after bigint")


def scan_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed_rows under a view name and resolve a load's input by
    that name: the frame published under it."""
    _, view = _typed_view(spark, data_dir)
    result = load(spark, view, target(spark, "scan_view", "typed_rows"))
    return result.df


def publish_replaceable_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed_rows under v, then replica_rows under v with
    replacement: v shows replica_rows."""
    v = view_name("replaceable")
    views.publish(table(spark, data_dir, "typed_rows"), v, replace=True)
    views.publish(table(spark, data_dir, "replica_rows"), v, replace=True)
    return spark.table(v)


def publish_immutable_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """With views immutable, publish typed_rows under v and then try
    replica_rows under v: the second publish fails and v keeps typed_rows."""
    v = view_name("immutable")
    views.publish(table(spark, data_dir, "typed_rows"), v, replace=False)
    failed = False
    try:
        views.publish(table(spark, data_dir, "replica_rows"), v, replace=False)
    except Exception as exc:
        failed = "already exists" in str(exc).lower() or "TEMP_TABLE_OR_VIEW_ALREADY_EXISTS" in str(exc)
    return spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(failed).alias("failed"), "rows")


def batch_only_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read doc_store as a stream, publish it and name it as a load's input:
    the load fails before writing, since both stages are batch-only."""
    from docflow.errors import StageError
    from docflow.streaming.guard import stream_table

    stream = stream_table(spark, f"{data_dir.rstrip('/')}/doc_store.parquet")
    view = view_name("doc_stream")
    views.publish(stream, view)
    collection = target(spark, "batch_only_guard", "doc_store")
    refused = False
    written = 0
    try:
        written = load(spark, view, collection).stats.get("recordsWritten", 0)
    except StageError as exc:
        refused = "streaming" in str(exc)
        written = exc.stats.get("recordsWritten", 0)
    try:
        extract(spark, collection, view=view_name("never"), streaming=True)
    except StageError:
        pass
    from docflow import session

    exists = session.path_exists(spark, collection.path)
    return spark.createDataFrame(
        [(refused, int(written), exists)], "refused boolean, rows_written bigint, target_exists boolean"
    )


# Tables moved by the typed round trip: the fourteen shared ones and typed_rows.
ROUND_TRIP_TABLES = [
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem",
    "events", "documents", "embeddings", "pages", "benchmark", "labels",
    "conversations", "typed_rows",
]


def _round_trip_one(spark: SparkSession, data_dir: str, name: str):
    from docflow.operators import reconcile

    frame = table(spark, data_dir, name)
    view = view_name(name)
    views.publish(frame, view)
    collection = target(spark, "typed_round_trip", name)
    written = load(spark, view, collection).stats["recordsWritten"]
    back = extract(spark, collection, view=view_name(f"{name}_back")).df
    same = [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in frame.schema.fields]
    if same:
        s = reconcile.strict_summary(frame, back).first()
        rows_read, lossless = s["actual_rows"], s["missing"] == 0 and s["unexpected"] == 0
    else:
        rows_read, lossless = back.count(), False
    return (name, int(written), int(rows_read), bool(lossless))


def typed_round_trip_all_tables(spark: SparkSession, data_dir: str, parallelism: int | None = None) -> DataFrame:
    """Load every shared table and typed_rows into a Parquet collection
    (Overwrite), extract each back and check with the strict comparison that
    names, types and rows are unchanged.  The tables are independent, so up
    to ``parallelism`` of them (by default as many as the cluster has cores,
    at most all of them) are moved at once."""
    from concurrent.futures import ThreadPoolExecutor

    if parallelism is None:
        parallelism = max(1, min(len(ROUND_TRIP_TABLES), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(lambda n: _round_trip_one(spark, data_dir, n), ROUND_TRIP_TABLES))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, lossless boolean")


def round_trip_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of typed_rows: the type written and the type a JSON document
    round trip with inference reads back."""
    frame, view = _typed_view(spark, data_dir)
    collection = target(spark, "type_drift", "typed_rows", format="json")
    load(spark, view, collection)
    back = extract(spark, collection, view=view_name("typed_drift")).df
    read_types = {f.name: f.dataType.simpleString() for f in back.schema.fields}
    rows = []
    for f in frame.schema.fields:
        written = f.dataType.simpleString()
        read = read_types.get(f.name)
        rows.append((f.name, written, read, written != read))
    return spark.createDataFrame(rows, "column string, written_type string, read_type string, changed boolean")


# Reference SQL (DuckDB over the same tables) for what these jobs return.
ORDERS_BY_STATUS_SQL = """
SELECT o_orderstatus, COUNT(*) AS orders,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
FROM orders GROUP BY o_orderstatus
"""
TYPED_ROWS_SQL = "SELECT * FROM typed_rows"
REPLICA_ROWS_SQL = "SELECT * FROM replica_rows"
APPENDED_ROWS_SQL = "SELECT * FROM typed_rows UNION ALL SELECT * FROM replica_rows"
FINISHED_ORDERS_SQL = "SELECT * FROM orders WHERE o_orderstatus = 'F'"
TYPED_AGGREGATES_SQL = """
SELECT COUNT(*) AS rows, CAST(SUM(amount) AS DECIMAL(38,18)) AS amount_sum,
       COUNT(DISTINCT label) AS distinct_labels
FROM typed_rows
"""
LOAD_STATISTICS_SQL = """
SELECT 'typed_view' AS input_view, ['flag'] AS partition_by, 'overwrite' AS save_mode,
       COUNT(*) AS records_written
FROM typed_rows
"""
FILES_PER_FLAG_SQL = "SELECT flag, COUNT(*) AS rows, 1 AS files FROM typed_rows GROUP BY flag"
SELF_OVERWRITE_SQL = "SELECT TRUE AS refused, COUNT(*) AS rows_after FROM typed_rows"
IMMUTABLE_VIEW_SQL = "SELECT TRUE AS failed, COUNT(*) AS rows FROM typed_rows"
BATCH_GUARD_SQL = "SELECT TRUE AS refused, 0::BIGINT AS rows_written, FALSE AS target_exists FROM doc_store LIMIT 1"
ROUND_TRIP_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_written, COUNT(*) AS rows_read, TRUE AS lossless FROM {name}"
    for name in ROUND_TRIP_TABLES
)

# How a JSON round trip with inference retypes each typed_rows column: JSON
# has no date, decimal, timestamp or 32-bit integer, and carries NaN only as
# text, which turns ratio into a string column.  NaN is counted with an
# aggregate filter: a WHERE on isnan is pruned by Parquet statistics, which
# leave NaN out.
TYPE_DRIFT_SQL = """
WITH read AS (
  SELECT * FROM (VALUES
    ('row_id', 'bigint', 'bigint'), ('flag', 'boolean', 'boolean'), ('day', 'date', 'string'),
    ('amount', 'decimal(38,18)', 'double'), ('small_int', 'int', 'bigint'), ('big_long', 'bigint', 'bigint'),
    ('label', 'string', 'string'), ('clock', 'string', 'string'), ('moment', 'timestamp', 'string'),
    ('nothing', 'string', 'string')) AS t("column", written_type, read_type)
  UNION ALL
  SELECT 'ratio', 'double',
         CASE WHEN COUNT(*) FILTER (WHERE isnan(ratio)) > 0 THEN 'string' ELSE 'double' END
  FROM typed_rows
)
SELECT "column", written_type, read_type, written_type <> read_type AS changed FROM read
"""
