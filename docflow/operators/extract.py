"""The extract stage: a collection into a named view.

In order: refuse streaming, resolve the declared schema (a schema view wins
over a schema file, which is then not read), scan the collection, handle the
empty case, attach declared metadata, lay the frame out, publish the view,
record statistics and, when asked, cache and count it.

"Empty" means a scan that produced zero *columns*: a missing collection, an
empty folder or one with only empty files.  With a declared schema that gives
zero rows of the declared columns and ``records = 0``; without one it is an
error, and no view is published.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docflow.errors import StageError
from docflow.operators import layout, schema as declared, views
from docflow.sources.collection import Collection
from docflow.sources.docstore import StoreCollection

ZERO_COLUMNS = "zero columns were produced and no schema was given to build an empty frame"


@dataclass
class ExtractResult:
    df: DataFrame
    stats: dict = field(default_factory=dict)


def resolve_schema(spark, schema=None, schema_uri=None, schema_view=None, schema_name=None, fetch=None):
    """Declared column definitions from whichever source is given; a view
    wins over a file, and then the file is not read."""
    if schema is not None:
        if isinstance(schema, T.StructType):
            return [
                declared.ColumnDef(f.name, "_spark", metadata=dict(f.metadata or {})) for f in schema.fields
            ], schema
        return list(schema), None
    if schema_view:
        return declared.schema_from_view(spark, schema_view, schema_name), None
    if schema_uri:
        return declared.schema_from_file(spark, schema_uri, fetch), None
    return None, None


def _scan(spark: SparkSession, source, struct, enforce: bool) -> DataFrame:
    if isinstance(source, StoreCollection):
        return source.read(spark, struct if enforce else None, declared=enforce)
    if isinstance(source, Collection):
        try:
            return source.load(spark, struct if enforce else None)
        except AnalysisException as exc:
            condition = exc.getCondition() or ""
            if condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Path does not exist" in str(exc):
                return spark.createDataFrame([], T.StructType([]))
            raise
    if isinstance(source, DataFrame):
        return source
    raise StageError(f"cannot extract from {type(source).__name__}")


def extract(
    spark: SparkSession,
    source,
    *,
    view: str,
    schema=None,
    schema_uri: str | None = None,
    schema_view: str | None = None,
    schema_name: str | None = None,
    fetch_schema=None,
    enforce_schema: bool = False,
    num_partitions: int | None = None,
    partition_by=None,
    persist: bool = False,
    storage_level="MEMORY_AND_DISK",
    replace_view: bool = True,
    streaming: bool = False,
) -> ExtractResult:
    """Extract ``source`` (a :class:`Collection`, a store collection or a
    frame) into the view ``view`` and return the frame with statistics.

    Statistics: outputView, persist, inputFiles, outputColumns,
    numPartitions, and records when persisted or empty.  Connection options
    never appear in them.  Failures raise :class:`StageError` carrying the
    statistics so far.
    """
    stats: dict = {"type": "extract", "outputView": view, "persist": bool(persist)}
    if streaming:
        raise StageError("extract does not support streaming mode", stats)
    try:
        layout.check_partition_count(num_partitions)
        if not view:
            raise StageError("outputView is required")
        defs, struct = resolve_schema(spark, schema, schema_uri, schema_view, schema_name, fetch_schema)
        if enforce_schema and defs is not None and struct is None:
            struct = declared.to_struct(defs)
        df = _scan(spark, source, struct, enforce_schema and struct is not None)
        stats["inputFiles"] = len(df.inputFiles()) if df.columns else 0
        # Columns carried along from the store say nothing about its documents.
        carried = {f"_store_{c}" for c in getattr(source, "carry", ())}
        if not set(df.columns) - carried:
            stats["records"] = 0
            if not defs:
                raise StageError(ZERO_COLUMNS, stats)
            # The declared schema is only turned into types when it is needed.
            df = spark.createDataFrame([], struct if struct is not None else declared.to_struct(defs))
        if defs:
            df = declared.annotate(df, defs)
        df = layout.distribute(df, num_partitions, partition_by)
        views.publish(df, view, replace=replace_view)
        stats["outputColumns"] = len(df.columns)
        if persist:
            stats["records"] = views.persist_and_count(df, storage_level)
        # Asking a shuffled frame for its partitions would run it, so those are
        # the planned ones.
        planned = int(spark.conf.get("spark.sql.shuffle.partitions")) if partition_by else None
        stats["numPartitions"] = num_partitions or planned or df.rdd.getNumPartitions()
    except StageError as exc:
        exc.stats = {**stats, **exc.stats}
        raise
    except Exception as exc:
        condition = exc.getCondition() if isinstance(exc, AnalysisException) else type(exc).__name__
        raise StageError(f"extract into {view} failed: {condition or 'analysis error'}", stats) from exc
    return ExtractResult(df, stats)
