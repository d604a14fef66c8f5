"""Declared schemas: column definitions, their Spark types and metadata.

A declared schema is a list of column definitions, given either as a JSON
file (an array with one object per column) or as a view with one row per
column.  It has two uses: it shapes the empty frame of a collection without
columns, and it supplies column metadata, matched to the frame's columns by
exact name.  It does not type the data unless asked to (see ``enforce_schema``
in :func:`docflow.operators.extract.extract`).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.errors import StageError

# The declared type names and the Spark type each stands for; decimals take
# their precision and scale from the definition.
DECLARED_TYPES = {
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "integer": T.IntegerType(),
    "long": T.LongType(),
    "string": T.StringType(),
    "time": T.StringType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class ColumnDef:
    """One declared column."""

    name: str
    type: str
    nullable: bool = True
    id: str | None = None
    description: str | None = None
    precision: int | None = None
    scale: int | None = None
    metadata: dict = field(default_factory=dict, hash=False, compare=False)
    hints: dict = field(default_factory=dict, hash=False, compare=False)


def decimal_ok(precision, scale) -> bool:
    return (
        isinstance(precision, int)
        and not isinstance(precision, bool)
        and isinstance(scale, int)
        and not isinstance(scale, bool)
        and 1 <= precision <= 38
        and 0 <= scale <= precision
    )


def declared_type(type_name, precision=None, scale=None) -> T.DataType | None:
    """The Spark type of a declared type name, or None when there is none."""
    if type_name == "decimal":
        return T.DecimalType(precision, scale) if decimal_ok(precision, scale) else None
    return DECLARED_TYPES.get(type_name)


def declared_type_sql(type_col, precision_col, scale_col):
    """The same mapping as a column expression, in Spark's short form."""
    simple = F.create_map(*[x for k, v in DECLARED_TYPES.items() for x in (F.lit(k), F.lit(v.simpleString()))])
    valid_decimal = (
        precision_col.isNotNull()
        & scale_col.isNotNull()
        & precision_col.between(1, 38)
        & (scale_col >= 0)
        & (scale_col <= precision_col)
    )
    decimal = F.when(
        valid_decimal, F.format_string("decimal(%d,%d)", precision_col, scale_col)
    )
    return F.when(type_col == "decimal", decimal).otherwise(F.element_at(simple, type_col))


_HINT_KEYS = ("trim", "nullableValues", "trueValues", "falseValues", "formatters", "timezoneId")


def _column_from_object(obj: dict) -> ColumnDef:
    metadata = obj.get("metadata")
    return ColumnDef(
        name=obj["name"],
        type=obj.get("type"),
        nullable=bool(obj.get("nullable", True)),
        id=obj.get("id"),
        description=obj.get("description"),
        precision=obj.get("precision"),
        scale=obj.get("scale"),
        metadata=dict(metadata) if isinstance(metadata, dict) else {},
        hints={k: obj[k] for k in _HINT_KEYS if k in obj},
    )


def parse_schema_text(text: str, uri: str = "<schema>") -> list[ColumnDef]:
    """Column definitions from a schema file's text; an unusable file (not a
    JSON array of objects with names) fails with an error naming the URI."""
    try:
        parsed = json.loads(text) if text is not None else None
    except ValueError as exc:
        raise StageError(f"schema file {uri} is not valid JSON: {exc}") from None
    if not isinstance(parsed, list) or not all(
        isinstance(o, dict) and isinstance(o.get("name"), str) and o["name"] for o in parsed
    ):
        raise StageError(f"schema file {uri} is not a JSON array of column definitions")
    return [_column_from_object(o) for o in parsed]


def read_schema_file(spark: SparkSession, uri: str) -> str:
    """The text of a schema file at a URI, through Spark's file systems."""
    try:
        rows = spark.read.text(uri, wholetext=True).collect()
    except Exception as exc:
        raise StageError(f"schema file {uri} could not be read: {type(exc).__name__}") from None
    if len(rows) != 1:
        raise StageError(f"schema file {uri} could not be read")
    return rows[0][0]


def table_fetcher(schema_files: DataFrame, uri_column: str = "schema_uri", body_column: str = "body"):
    """A fetcher that looks schema files up in a table of (uri, body) rows,
    for stores that keep uploaded schema files as rows."""

    def fetch(spark: SparkSession, uri: str) -> str:
        rows = schema_files.where(F.col(uri_column) == F.lit(uri)).select(body_column).limit(2).collect()
        if len(rows) != 1:
            raise StageError(f"schema file {uri} was not found")
        return rows[0][0]

    return fetch


def schema_from_file(spark: SparkSession, uri: str, fetch=None) -> list[ColumnDef]:
    """Column definitions from the schema file at ``uri``."""
    text = (fetch or read_schema_file)(spark, uri)
    return parse_schema_text(text, uri)


def schemas_from_view(spark: SparkSession, view: str) -> dict:
    """Every declared schema of a view with a ``schema_name`` column, read in
    one pass: ``{schema_name: [ColumnDef, ...]}`` in position order."""
    out: dict = {}
    for d, name in _defs_from_frame(spark.table(view), view):
        out.setdefault(name, []).append(d)
    return out


def schema_from_view(spark: SparkSession, view: str, schema_name: str | None = None) -> list[ColumnDef]:
    """Column definitions from a view with one row per column.

    Recognised columns: ``name``, ``type``, ``nullable``, ``position``,
    ``col_id``/``id``, ``description``, ``precision``, ``scale``, ``metadata``
    (a JSON object as text, null meaning none) and the hint columns.  When
    ``schema_name`` is given, only rows with that ``schema_name`` are used.
    Rows equal in (schema_name, position) are copies and count once.
    """
    frame = spark.table(view)
    if schema_name is not None:
        frame = frame.where(F.col("schema_name") == F.lit(schema_name))
    return [d for d, _ in _defs_from_frame(frame, view)]


def _defs_from_frame(frame: DataFrame, view: str):
    keys = [c for c in ("schema_name", "position") if c in frame.columns]
    if keys:
        frame = frame.dropDuplicates(keys)
    order = [c for c in ("schema_name", "position") if c in frame.columns]
    if order:
        frame = frame.orderBy(*order)
    out = []
    for row in frame.collect():
        r = row.asDict()
        metadata = r.get("metadata")
        if isinstance(metadata, str):
            try:
                metadata = json.loads(metadata)
            except ValueError:
                raise StageError(f"schema view {view}: metadata of {r.get('name')!r} is not JSON") from None
        hints = {
            "trim": r.get("trim"),
            "nullableValues": r.get("nullable_values"),
            "trueValues": r.get("true_values"),
            "falseValues": r.get("false_values"),
            "formatters": r.get("formatters"),
            "timezoneId": r.get("timezone_id"),
        }
        d = ColumnDef(
            name=r["name"],
            type=r.get("type"),
            nullable=bool(r.get("nullable", True)),
            id=r.get("col_id", r.get("id")),
            description=r.get("description"),
            precision=r.get("precision"),
            scale=r.get("scale"),
            metadata=metadata if isinstance(metadata, dict) else {},
            hints={k: v for k, v in hints.items() if v is not None},
        )
        out.append((d, r.get("schema_name")))
    return out


def to_struct(defs: list[ColumnDef]) -> T.StructType:
    """The Spark schema of the declared columns, in declared order, each
    carrying its declared metadata."""
    fields = []
    for d in defs:
        spark_type = declared_type(d.type, d.precision, d.scale)
        if spark_type is None:
            raise StageError(f"column {d.name!r} declares an unusable type {d.type!r}")
        fields.append(T.StructField(d.name, spark_type, True, dict(d.metadata)))
    return T.StructType(fields)


def annotate(df: DataFrame, defs: list[ColumnDef]) -> DataFrame:
    """Attach declared metadata to the frame's columns of exactly the same
    name.  Declared columns the frame lacks are skipped, undeclared columns
    keep what they have; values, types and order never change."""
    by_name = {}
    for d in defs:
        by_name.setdefault(d.name, d)
    columns = []
    for f in df.schema.fields:
        ref = F.col(f"`{f.name}`")
        d = by_name.get(f.name)
        if d is None:
            columns.append(ref)
        else:
            merged = dict(f.metadata or {})
            merged.update(d.metadata)
            columns.append(ref.alias(f.name, metadata=merged))
    return df.select(*columns)


def column_annotations(df: DataFrame, declared_keys: dict | None = None) -> list[dict]:
    """One record per column: name, short type, private flag, security level
    and the sorted keys of the declared metadata it carries."""
    out = []
    for f in df.schema.fields:
        md = dict(f.metadata or {})
        keys = sorted(md) if declared_keys is None else sorted(declared_keys.get(f.name, {}))
        private = md.get("private")
        level = md.get("securityLevel")
        out.append(
            {
                "column": f.name,
                "data_type": f.dataType.simpleString(),
                "private": private if isinstance(private, bool) else None,
                "security_level": int(level) if isinstance(level, (int, float)) and not isinstance(level, bool) else None,
                "metadata_keys": keys,
            }
        )
    return out
