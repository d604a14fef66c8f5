"""Column functions over document bodies.

Each function takes a string column of JSON bodies and returns a column; the
per-document rules live in :mod:`docflow.functions.jsondoc`.  The Python work
runs in Arrow-batched pandas UDFs; whatever can be left to Spark (exploding,
grouping, typed parsing with ``from_json``) is.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.functions import jsondoc

# Typed parsing of normalised bodies: instants are written with microseconds.
NORMALISED_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
}

FIELD_KINDS = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("kind", T.StringType())])
)

LEAVES = T.ArrayType(
    T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("json_kind", T.StringType()),
            T.StructField("value_text", T.StringType()),
        ]
    )
)

ORDER_ITEMS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_index", T.IntegerType()),
            T.StructField("sku", T.StringType()),
            T.StructField("qty", T.LongType()),
            T.StructField("price", T.DoubleType()),
        ]
    )
)


SLICE = 256  # bodies in hand as Python objects at a time


def _each(bodies: pa.Array, kind: pa.DataType, work) -> pa.Array:
    """What ``work`` makes of each body, a slice of them at a time."""
    parts = [pa.array([work(text) for text in bodies.slice(k, SLICE).to_pylist()], kind) for k in range(0, len(bodies), SLICE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _status(text):
    return jsondoc.parse(text)[0]


@F.pandas_udf(T.StringType())
def body_status(bodies: pd.Series) -> pd.Series:
    """'object', 'not_object' or 'unparseable' for each body."""
    return pd.Series([_status(b) for b in bodies], dtype=object)


def is_document(body: Column) -> Column:
    """True where the body is a JSON object."""
    return body_status(body) == F.lit("object")


def _field_kinds(text):
    status, doc = jsondoc.parse(text)
    if status != "object":
        return None
    return [{"field": k, "kind": jsondoc.kind(v)} for k, v in doc.items()]


@F.pandas_udf(FIELD_KINDS)
def top_level_kinds(bodies: pd.Series) -> pd.Series:
    """Top-level fields of a document with the JSON kind of each value;
    null when the body is not a JSON object."""
    return pd.Series([_field_kinds(b) for b in bodies], dtype=object)


def _leaves(text):
    status, doc = jsondoc.parse(text)
    if status != "object":
        return None
    return [{"path": p, "json_kind": k, "value_text": t} for p, k, t in jsondoc.leaves(doc)]


@F.pandas_udf(LEAVES)
def leaf_values(bodies: pd.Series) -> pd.Series:
    """Every leaf of a document with its dotted path, kind and text."""
    return pd.Series([_leaves(b) for b in bodies], dtype=object)


def _order_items(text):
    status, doc = jsondoc.parse(text)
    if status != "object":
        return None
    items = doc.get("items")
    if not isinstance(items, list):
        return None
    out = []
    for index, element in enumerate(items):
        if isinstance(element, dict) and jsondoc.wrapper_kind(element) is None:
            sku = element.get("sku")
            out.append(
                {
                    "item_index": index,
                    "sku": sku if jsondoc.kind(sku) == "string" else None,
                    "qty": jsondoc.integer_text(element.get("qty")),
                    "price": jsondoc.number_value(element.get("price")),
                }
            )
        else:
            out.append({"item_index": index, "sku": None, "qty": None, "price": None})
    return out


@F.pandas_udf(ORDER_ITEMS)
def order_items(bodies: pd.Series) -> pd.Series:
    """The elements of a document's ``items`` array as typed line items;
    null when there is no such array."""
    return pd.Series([_order_items(b) for b in bodies], dtype=object)


# -- picking top-level fields -------------------------------------------------

_PICKED = T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())])


def pick_fields(body: Column, names) -> Column:
    """A struct with one member per requested top-level field, each a
    ``struct<kind, text>``; kind is null where the field is absent."""
    names = list(names)
    schema = T.StructType([T.StructField(n, _PICKED) for n in names])

    @F.pandas_udf(schema)
    def pick(bodies: pd.Series) -> pd.DataFrame:
        columns = {n: [] for n in names}
        for text in bodies:
            status, doc = jsondoc.parse(text)
            for n in names:
                if status == "object" and n in doc:
                    v = doc[n]
                    columns[n].append({"kind": jsondoc.kind(v), "text": jsondoc.value_text(v)})
                else:
                    columns[n].append({"kind": None, "text": None})
        return pd.DataFrame({n: columns[n] for n in names})

    return pick(body)


# -- typed parsing -------------------------------------------------------------


def target_of(data_type: T.DataType):
    """The compact target description used by the converters."""
    if isinstance(data_type, T.StringType):
        return ("string",)
    if isinstance(data_type, T.LongType):
        return ("bigint",)
    if isinstance(data_type, (T.IntegerType, T.ShortType, T.ByteType)):
        return ("int",)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return ("double",)
    if isinstance(data_type, T.BooleanType):
        return ("boolean",)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return ("timestamp",)
    if isinstance(data_type, T.DateType):
        return ("date",)
    if isinstance(data_type, T.DecimalType):
        return ("decimal", data_type.precision, data_type.scale)
    if isinstance(data_type, T.StructType):
        return ("struct", tuple((f.name, target_of(f.dataType)) for f in data_type.fields))
    if isinstance(data_type, T.ArrayType):
        return ("array", target_of(data_type.elementType))
    return ("string",)


def _normaliser(schema: T.StructType, declared: bool, meets=None):
    convert = jsondoc.convert_declared if declared else jsondoc.convert_inferred
    fields = [(f.name, target_of(f.dataType)) for f in schema.fields]

    def one(text) -> list:
        status, doc = jsondoc.parse(text)
        if status != "object" or (meets and not meets(doc)):
            return []
        return [jsondoc.compact({name: convert(doc.get(name), target) for name, target in fields})]

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def normalise(bodies: pa.Array) -> pa.Array:
        return _each(bodies, pa.list_(pa.string()), one)

    return normalise


def typed_documents(frame, body: str, schema: T.StructType, declared: bool = False, meets=None):
    """The rows whose body is a document, with ``_doc``, a struct of the given
    schema, in place of the body; ``meets`` tests which documents stay.

    With ``declared=False`` the schema is an inferred one: wrappers are
    decoded and values that are not strings land in string columns as their
    compact text.  With ``declared=True`` values that don't fit the declared
    type become null.  Python only normalises each body; Spark's JSON parser
    builds the typed struct.  Bodies become lists of no or one text, as a filter
    on the result would have Spark parse every body twice.
    """
    others = [F.col(f"`{c}`") for c in frame.columns if c != body]
    texts = frame.select(*others, F.explode(_normaliser(schema, declared, meets)(F.col(body))).alias("_doc"))
    return texts.withColumn("_doc", F.from_json("_doc", schema, NORMALISED_JSON_OPTIONS))


def json_text(column: Column) -> Column:
    """JSON text of any value (scalar or nested); null stays null."""
    wrapped = F.to_json(F.array(column), {"timeZone": "UTC"})
    return F.when(column.isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_extract(wrapped, r"(?s)^\[(.*)\]$", 1)
    )


DEEPEST = 100  # levels that become columns; what lies below them is text

_SPARK_TYPES = {
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "decimal(38,18)": T.DecimalType(38, 18),
}


def spark_type(node, depth: int = 0) -> T.DataType:
    """The Spark type of a type node of :mod:`docflow.functions.jsondoc`."""
    name = jsondoc.merge_types(node[0])
    if name == "array" and depth < DEEPEST:
        element = node[1].get(None)
        return T.ArrayType(spark_type(element, depth + 1) if element else T.StringType(), True)
    if name == "struct" and depth < DEEPEST:
        return T.StructType([T.StructField(n, spark_type(m, depth + 1), True) for n, m in jsondoc.members(node)])
    return _SPARK_TYPES.get(name, T.StringType())


@F.pandas_udf(T.StringType())
def merged_type(nodes: pd.Series) -> pd.Series:
    """Spark's short form of the type that several type nodes make together."""
    return pd.Series([jsondoc.type_text(jsondoc.merged_nodes(texts)) for texts in nodes], dtype=object)


def field_types(frame, body: str, keys=(), meets=None):
    """Per (keys, top-level field): ``documents`` having the field and the
    distinct type ``nodes`` of its values. The row without a field counts the
    group's documents. Rows whose body is not a JSON object, or a document that
    ``meets`` turns down, given it and its keys, contribute nothing.

    Documents are summed up batch by batch before Spark sees a row, so the rows
    follow the variety of the documents, not their number."""
    keys = list(keys)
    kinds = [f"`{k}` {dict(frame.dtypes)[k]}" for k in keys]

    def sum_up(batches):
        for batch in batches:
            found: dict = {}
            for start in range(0, batch.num_rows, SLICE):
                for *group, text in zip(*(c.to_pylist() for c in batch.slice(start, SLICE).columns)):
                    status, doc = jsondoc.parse(text)
                    if status != "object" or (meets and not meets(doc, *group)):
                        continue
                    for field, value in [(None, None), *doc.items()]:
                        seen = found.setdefault((*group, field), [0, jsondoc.type_node()])
                        seen[0] += 1
                        jsondoc.note_types(seen[1], value)
            rows = [(*key, count, jsondoc.node_text(node)) for key, (count, node) in found.items()]
            kinds = [*batch.schema.types[:-1], pa.string(), pa.int64(), pa.string()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "field", "documents", "node"])

    rows = frame.select(*keys, F.col(body).alias("_body")).mapInArrow(sum_up, ", ".join([*kinds, "field string", "documents long", "node string"]))
    return rows.groupBy(*keys, "field").agg(F.sum("documents").alias("documents"), F.collect_set("node").alias("nodes"))


def inferred_fields(frame, body: str, keys=(), meets=None):
    """The fields of :func:`field_types` with their merged ``data_type``."""
    return field_types(frame, body, keys, meets).where("field is not null").withColumn("data_type", merged_type("nodes"))


def schema_of(rows) -> T.StructType:
    """A struct schema, fields sorted by name, from collected rows of
    :func:`field_types`."""
    named = sorted((r for r in rows if r["field"] is not None), key=lambda r: r["field"])
    return T.StructType([T.StructField(r["field"], spark_type(jsondoc.merged_nodes(r["nodes"])), True) for r in named])


# -- single fields -------------------------------------------------------------

_SPLIT = T.ArrayType(T.StructType([T.StructField("value", T.StringType()), T.StructField("rest", T.StringType())]))


def split_field(body: Column, name: str) -> Column:
    """One row for each document: a top-level field's value as JSON text, null if
    absent, and the document without it. Other bodies give no row."""

    def one(text) -> list:
        status, doc = jsondoc.parse(text)
        if status != "object":
            return []
        value = jsondoc.compact(doc.pop(name)) if name in doc else None
        return [{"value": value, "rest": jsondoc.compact(doc)}]

    @F.arrow_udf(_SPLIT)
    def split(bodies: pa.Array) -> pa.Array:
        return _each(bodies, pa.list_(pa.struct([("value", pa.string()), ("rest", pa.string())])), one)

    return F.explode(split(body))


def as_decimal(value: Column, precision: int, scale: int) -> Column:
    """The number that a JSON value stands for, rounded half-up; null for
    anything else and for numbers that don't fit."""

    @F.pandas_udf(T.StringType())
    def convert(values: pd.Series) -> pd.Series:
        numbers = [jsondoc.number_text(jsondoc.parse(text)[1]) for text in values]
        return pd.Series([jsondoc.rounded(n, precision, scale) for n in numbers], dtype=object)

    return convert(value).cast(T.DecimalType(precision, scale))


_CHANGES = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in ("field", "change", "old_value", "new_value")]))


@F.pandas_udf(_CHANGES)
def field_changes(old: pd.Series, new: pd.Series) -> pd.Series:
    """The top-level fields in which two versions of a document differ as
    parsed JSON, with both values as JSON text."""
    out = []
    for before, after in zip(old, new):
        a, b = ((jsondoc.parse(text)[1] or {}) for text in (before, after))
        rows = []
        for field in [*a, *(f for f in b if f not in a)]:
            change = "removed" if field not in b else "added" if field not in a else "changed"
            if change == "changed" and jsondoc.same(a[field], b[field]):
                continue
            values = [jsondoc.compact(doc[field]) if field in doc else None for doc in (a, b)]
            rows.append({"field": field, "change": change, "old_value": values[0], "new_value": values[1]})
        out.append(rows)
    return pd.Series(out, dtype=object)


def instant_of(body: Column, name: str) -> Column:
    """The moment that a top-level field stands for, null if it can't be read."""

    @F.pandas_udf(T.TimestampType())
    def read(bodies: pd.Series) -> pd.Series:
        docs = (jsondoc.parse(text)[1] for text in bodies)
        return pd.Series([jsondoc.instant(d.get(name)) if isinstance(d, dict) else None for d in docs], dtype="datetime64[us, UTC]")

    return read(body)


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def top_level_texts(bodies: pd.Series) -> pd.Series:
    """The text of each top-level field, objects as compact JSON; null when the
    body is not a JSON object."""
    out = []
    for text in bodies:
        status, doc = jsondoc.parse(text)
        out.append({k: jsondoc.value_text(v) for k, v in doc.items()} if status == "object" else None)
    return pd.Series(out, dtype=object)


_ROWS = T.ArrayType(T.StructType([T.StructField("table_path", T.StringType()), T.StructField("position", T.ArrayType(T.IntegerType())), T.StructField("cells", T.StringType())]))


@F.pandas_udf(_ROWS)
def table_rows(bodies: pd.Series) -> pd.Series:
    """A document's rows in flat tables; null when it is not a JSON object."""
    out = []
    for text in bodies:
        status, doc = jsondoc.parse(text)
        rows = jsondoc.table_rows(doc) if status == "object" else None
        out.append(rows and [{"table_path": t, "position": p, "cells": jsondoc.compact(c)} for t, p, c in rows])
    return pd.Series(out, dtype=object)
