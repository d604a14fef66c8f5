"""Repairs in place, upserts and what they change, against plain versions over
whole tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from docflow.errors import StageError
from docflow.functions import jsondoc as J
from docflow.jobs import collections
from docflow.jobs.common import table
from docflow.operators import repair
from docflow.operators.load import load
from docflow.sources.collection import Collection
from docflow.sources.docstore import DocumentStore
from tests.oracle import duckdb_rows, multiset, normal
from tests.test_jobs import _compact, _loads, _value_text

NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def documents(data_dir, where: str, columns: str = "doc_id", source: str = "doc_store") -> list:
    """Rows of a dump whose body is a JSON object, parsed."""
    rows = [(*r[:-1], _loads(r[-1])) for r in duckdb_rows(data_dir, f"SELECT {columns}, body FROM {source} WHERE {where}")[1]]
    return [r for r in rows if isinstance(r[-1], dict)]


def canon(value):
    """A parsed value to compare: numbers by value, objects by content."""
    if isinstance(value, tuple):
        return ("number", decimal.Decimal(value[1]).normalize())
    if isinstance(value, list):
        return tuple(map(canon, value))
    if isinstance(value, dict):
        return ("object", frozenset((k, canon(v)) for k, v in value.items()))
    return (type(value).__name__, value)


# -- overwrites -----------------------------------------------------------------


def test_a_failed_overwrite_leaves_the_old_rows(spark, workdir):
    target = Collection(workdir, "db", "things", "parquet")
    load(spark, spark.range(10), target)
    broken = spark.range(0, 40, numPartitions=4).select(F.when(F.col("id") == 33, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(StageError):
        load(spark, broken, target)
    assert sorted(r.id for r in target.load(spark).collect()) == list(range(10))
    assert os.listdir(os.path.dirname(target.path)) == ["things"]


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_an_overwrite_replaces_rows_and_folders_and_can_read_its_target(spark, workdir, fmt):
    target = Collection(workdir, "db", "things", fmt)
    load(spark, spark.range(10).withColumn("k", F.col("id") % 3), target, partition_by=["k"])
    load(spark, target.load(spark).where("k > 0").withColumn("id", F.col("id") + 1), target, partition_by=["k"], on_self_overwrite="detach")
    assert sorted(tuple(r) for r in target.load(spark).select("id", "k").collect()) == [(i + 1, i % 3) for i in range(10) if i % 3]
    result = load(spark, spark.range(4), target)
    assert result.stats["recordsWritten"] == 4 and target.load(spark).columns == ["id"] and target.load(spark).count() == 4
    assert os.listdir(os.path.dirname(target.path)) == ["things"]


class ForgetfulStore(DataSource):
    """A made-up connector: an overwrite empties the collection at once."""

    @classmethod
    def name(cls):
        return "forgetful"

    def schema(self):
        return "id long"

    def _file(self):
        return os.path.join(self.options["uri"], self.options["collection"])

    def reader(self, schema):
        class Reader(DataSourceReader):
            def __init__(self, path):
                self.path = path

            def read(self, partition):
                yield from ((int(x),) for x in open(self.path).read().split())

        return Reader(self._file())

    def writer(self, schema, overwrite):
        class Writer(DataSourceWriter):
            def __init__(self, path):
                self.path = path

            def write(self, rows):
                with open(self.path, "a") as f:
                    f.write("".join(f"{r.id}\n" for r in rows))
                return WriterCommitMessage()

        if overwrite:
            open(self._file(), "w").close()
        return Writer(self._file())


def test_a_connector_overwritten_with_its_own_rows_keeps_them(spark, workdir):
    spark.dataSource.register(ForgetfulStore)
    target = Collection(workdir, "db", "ids", "forgetful")
    load(spark, spark.range(5).coalesce(1), target)
    load(spark, target.load(spark).where("id > 1").coalesce(1), target)
    assert sorted(r.id for r in target.load(spark).collect()) == [2, 3, 4]


# -- repairs --------------------------------------------------------------------


def plain_total(value):
    if isinstance(value, dict) and len(value) == 1:
        value = value.get("$numberDecimal", value.get("$numberLong"))
    text = value[1] if isinstance(value, tuple) else value.strip() if isinstance(value, str) else ""
    if not NUMBER.fullmatch(text):
        return None
    with decimal.localcontext(prec=100):
        number = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    return number if abs(number) < 10**16 else None


def test_a_second_repair_of_a_field_changes_nothing(spark, workdir):
    # Made-up values, each as JSON text.
    values = ['" 7.005 "', '{"$numberDecimal":"1.5"}', '"n/a"', "null", None, "[1]", "99999999999999999999", '{"$numberLong":"3"}', "1e2", '"1_000"', "true"]
    target = Collection(workdir, "db", "mixed", "parquet")
    load(spark, spark.createDataFrame(list(enumerate(values)), "id int, total string"), target)
    seen = []
    for _ in range(2):
        repair.field_to_decimal(spark, target, "total", "mixed")
        seen.append([(str(r.total) if r.total is not None else None, r.rejected) for r in target.load(spark).orderBy("id").collect()])
    assert seen[0] == seen[1]
    assert [t for t, _ in seen[0]] == ["7.01", "1.50", None, None, None, None, None, "3.00", "100.00", None, None]
    assert [r for _, r in seen[0]] == [None, None, '"n/a"', None, None, "[1]", "99999999999999999999", None, None, '"1_000"', "true"]


# -- upserts --------------------------------------------------------------------


# -- extracts -------------------------------------------------------------------


def nested(value, kind):
    """A value as its declared type lets it through, one kind at a time."""
    wrapper = next(iter(value)) if isinstance(value, dict) and len(value) == 1 and next(iter(value)) in ("$oid", "$date", "$numberDecimal", "$numberLong") else None
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else value["$oid"] if wrapper == "$oid" else _compact(value)
    if kind == "bigint":
        text = value["$numberLong"] if wrapper == "$numberLong" else value[1] if isinstance(value, tuple) and value[0] == "int" else None
        return None if text is None or not -(2**63) <= int(text) < 2**63 else int(text)
    if kind == "double":
        return float(value[1]) if isinstance(value, tuple) else float(value[wrapper]) if wrapper in ("$numberDecimal", "$numberLong") else None
    if isinstance(kind, list):
        return tuple(nested(v, kind[0]) for v in value) if isinstance(value, list) else None
    return {k: nested(value.get(k), t) for k, t in kind.items()} if isinstance(value, dict) and not wrapper else None


ORDER_FIELDS = {
    "_id": "string",
    "shipping": {"city": "string", "zip": "string", "geo": {"lat": "double", "lon": "double"}},
    "items": [{"sku": "string", "qty": "bigint", "price": "double"}],
    "tags": ["string"],
}


def test_nested_schemas_null_only_what_does_not_fit(spark, data_dir):
    want = [nested(doc, ORDER_FIELDS).values() for _, doc in documents(data_dir, "database = 'shop' AND collection = 'orders'")]
    assert multiset(collections.extract_with_nested_schema(spark, data_dir).collect()) == multiset(want)


def test_filter_and_projection_apply_in_the_store(spark, data_dir):
    want = []
    for _, doc in documents(data_dir, "database = 'shop' AND collection = 'orders'"):
        total = nested(doc.get("total"), "double")
        if total is not None and total >= 500 and doc.get("status") not in ("CANCELLED", "REFUNDED"):
            want.append((nested(doc.get("_id"), "string"), doc.get("status"), total, doc.get("currency")))
    assert multiset(collections.extract_with_source_filter(spark, data_dir).collect()) == multiset(want)


def test_registered_options_change_how_bodies_are_read(spark):
    # Made-up documents.
    bodies = ['{"_id": 1, "n": 5, "deleted": true}', '{"_id": 2, "n": "x", "a": 1}', '{"_id": 3, "n": {"$numberLong": "7"}, "b": 2}']
    store = DocumentStore(spark.createDataFrame([("d", "c", b) for b in bodies], "database string, collection string, body string"))
    read = lambda **options: store.collection("d", "c", options=options).read(spark)
    assert read(sampleSize="1").count() == 3
    assert sorted(r._id for r in read(filter='{"deleted": {"$ne": true}}').collect()) == [2, 3]
    typed = read(filter='{"n": {"$gt": 4}}', projection='{"n": 1}')
    assert typed.dtypes == [("_id", "bigint"), ("n", "bigint")] and sorted(r.n for r in typed.collect()) == [5, 7]
    for bad in ("[", '{"n": {"$near": 1}}', '{"n": {"$in": 1}}'):
        with pytest.raises(StageError):
            read(filter=bad)


def test_deep_documents_are_inferred_and_read(spark):
    deep = 20_000
    bodies = ['{"a": ' + "[" * deep + "1" + "]" * deep + "}", '{"a": [[]], "b": 1}', '{"c":' * deep + "1" + "}" * deep]
    store = DocumentStore(spark.createDataFrame([("d", "c", b) for b in bodies], "database string, collection string, body string"))
    from docflow.functions import documents as D

    types = {r.field: r.data_type for r in D.inferred_fields(store.frame, "body").collect()}
    assert types["a"] == "array<" * deep + "bigint" + ">" * deep and types["b"] == "bigint" and len(types["c"]) > deep
    assert store.quarantine().count() == 0
    assert store.collection("d", "c").read(spark).where("b = 1").count() == 1


# -- moves, flat tables and reports ---------------------------------------------


def latest(data_dir, where: str) -> dict:
    """The current version of each document by id."""
    out: dict = {}
    for doc_id, synced_at, body, doc in documents(data_dir, where, "doc_id, synced_at, body"):
        out[doc_id] = max(out.get(doc_id, (synced_at, "")), (synced_at, body))
    return {i: _loads(body) for i, (_, body) in out.items()}


def placed(value):
    """Milliseconds since 1970, or None."""
    if isinstance(value, dict) and list(value) == ["$date"]:
        value = value["$date"]
        value = ("int", value["$numberLong"]) if isinstance(value, dict) else value
    if isinstance(value, tuple) and value[0] == "int":
        return int(value[1])
    try:
        moment = dt.datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return moment.timestamp() * 1000 if moment.tzinfo else None


def flat(doc, table="", position=()):
    """The rows of a document's flat tables, one array after the other."""
    cells, arrays = {}, []

    def look(value, path):
        steps = lambda k: f"`{k}`" if "." in k else k
        if isinstance(value, list):
            arrays.append((path or "[]", value))
        elif isinstance(value, dict) and value and (value is doc and not table or not (len(value) == 1 and next(iter(value)) in ("$oid", "$date", "$numberDecimal", "$numberLong"))):
            for k, v in value.items():
                look(v, f"{path}.{steps(k)}" if path else steps(k))
        else:
            cells[path or "value"] = _value_text(value)

    look(doc, "")
    yield table, position, frozenset(cells.items())
    for path, elements in arrays:
        for k, element in enumerate(elements):
            yield from flat(element, f"{table}.{path}" if table else path, (*position, k))


def test_documents_become_flat_tables(spark, data_dir):
    want = Counter((*keys, *row) for *keys, doc in documents(data_dir, "true", "database, collection, doc_id") for row in flat(doc))
    found = collections.documents_to_tables(spark, data_dir).collect()
    got = Counter((r.database, r.collection, r.doc_id, r.table_path, tuple(r.position), frozenset(json.loads(r.cells).items())) for r in found)
    assert got == want


def test_nested_arrays_and_odd_elements_become_rows():
    # Made-up values.
    doc = J.parse('{"a": [[1, [2]], [], {}, null, {"b.c": {"d": [3]}}], "e": {}}')[1]
    assert sorted(J.table_rows(doc)) == [
        ("", [], {"e": "{}"}), ("a", [0], {}), ("a", [1], {}), ("a", [2], {"value": "{}"}), ("a", [3], {"value": None}), ("a", [4], {}),
        ("a.[]", [0, 0], {"value": "1"}), ("a.[]", [0, 1], {}), ("a.[].[]", [0, 1, 0], {"value": "2"}), ("a.`b.c`.d", [4, 0], {"value": "3"}),
    ]


def test_product_sales_match_a_plain_sum(spark, data_dir):
    titles = {i: d.get("title") for i, d in latest(data_dir, "database = 'catalog' AND collection = 'products'").items()}
    orders, quantity, revenue = {}, Counter(), Counter()
    for doc_id, doc in latest(data_dir, "database = 'shop' AND collection = 'orders'").items():
        for item in doc["items"] if isinstance(doc.get("items"), list) else ():
            sku = item.get("sku") if isinstance(item, dict) else None
            if not isinstance(sku, str):
                continue
            qty, price = item.get("qty"), item.get("price")
            qty = int(qty[1]) if isinstance(qty, tuple) and qty[0] == "int" else int(qty) if isinstance(qty, str) and re.fullmatch("[0-9]+", qty) else None
            orders.setdefault(sku, set()).add(doc_id)
            quantity[sku] += qty or 0
            revenue[sku] += qty * float(price[1]) if qty is not None and isinstance(price, tuple) else 0
    found = {r.sku: r for r in collections.product_sales_report(spark, data_dir).collect()}
    assert set(found) == {*titles, *orders}
    for sku, r in found.items():
        title = titles.get(sku)
        assert (r.in_catalogue, r.title) == (sku in titles, title if isinstance(title, str) else None)
        assert (r.orders, r.quantity) == (len(orders.get(sku, ())), quantity[sku]) and r.revenue == pytest.approx(revenue[sku])


MOMENTS = {"uuuu-MM-dd": r"\d{4}-\d\d-\d\d", "HH:mm:ss": r"\d\d:\d\d:\d\d", "uuuu-MM-dd'T'HH:mm:ss.SSSXXX": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)"}


def is_moment(text: str, pattern: str) -> bool:
    if not re.fullmatch(MOMENTS[pattern], text):
        return False
    try:
        return bool(dt.time.fromisoformat(text) if pattern.startswith("HH") else dt.datetime.fromisoformat(text)) or True
    except ValueError:
        return False


def breaks(value, column: dict, spark_type) -> str | None:
    """Why a value's text breaks its declared column, if it does."""
    text = value.strip(" \t\r\n") if column["trim"] and value is not None else value
    if text is None or text in (column["nullable_values"] or ()):
        return None if column["nullable"] else "empty"
    if spark_type is None:
        return "unknown_type"
    kind, number = column["type"], NUMBER.fullmatch(text)
    if kind in ("integer", "long"):
        bits = 31 if kind == "integer" else 63
        good = number and re.fullmatch(r"-?\d+", text) and -(2**bits) <= int(text) < 2**bits
    elif kind == "decimal":
        with decimal.localcontext(prec=200):
            good = number and abs(decimal.Decimal(text).quantize(decimal.Decimal(1).scaleb(-column["scale"]), decimal.ROUND_HALF_UP)) < 10 ** (column["precision"] - column["scale"])
    elif kind == "boolean":
        good = text in [*(column["true_values"] or ()), *(column["false_values"] or ())]
    elif kind in ("date", "time", "timestamp"):
        good = any(is_moment(text, f) for f in column["formatters"] or ())
    else:
        good = kind == "string" or number
    return None if good else "unreadable"
