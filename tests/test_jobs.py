"""Registered jobs over the whole tables, checked against brute-force
versions computed outside Spark (Python over rows read with DuckDB)."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import math
import os

import pytest

from docflow.jobs import collections, layouts, loads, profiles, reconciliation
from docflow.jobs.common import JSON_OBJECT_BODY_SQL
from tests.oracle import duckdb_rows, multiset, normal


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _scalar(data_dir, sql):
    return duckdb_rows(data_dir, sql)[1][0][0]


def test_round_robin_counts_add_up_and_stay_balanced(spark, data_dir):
    total = _scalar(data_dir, "SELECT COUNT(*) FROM doc_store")
    before = spark.read.parquet(os.path.join(data_dir, "doc_store.parquet")).rdd.getNumPartitions()
    rows = layouts.round_robin_repartition(spark, data_dir).collect()
    assert sorted(r["partition_id"] for r in rows) == list(range(8))
    assert sum(r["rows"] for r in rows) == total
    assert all(abs(r["rows"] - total / 8) <= before for r in rows)


def test_hash_into_n_keeps_each_pair_in_one_of_n_partitions(spark, data_dir):
    _, pairs = duckdb_rows(data_dir, "SELECT database, collection, COUNT(*) FROM doc_store GROUP BY ALL")
    rows = layouts.hash_partition_by_key_into_n(spark, data_dir).collect()
    assert {(r["database"], r["collection"]): r["rows"] for r in rows} == {(d, c): n for d, c, n in pairs}
    assert all(r["partitions"] == 1 and 0 <= r["partition_id"] < 16 and r["num_partitions"] == 16 for r in rows)


def _fingerprint_proxy(row, moment_index):
    # A fingerprint is the row's JSON text, which shows instants to the
    # millisecond: equal fingerprints mean equal values with the moment cut
    # to the millisecond (floats compared by their text, so NaN equals NaN
    # and -0.0 differs from 0.0).
    values = list(row)
    moment = values[moment_index]
    if isinstance(moment, dt.datetime):
        values[moment_index] = moment.replace(microsecond=moment.microsecond // 1000 * 1000)
    return tuple(normal(v) for v in values)


def test_dataset_diff_matches_a_brute_force_fingerprint_match(spark, data_dir):
    names, expected = duckdb_rows(data_dir, "SELECT * FROM typed_rows")
    _, actual = duckdb_rows(data_dir, "SELECT * FROM replica_rows")
    m = names.index("moment")
    expected_prints = {_fingerprint_proxy(r, m) for r in expected}
    actual_prints = {_fingerprint_proxy(r, m) for r in actual}
    want = [("missing", *r) for r in expected if _fingerprint_proxy(r, m) not in actual_prints] + [
        ("unexpected", *r) for r in actual if _fingerprint_proxy(r, m) not in expected_prints
    ]
    got = reconciliation.dataset_diff(spark, data_dir)
    assert got.columns == ["side", *names]
    assert multiset(got.collect()) == multiset(want)


def test_extract_statistics_count_the_orders_documents(spark, data_dir):
    documents = _scalar(
        data_dir,
        f"SELECT COUNT(*) FROM doc_store WHERE database = 'shop' AND collection = 'orders' AND {JSON_OBJECT_BODY_SQL}",
    )
    fields = _scalar(
        data_dir,
        "SELECT COUNT(DISTINCT k) FROM (SELECT unnest(json_keys(body)) AS k FROM doc_store "
        f"WHERE database = 'shop' AND collection = 'orders' AND {JSON_OBJECT_BODY_SQL})",
    )
    (row,) = collections.extract_statistics(spark, data_dir).collect()
    assert (row["output_view"], row["persist"], row["num_partitions"]) == ("orders_view", True, 8)
    assert (row["records"], row["output_columns"]) == (documents, fields)
    assert row["input_files"] >= 1


def _instant(text):
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def test_json_round_trip_of_typed_rows_keeps_every_value(spark, data_dir):
    names, rows = duckdb_rows(data_dir, "SELECT * FROM typed_rows")
    source = {r[names.index("row_id")]: dict(zip(names, r)) for r in rows}
    back = loads.round_trip_collection(spark, data_dir)
    assert back.columns == sorted(names)
    got = back.collect()
    assert len(got) == len(rows)
    for r in got:
        want = source[r["row_id"]]
        for name in ("big_long", "small_int", "flag", "label", "clock", "nothing"):
            assert r[name] == want[name], (r["row_id"], name)
        assert r["amount"] == (None if want["amount"] is None else float(want["amount"]))
        assert r["day"] == (None if want["day"] is None else want["day"].isoformat())
        assert (r["moment"] is None) == (want["moment"] is None)
        if want["moment"] is not None:
            assert _instant(r["moment"]) == want["moment"].astimezone(dt.timezone.utc)
        ratio = want["ratio"]
        if ratio is None:
            assert r["ratio"] is None
        elif ratio != ratio:
            assert r["ratio"] == "NaN"
        else:
            assert float(r["ratio"]) == ratio


def _java_double(value: float) -> str:
    # The JVM's text form of a double: the shortest digits that read back,
    # plain between 10^-3 and 10^7, else d.dddE<n>, always a fractional digit.
    if value == 0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    sign, digits, exponent = decimal.Decimal(repr(value)).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    point = len(digits) + exponent  # position of the decimal point
    prefix = "-" if sign else ""
    if 1e-3 <= abs(value) < 1e7:
        if point <= 0:
            return f"{prefix}0.{'0' * -point}{digits}"
        whole, fraction = digits[:point].ljust(point, "0"), digits[point:]
        return f"{prefix}{whole}.{fraction or '0'}"
    return f"{prefix}{digits[0]}.{digits[1:] or '0'}E{point - 1}"


def _json_string(text: str) -> str:
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    out = []
    for ch in text:
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def _json_value(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return '"NaN"' if value != value else _java_double(value)
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(decimal.Decimal(1).scaleb(-18)), "f")
    if isinstance(value, dt.datetime):
        utc = value.astimezone(dt.timezone.utc)
        return '"' + utc.strftime("%Y-%m-%dT%H:%M:%S.") + f"{utc.microsecond // 1000:03d}Z" + '"'
    if isinstance(value, dt.date):
        return '"' + value.isoformat() + '"'
    return _json_string(value)


def test_row_fingerprints_match_an_independent_json_writer(spark, data_dir):
    names, rows = duckdb_rows(data_dir, "SELECT * FROM typed_rows")
    want = []
    for r in rows:
        row = dict(zip(names, r))
        text = _document(sorted(names), row)
        want.append((row["row_id"], hashlib.sha512(text.encode("utf-8")).hexdigest()))
    got = reconciliation.row_fingerprint(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def _document(names, row) -> str:
    return "{" + ",".join(f"{_json_string(k)}:{_json_value(row[k])}" for k in names if row[k] is not None) + "}"


def test_json_documents_match_an_independent_json_writer(spark, data_dir):
    names, rows = duckdb_rows(data_dir, "SELECT * FROM typed_rows")
    want = sorted((r[names.index("row_id")], _document(names, dict(zip(names, r)))) for r in rows)
    got = sorted(map(tuple, reconciliation.rows_to_json_documents(spark, data_dir).collect()))
    assert got == want


def _cast_text(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, decimal.Decimal):
        return _json_value(value)
    if isinstance(value, dt.datetime):
        utc = value.astimezone(dt.timezone.utc)
        text = utc.strftime("%Y-%m-%d %H:%M:%S")
        return text + (f".{utc.microsecond:06d}".rstrip("0") if utc.microsecond else "")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def test_stringified_columns_take_the_stated_text_forms(spark, data_dir):
    names, rows = duckdb_rows(data_dir, "SELECT * FROM typed_rows")
    by_id = {r[names.index("row_id")]: dict(zip(names, r)) for r in rows}
    got = reconciliation.stringify_columns(spark, data_dir)
    assert got.columns == names and all(t == "string" for _, t in got.dtypes)
    result = got.collect()
    assert len(result) == len(rows)
    for r in result:
        want = by_id[int(r["row_id"])]
        for name in names:
            value = want[name]
            if value is None:
                assert r[name] is None, (name, r["row_id"])
            elif name == "ratio":
                assert r[name] == "NaN" if value != value else float(r[name]) == value
            else:
                assert r[name] == _cast_text(value), (name, r["row_id"], r[name])


def test_empty_collection_gives_the_declared_columns_and_no_rows(spark, data_dir):
    _, declared_rows = duckdb_rows(
        data_dir,
        "SELECT DISTINCT ON (position) position, name, type, precision, scale FROM schema_columns "
        "WHERE schema_name = 'orders_v3' ORDER BY position",
    )
    spark_types = {"boolean": "boolean", "date": "date", "double": "double", "integer": "int", "long": "bigint",
                   "string": "string", "time": "string", "timestamp": "timestamp"}
    want = [
        (name, f"decimal({p},{s})" if kind == "decimal" else spark_types[kind])
        for _, name, kind, p, s in declared_rows
    ]
    got = collections.empty_collection_fallback(spark, data_dir)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == want
    assert got.count() == 0


def test_partition_count_shapes_only_the_files(spark, data_dir):
    rows = _scalar(data_dir, "SELECT COUNT(*) FROM typed_rows")
    (r,) = loads.load_with_partition_count(spark, data_dir).collect()
    assert r["rows_read"] == rows and 1 <= r["data_files"] <= 4 and r["lossless"] is True


# An independent statement of the inference rules, one document at a time.
_WRAPPED = {"$oid": "string", "$date": "timestamp", "$numberDecimal": "decimal(38,18)", "$numberLong": "bigint"}


def _not_json(name):
    raise ValueError(f"not JSON: {name}")


def _loads(text):
    # Numbers keep their text, tagged integer or not; NaN and Infinity are not JSON.
    try:
        return json.loads(text, parse_int=lambda t: ("int", t), parse_float=lambda t: ("num", t),
                          parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None


def _value_type(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, tuple):
        kind, text = v
        return "bigint" if kind == "int" and -(2**63) <= int(text) < 2**63 else "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        element = None
        for item in v:
            element = _merge(element, _value_type(item))
        return ("array", element)
    if len(v) == 1 and next(iter(v)) in _WRAPPED:
        return _WRAPPED[next(iter(v))]
    return ("struct", {k: _value_type(x) for k, x in v.items()})


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if isinstance(a, str) and isinstance(b, str):
        pair = {a, b}
        if pair == {"bigint", "double"}:
            return "double"
        if pair == {"bigint", "decimal(38,18)"}:
            return "decimal(38,18)"
        if pair == {"decimal(38,18)", "double"}:
            return "double"
        return "string"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        keys = set(a[1]) | set(b[1])
        return ("struct", {k: _merge(a[1].get(k), b[1].get(k)) for k in keys})
    return "string"


def _type_text(t):
    if t is None:
        return "string"
    if isinstance(t, str):
        return t
    if t[0] == "array":
        return f"array<{_type_text(t[1])}>"
    return "struct<" + ",".join(f"{k}:{_type_text(t[1][k])}" for k in sorted(t[1])) + ">"


def test_inferred_schema_matches_an_independent_inference(spark, data_dir):
    _, rows = duckdb_rows(data_dir, "SELECT body FROM doc_store WHERE database = 'shop' AND collection = 'orders'")
    want = sorted(("shop", "orders", k, t, n) for k, (t, n) in _independent_schema(r[0] for r in rows).items())
    got = sorted(map(tuple, collections.infer_collection_schema(spark, data_dir).collect()))
    assert got == want


def _compact(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"


def _date_text(inner):
    if isinstance(inner, dict) and list(inner) == ["$numberLong"]:
        inner = ("int", str(inner["$numberLong"]))
    if isinstance(inner, tuple):
        moment = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=int(decimal.Decimal(inner[1])))
    else:
        moment = dt.datetime.fromisoformat(inner)
        moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    utc = moment.astimezone(dt.timezone.utc)
    return utc.strftime("%Y-%m-%dT%H:%M:%S.") + f"{utc.microsecond // 1000:03d}Z"


def _leaves(value, path):
    if isinstance(value, dict) and value and not (len(value) == 1 and next(iter(value)) in _WRAPPED):
        for key, inner in value.items():
            step = f"`{key}`" if "." in key else key
            yield from _leaves(inner, f"{path}.{step}" if path else step)
        return
    if value is None:
        yield path, "null", None
    elif isinstance(value, bool):
        yield path, "boolean", _compact(value)
    elif isinstance(value, tuple):
        yield path, "integer" if value[0] == "int" else "number", value[1]
    elif isinstance(value, str):
        yield path, "string", value
    elif isinstance(value, list):
        yield path, "array", _compact(value)
    elif not value:
        yield path, "object", "{}"
    else:
        (key, inner), = value.items()
        kind = {"$oid": "oid", "$date": "date", "$numberDecimal": "decimal", "$numberLong": "long"}[key]
        text = _date_text(inner) if kind == "date" else (inner if isinstance(inner, str) else _compact(inner))
        yield path, kind, text


def test_leaf_values_match_an_independent_flattening(spark, data_dir):
    _, rows = duckdb_rows(
        data_dir, "SELECT doc_id, body FROM doc_store WHERE database = 'shop' AND collection = 'orders'"
    )
    want = []
    for doc_id, body in rows:
        doc = _loads(body)
        if isinstance(doc, dict):
            want.extend((doc_id, *leaf) for leaf in _leaves(doc, ""))
    got = [tuple(r) for r in collections.document_leaf_values(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _independent_schema(bodies):
    types, documents = {}, {}
    for body in bodies:
        doc = _loads(body) if body is not None else None
        if not isinstance(doc, dict):
            continue
        for key, value in doc.items():
            types[key] = _merge(types.get(key), _value_type(value))
            documents[key] = documents.get(key, 0) + 1
    return {k: (_type_text(types[k]), documents[k]) for k in types}


def test_events_props_schema_matches_an_independent_inference(spark, data_dir):
    _, rows = duckdb_rows(data_dir, "SELECT props FROM events")
    want = sorted((k, t, n) for k, (t, n) in _independent_schema(r[0] for r in rows).items())
    got = sorted(map(tuple, collections.infer_events_props_schema(spark, data_dir).collect()))
    assert got == want


def test_sampled_inference_sees_a_part_of_the_full_inference(spark, data_dir):
    full = {r["field"]: r["documents"] for r in collections.infer_collection_schema(spark, data_dir).collect()}
    sampled = collections.sampled_schema_inference(spark, data_dir).collect()
    assert sampled and all(r["field"] in full and 0 < r["documents"] <= full[r["field"]] for r in sampled)
    assert {r["sampling_ratio"] for r in sampled} == {0.25}


def _as_column(value, t):
    """A raw document value as its column of inferred type ``t`` shows it,
    as a parsed JSON value (null members of structs left out)."""
    if value is None:
        return None
    wrapper = next(iter(value)) if isinstance(value, dict) and len(value) == 1 and next(iter(value)) in _WRAPPED else None
    if t is None or t == "string":
        if isinstance(value, str):
            return value
        # Wrappers are decoded before anything becomes text.
        if wrapper == "$date":
            return _date_text(value["$date"])
        if wrapper and isinstance(value[wrapper], str):
            return value[wrapper]
        return _compact(value)
    if t == "bigint":
        return int(value["$numberLong"] if wrapper else value[1])
    if t == "double":
        return float(value[1])
    if t == "decimal(38,18)":
        return decimal.Decimal(value["$numberDecimal"] if wrapper else value[1])
    if t == "timestamp":
        return _instant(_date_text(value["$date"]))
    if t == "boolean":
        return value
    if t[0] == "array":
        return [_as_column(x, t[1]) for x in value]
    members = {k: _as_column(value.get(k), m) for k, m in t[1].items()}
    return {k: v for k, v in members.items() if v is not None}


def _parsed_cell(text, t):
    if text is None:
        return None
    value = json.loads(text, parse_float=decimal.Decimal)
    return _typed_cell(value, t)


def _typed_cell(value, t):
    if value is None:
        return None
    if t == "double":
        return float(value)
    if t == "decimal(38,18)":
        return decimal.Decimal(value)
    if t == "timestamp":
        return _instant(value)
    if isinstance(t, tuple) and t[0] == "array":
        return [_typed_cell(x, t[1]) for x in value]
    if isinstance(t, tuple):
        return {k: _typed_cell(value[k], t[1][k]) for k in value}
    return value


def _canon(value):
    # Key order does not matter when cells are compared as JSON values.
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(_canon(v) for v in value)
    return value


def test_extracted_cells_match_an_independent_extraction(spark, data_dir):
    _, rows = duckdb_rows(
        data_dir, "SELECT doc_id, body FROM doc_store WHERE database = 'shop' AND collection = 'orders'"
    )
    docs = [(doc_id, _loads(body)) for doc_id, body in rows]
    docs = [(doc_id, doc) for doc_id, doc in docs if isinstance(doc, dict)]
    types = {}
    for _, doc in docs:
        for key, value in doc.items():
            types[key] = _merge(types.get(key), _value_type(value))
    want = sorted(
        ((doc_id, k, _type_text(t), repr(_canon(_as_column(doc.get(k), t)))) for doc_id, doc in docs for k, t in types.items()),
    )
    got = sorted(
        (r["doc_id"], r["field"], r["data_type"], repr(_canon(_parsed_cell(r["value_json"], types[r["field"]]))))
        for r in collections.extract_collection(spark, data_dir).collect()
    )
    assert got == want


def _value_text(value):
    # A nested object is shown as compact JSON; anything else as its leaf text.
    if isinstance(value, dict) and value and not (len(value) == 1 and next(iter(value)) in _WRAPPED):
        return _compact(value)
    ((_, _, text),) = _leaves(value, "")
    return text


def test_partition_key_skew_matches_a_brute_force_count(spark, data_dir):
    _, registry = duckdb_rows(data_dir, "SELECT DISTINCT database, collection, partition_by FROM coll_registry")
    _, rows = duckdb_rows(data_dir, "SELECT database, collection, body FROM doc_store")
    counts = {}
    for db, coll, keys in registry:
        if not keys:
            continue
        groups = counts.setdefault((db, coll, tuple(keys)), {})
        for d, c, body in rows:
            doc = _loads(body) if (d, c) == (db, coll) else None
            if isinstance(doc, dict):
                texts = [_value_text(doc.get(key)) for key in keys]
                groups[tuple(texts)] = groups.get(tuple(texts), 0) + 1
    want = sorted(
        (db, coll, list(keys), sum(g.values()), len(g), max(g.values()), max(g.values()) / sum(g.values()))
        for (db, coll, keys), g in counts.items() if g
    )
    got = sorted(tuple(r) for r in profiles.partition_key_skew(spark, data_dir).collect())
    assert got == [tuple(w) for w in want]
