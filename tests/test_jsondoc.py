"""The per-document JSON rules, on small bodies made up for the tests."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from docflow.functions import jsondoc as J


def test_classification_follows_rfc_8259():
    assert J.parse('{"a": 1}')[0] == "object"
    assert J.parse('  {"a": 1}\n')[0] == "object"
    assert J.parse('{"a": 1, "a": 2}') == ("object", {"a": "2"})
    for text in ["null", "3", '"x"', "[]", "[1, {}]", "true"]:
        assert J.parse(text)[0] == "not_object", text
    for text in ["", "   ", '{"a": 1', "{'a': 1}", "NaN", '{"a": NaN}', '{"a": 01}', "{} {}", "﻿{}"]:
        assert J.parse(text)[0] == "unparseable", repr(text)


def test_kinds_and_wrappers():
    doc = J.parse(
        '{"i": 1, "f": 1.0, "e": 1e3, "s": "x", "b": false, "n": null, "a": [], "o": {"x": 1},'
        ' "oid": {"$oid": "65f0"}, "d": {"$date": "2026-01-01T00:00:00Z"},'
        ' "dec": {"$numberDecimal": "1.5"}, "l": {"$numberLong": "9"}, "two": {"$oid": "1", "x": 2}}'
    )[1]
    kinds = {k: J.kind(v) for k, v in doc.items()}
    assert kinds == {
        "i": "integer", "f": "number", "e": "number", "s": "string", "b": "boolean", "n": "null",
        "a": "array", "o": "object", "oid": "oid", "d": "date", "dec": "decimal", "l": "long", "two": "object",
    }


def test_numbers_keep_their_text():
    doc = J.parse('{"p": 1.50, "q": -0, "r": 12345678901234567890123}')[1]
    assert J.value_text(doc["p"]) == "1.50"
    assert J.compact(doc) == '{"p":1.50,"q":-0,"r":12345678901234567890123}'
    assert J.inferred_type(doc["r"]) == "double"


def test_dates_in_both_forms():
    iso = J.parse('{"$date": "2026-02-12T04:49:38.307+02:00"}')[1]
    millis = J.parse('{"$date": {"$numberLong": "1764041208794"}}')[1]
    assert J.value_text(iso) == "2026-02-12T02:49:38.307Z"
    assert J.value_text(millis) == "2025-11-25T03:26:48.794Z"


def _infer(bodies):
    texts = []
    for b in bodies:
        node = J.type_node()
        J.note_types(node, J.parse(b)[1]["v"])
        texts.append(J.node_text(node))
    return J.type_text(J.merged_nodes(texts))


def test_inference_merge_rules():
    assert _infer(['{"v": 1}', '{"v": 2.5}']) == "double"
    assert _infer(['{"v": 1}', '{"v": {"$numberDecimal": "2"}}']) == "decimal(38,18)"
    assert _infer(['{"v": 1.5}', '{"v": {"$numberDecimal": "2"}}']) == "double"
    assert _infer(['{"v": 1}', '{"v": "x"}']) == "string"
    assert _infer(['{"v": true}', '{"v": 1}']) == "string"
    assert _infer(['{"v": {"$oid": "ab"}}', '{"v": "cd"}']) == "string"
    assert _infer(['{"v": {"$date": "2026-01-01T00:00:00Z"}}']) == "timestamp"
    assert _infer(['{"v": {"$numberLong": "7"}}', '{"v": 3}']) == "bigint"
    assert _infer(['{"v": null}']) == "string"
    assert _infer(['{"v": []}']) == "array<string>"
    assert _infer(['{"v": [1, 2.0]}', '{"v": []}']) == "array<double>"
    assert _infer(['{"v": {"b": 1}}', '{"v": {"a": [true]}}']) == "struct<a:array<boolean>,b:bigint>"
    assert _infer(['{"v": {"b": 1}}', '{"v": [1]}']) == "string"
    assert _infer(['{"v": {}}']) == "struct<>"
    assert _infer(['{"v": {"x": null}}']) == "struct<x:string>"


_values = st.recursive(
    st.one_of(
        st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.floats(allow_nan=False, allow_infinity=False),
        st.text(max_size=5),
    ),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=3)),
    max_leaves=8,
)


@given(st.lists(_values, min_size=1, max_size=4))
def test_inference_does_not_depend_on_document_order(values):
    bodies = [json.dumps({"v": v}) for v in values]
    assert _infer(bodies) == _infer(list(reversed(bodies)))


@given(_values)
def test_compact_text_round_trips(value):
    text = json.dumps({"v": value})
    doc = J.parse(text)[1]
    assert json.loads(J.compact(doc)) == json.loads(text)


def test_leaves_flatten_objects_but_not_arrays():
    doc = J.parse('{"a": {"b.c": {"d": 1}, "e": []}, "f": {}, "g": {"$oid": "ff"}, "h": [{"x": 1}]}')[1]
    assert J.leaves(doc) == [
        ("a.`b.c`.d", "integer", "1"),
        ("a.e", "array", "[]"),
        ("f", "object", "{}"),
        ("g", "oid", "ff"),
        ("h", "array", '[{"x":1}]'),
    ]


def test_declared_conversion_nulls_what_does_not_fit():
    convert = J.convert_declared
    doc = J.parse(
        '{"a": "12.345", "b": 12.344, "c": {"$numberDecimal": "0.005"}, "d": "n/a", "e": 1e2,'
        ' "f": {"$numberLong": "42"}, "g": 4.0, "h": true, "i": {"$oid": "ab"}, "j": {"x": 1}}'
    )[1]
    dec = ("decimal", 18, 2)
    assert convert(doc["a"], dec) == "12.35"
    assert convert(doc["b"], dec) == "12.34"
    assert convert(doc["c"], dec) == "0.01"
    assert convert(doc["d"], dec) is None
    assert convert(doc["e"], dec) == "100.00"
    assert convert(doc["f"], ("bigint",)) == 42
    assert convert(doc["g"], ("bigint",)) is None
    assert convert(doc["h"], ("boolean",)) is True
    assert convert(doc["i"], ("string",)) == "ab"
    assert convert(doc["j"], ("string",)) == '{"x":1}'
    assert convert(J.parse('{"v": 12345678901234567890}')[1]["v"], ("decimal", 18, 2)) is None


def test_large_decimals_and_numbers_of_any_length():
    decimal = ("decimal", 38, 18)
    assert J.convert_inferred({"$numberDecimal": "12345678901.5"}, decimal) == "12345678901.500000000000000000"
    assert J.convert_inferred(J.parse('{"a": 99999999999}')[1]["a"], decimal) == "99999999999.000000000000000000"
    long = J.parse('{"a": ' + "9" * 5000 + "}")[1]["a"]
    assert J.inferred_type(long) == "double"
    assert J.convert_inferred(long, ("bigint",)) is None


def test_half_surrogates_stay_escaped():
    # Made-up text with half a surrogate pair, which is valid JSON.
    value = J.parse('{"a": "x\\ud83d"}')[1]
    assert J.compact(value) == '{"a":"x\\ud83d"}'
