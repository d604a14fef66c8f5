"""Fingerprints and diffs against brute-force versions."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import math
import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from docflow.operators import reconcile


def table(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _json_string(s: str) -> str:
    out = ['"']
    for ch in s:
        o = ord(ch)
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif o < 0x20:
            out.append({8: "\\b", 12: "\\f", 10: "\\n", 13: "\\r", 9: "\\t"}.get(o, "\\u%04X" % o))
        else:
            out.append(ch)
    return "".join(out) + '"'


def _jvm_double(x: float) -> str:
    if math.isnan(x):
        return '"NaN"'
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = format(decimal.Decimal(repr(x)), "f")
        return text if "." in text else text + ".0"
    sign, digits, exp = decimal.Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(exp + len(digits) - 1)


def _value(v, type_name):
    if isinstance(v, bool):
        return "true" if v else "false"
    if type_name.startswith("decimal"):
        scale = int(type_name.split(",")[1].rstrip(")"))
        return format(v.quantize(decimal.Decimal(1).scaleb(-scale)), "f")
    if isinstance(v, float):
        return _jvm_double(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, str):
        return _json_string(v)
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
        return '"' + v.strftime("%Y-%m-%dT%H:%M:%S.") + "%03d" % (v.microsecond // 1000) + 'Z"'
    if isinstance(v, dt.date):
        return '"' + v.isoformat() + '"'
    raise TypeError(type(v))


def brute_fingerprint(row, types):
    d = row.asDict()
    text = "{" + ",".join(_json_string(k) + ":" + _value(d[k], types[k]) for k in sorted(d) if d[k] is not None) + "}"
    return hashlib.sha512(text.encode("utf-8")).hexdigest()


def test_fingerprints_follow_the_written_rules(spark, sf001):
    # Odd values made up for the test: control characters, quotes, NaN, -0.0.
    odd = spark.createDataFrame(
        [
            (1, 'a"b\\c\x01\x1f\n\té​', float("nan"), 5e-4, decimal.Decimal("1.5"), dt.datetime(2026, 1, 1, 0, 0, 0, 123456)),
            (2, None, -0.0, 1.0e7, decimal.Decimal("-0.001"), None),
        ],
        "id bigint, s string, r double, q double, m decimal(38,18), t timestamp",
    )
    for df in (odd, table(spark, sf001, "typed_rows")):
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        got = df.select(reconcile.fingerprint_column(df).alias("fp"), *df.columns).collect()
        for r in got:
            row = r.asDict()
            fp = row.pop("fp")
            assert fp == brute_fingerprint(Row(**row), types)


def _naive_diff(expected, actual):
    e = expected.withColumn("_fp", reconcile.fingerprint_column(expected))
    a = actual.withColumn("_fp", reconcile.fingerprint_column(actual))
    missing = e.join(a.select("_fp").distinct(), "_fp", "left_anti").drop("_fp")
    unexpected = a.join(e.select("_fp").distinct(), "_fp", "left_anti").drop("_fp")
    return missing.select(F.lit("missing").alias("side"), "*").unionByName(
        unexpected.select(F.lit("unexpected").alias("side"), "*")
    )


def _multiset(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_diff_matches_a_naive_anti_join(spark, sf001, data_root):
    for folder in (sf001, os.path.join(data_root, "odd")):
        typed, replica = table(spark, folder, "typed_rows"), table(spark, folder, "replica_rows")
        assert _multiset(reconcile.diff(typed, replica)) == _multiset(_naive_diff(typed, replica))


def test_strict_diff_matches_except_all(spark, sf001, data_root):
    for folder in (sf001, os.path.join(data_root, "odd")):
        typed, replica = table(spark, folder, "typed_rows"), table(spark, folder, "replica_rows")
        want = typed.exceptAll(replica).select(F.lit("missing").alias("side"), "*").unionByName(
            replica.exceptAll(typed).select(F.lit("unexpected").alias("side"), "*")
        )
        got = reconcile.strict_diff(typed, replica)
        assert got.count() == want.count()
        summary = reconcile.strict_summary(typed, replica).first()
        assert summary["missing"] == typed.exceptAll(replica).count()
        assert summary["unexpected"] == replica.exceptAll(typed).count()


def test_counts_and_equality(spark, sf001):
    typed, replica = table(spark, sf001, "typed_rows"), table(spark, sf001, "replica_rows")
    naive = _naive_diff(typed, replica)
    row = reconcile.counts(typed, replica).first()
    assert row["missing"] == naive.where("side = 'missing'").count()
    assert row["unexpected"] == naive.where("side = 'unexpected'").count()
    assert row["expected_rows"] == typed.count() and row["actual_rows"] == replica.count()
    assert reconcile.equal(typed, typed.union(typed))
    empty_a = spark.createDataFrame([], "a int")
    empty_b = spark.createDataFrame([], "b string, c double")
    assert reconcile.equal(empty_a, empty_b)


def test_expand_repeats_rows_in_bounded_chunks(spark):
    df = spark.createDataFrame([("x", 1), ("y", 7), ("z", 3)], "_key string, _copies bigint")
    out = reconcile.expand(df, chunk=3)
    assert sorted((r["_key"], r["n"]) for r in out.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).collect()) == [
        ("x", 1), ("y", 7), ("z", 3),
    ]


def test_a_heavily_repeated_row_is_collapsed_before_the_join(spark):
    hot = spark.range(50_000).select(F.lit(1).alias("a"), F.lit("same").alias("b"))
    other = spark.createDataFrame([(2, "other")], "a int, b string")
    expected = hot.unionByName(other)
    actual = spark.createDataFrame([(2, "other")], "a int, b string")
    d = reconcile.diff(expected, actual)
    assert d.where("side = 'missing'").count() == 50_000
    assert reconcile._per_fingerprint(expected, expected).count() == 2


def test_stringify_forms(spark):
    df = spark.createDataFrame(
        [(-5, True, dt.date(2026, 1, 2), decimal.Decimal("1.5"), dt.datetime(2026, 1, 1, 1, 2, 3, 450000), None)],
        "i int, b boolean, d date, m decimal(38,18), t timestamp, n string",
    )
    row = reconcile.stringify(df).first()
    assert row == ("-5", "true", "2026-01-02", "1.500000000000000000", "2026-01-01 01:02:03.45", None)


def test_small_decimals_are_written_without_an_exponent(spark):
    df = spark.sql("select cast('0' as decimal(38,18)) a, cast('0.0000001' as decimal(38,18)) b, 'x' c")
    assert df.select(reconcile.row_json(df)).first()[0] == '{"a":0.000000000000000000,"b":0.000000100000000000,"c":"x"}'


def test_decimals_inside_other_values_are_written_plainly(spark):
    # Made-up values.
    sql = """SELECT named_struct('a', cast(0 AS decimal(38,18)), 'b', cast(null AS decimal(5,2))) AS s,
                    array(cast(1.5 AS decimal(38,18)), null) AS r, map('k', cast(0 AS decimal(20,10))) AS m,
                    cast(null AS struct<a: decimal(5,2)>) AS n"""
    text = spark.sql(sql).transform(lambda df: df.select(reconcile.to_documents(df))).first()[0]
    assert text == '{"s":{"a":0.000000000000000000},"r":[1.500000000000000000,null],"m":{"k":0.0000000000}}'
