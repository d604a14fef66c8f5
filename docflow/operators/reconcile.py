"""Reconciling two datasets row by row.

A row's *fingerprint* is the SHA-512 digest of its compact JSON text with the
columns in name order, null columns left out, timestamps in UTC cut to
milliseconds (Spark's JSON writer does the formatting).  Two rows match when
their fingerprints are equal, so differences below a millisecond, and int
versus long, go unnoticed.

The default diff lists expected rows whose fingerprint no actual row has
(``missing``) and actual rows whose fingerprint no expected row has
(``unexpected``); repeats on one side are each listed.  The strict diff
compares typed multisets: schemas must agree and every surplus copy counts.

Both sides are tagged, unioned and aggregated once, by fingerprint or, in the
strict diff, by row as Spark's ``exceptAll`` does. So copies of a row are combined
on each map task before the shuffle, and a row repeated a billion times costs one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.errors import StageError

# Row text as hashed: Spark's JSON writer in UTC with millisecond instants.
FINGERPRINT_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# Row text used to tell exact copies apart: microseconds, nulls written.
EXACT_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "false",
}

EXPAND_CHUNK = 100_000
MARK = "\x01plain:"


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def row_json(df: DataFrame, sort: bool = True, options: dict | None = None) -> Column:
    """Compact JSON text of each row, columns in name order when ``sort``."""
    names = sorted(df.columns) if sort else list(df.columns)
    # The JSON writer gives small decimals an exponent (0E-18). They are written
    # as marked text and lose marks and quotes afterwards; in any other text the
    # mark's control character would be escaped.
    plain = [_marked(_ref(n), df.schema[n].dataType).alias(n) for n in names]
    text = F.to_json(F.struct(*plain), options or FINGERPRINT_JSON_OPTIONS)
    return F.regexp_replace(text, r'"\\u0001plain:([-0-9.]+)"', "$1") if _holds_decimals(df.schema) else text


def _holds_decimals(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.StructType):
        return any(_holds_decimals(f.dataType) for f in data_type.fields)
    if isinstance(data_type, (T.ArrayType, T.MapType)):
        return _holds_decimals(data_type.elementType if isinstance(data_type, T.ArrayType) else data_type.valueType)
    return isinstance(data_type, T.DecimalType)


def _marked(value: Column, data_type: T.DataType) -> Column:
    """A value with its decimals, at any depth, as marked text."""
    if not _holds_decimals(data_type):
        return value
    if isinstance(data_type, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_marked(value[f.name], f.dataType).alias(f.name) for f in data_type.fields]))
    if isinstance(data_type, T.ArrayType):
        return F.transform(value, lambda x: _marked(x, data_type.elementType))
    if isinstance(data_type, T.MapType):
        return F.transform_values(value, lambda _, x: _marked(x, data_type.valueType))
    return F.concat(F.lit(MARK), value.cast("string"))


def fingerprint_column(df: DataFrame, bits: int = 512) -> Column:
    return F.sha2(row_json(df), bits)


def fingerprint(df: DataFrame, bits: int = 512, column: str = "fingerprint") -> DataFrame:
    """The frame with a fingerprint column added (hex digest)."""
    return df.withColumn(column, fingerprint_column(df, bits))


def to_documents(df: DataFrame, column: str = "doc") -> Column:
    """One compact JSON document per row, columns in frame order, null
    columns left out, values written as the fingerprint writes them."""
    return row_json(df, sort=False).alias(column)


def utc_text(column: Column, data_type: T.DataType, session_tz: str) -> Column:
    """A column cast to string, instants rendered in UTC."""
    if isinstance(data_type, T.TimestampType) and session_tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC"):
        column = F.to_utc_timestamp(column, session_tz)
    return column.cast("string")


def stringify(df: DataFrame) -> DataFrame:
    """Every column cast to string under its own name; nulls stay null."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    return df.select(*[utc_text(_ref(f.name), f.dataType, tz).alias(f.name) for f in df.schema.fields])


def _exact_key(df: DataFrame, strict: bool) -> Column:
    cols = []
    for f in df.schema.fields:
        c = _ref(f.name)
        if strict and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            # -0.0 equals 0.0; NaN stays NaN and equals itself.
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c).alias(f.name)
        else:
            c = c.alias(f.name)
        cols.append(c)
    return F.sha2(F.to_json(F.struct(*cols), EXACT_JSON_OPTIONS), 256)


def expand(df: DataFrame, count: str = "_copies", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count`` times.  Counts are split into chunks of at
    most ``chunk`` first, and chunks are spread over partitions before they
    are expanded, so no single task or array holds a huge group."""
    c = F.col(count)
    chunks = df.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((c - 1) / chunk).cast("bigint"))),
    ).withColumn("_n", F.least(c - F.col("_chunk") * chunk, F.lit(chunk)))
    # Only multi-chunk groups need spreading; AQE keeps this cheap otherwise.
    chunks = chunks.repartition("_key", "_chunk") if "_key" in df.columns else chunks
    return chunks.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n")))).drop(
        "_chunk", "_n", "_i"
    )


def _tag(df: DataFrame, columns, side: str) -> DataFrame:
    return df.select(
        *columns,
        F.lit(1 if side == "e" else 0).cast("bigint").alias("_e"),
        F.lit(1 if side == "a" else 0).cast("bigint").alias("_a"),
    )


def _per_fingerprint(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """How often each fingerprint (``_fp``) occurs on either side."""
    e = _tag(expected, [fingerprint_column(expected).alias("_fp")], "e")
    a = _tag(actual, [fingerprint_column(actual).alias("_fp")], "a")
    return e.unionByName(a).groupBy("_fp").agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))


def diff(expected: DataFrame, actual: DataFrame, strict: bool = False) -> DataFrame:
    """Rows found on one side only, with ``side`` 'missing' (expected only)
    or 'unexpected' (actual only) and all columns unchanged.

    Only fingerprints are shuffled and counted; the rows of those that one side
    lacks are then picked from their table, where repeats are as they were."""
    if strict:
        return strict_diff(expected, actual)
    found = _per_fingerprint(expected, actual)

    def only(df: DataFrame, other: str, side: str) -> DataFrame:
        rows = fingerprint(df, column="_fp").join(found.where(F.col(other) == 0).select("_fp"), "_fp", "left_semi")
        return rows.select(F.lit(side).alias("side"), *[_ref(c) for c in df.columns])

    return only(expected, "_a", "missing").unionByName(only(actual, "_e", "unexpected"), allowMissingColumns=True)


def check_same_schema(expected: DataFrame, actual: DataFrame) -> None:
    e = [(f.name, f.dataType) for f in expected.schema.fields]
    a = [(f.name, f.dataType) for f in actual.schema.fields]
    if e != a:
        raise StageError(
            "schemas differ: "
            + ", ".join(f"{n}:{t.simpleString()}" for n, t in e)
            + " versus "
            + ", ".join(f"{n}:{t.simpleString()}" for n, t in a)
        )


def _surplus(joined: DataFrame):
    missing = joined.where(F.col("_e") > F.col("_a")).withColumn("_copies", F.col("_e") - F.col("_a"))
    unexpected = joined.where(F.col("_a") > F.col("_e")).withColumn("_copies", F.col("_a") - F.col("_e"))
    return missing, unexpected


def strict_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Typed multiset difference: every surplus copy of a row is listed.
    Null equals null, NaN equals NaN, -0.0 equals 0.0, instants compare to
    the microsecond and strings exactly.  One aggregation over both tagged
    sides counts each distinct row's copies per side, as ``exceptAll`` does,
    keeping one original row for the output."""
    check_same_schema(expected, actual)

    def keyed(df):
        return [_exact_key(df, True).alias("_key"), F.struct(*[_ref(c) for c in df.columns]).alias("_row")]

    tagged = _tag(expected, keyed(expected), "e").unionByName(_tag(actual, keyed(actual), "a"))
    joined = tagged.groupBy("_key").agg(F.first("_row").alias("_row"), F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))
    missing, unexpected = _surplus(joined)
    return expand(missing).select(F.lit("missing").alias("side"), "_row.*").unionByName(
        expand(unexpected).select(F.lit("unexpected").alias("side"), "_row.*")
    )


def _groupable(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.MapType):
        return False
    if isinstance(data_type, T.ArrayType):
        return _groupable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_groupable(f.dataType) for f in data_type.fields)
    return True


def strict_summary(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: expected_rows, actual_rows and the surplus copies on each
    side (missing, unexpected) under strict equality, in a single job.

    The tagged sides are grouped by the columns themselves (Spark's grouping
    already treats NaN as equal to NaN and -0.0 as 0.0); only map columns,
    which cannot be grouped, are compared through their JSON text.
    """
    check_same_schema(expected, actual)

    def columns(df):
        return [
            _ref(f.name) if _groupable(f.dataType) else F.to_json(_ref(f.name), EXACT_JSON_OPTIONS).alias(f.name)
            for f in df.schema.fields
        ]

    tagged = _tag(expected, columns(expected), "e").unionByName(_tag(actual, columns(actual), "a"))
    grouped = tagged.groupBy(*[_ref(c) for c in expected.columns]).agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))
    return grouped.agg(
        F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_e") - F.col("_a"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_e"), F.lit(0))), F.lit(0)).cast("bigint").alias("unexpected"),
    )


def counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: expected_rows, actual_rows, missing, unexpected, equal.

    Both sides' fingerprints are tagged, unioned and counted per fingerprint
    in one aggregation (copies combine map-side, so a hot row costs one row
    per task in the shuffle); a global sum follows.
    """
    result = _per_fingerprint(expected, actual).agg(
        F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.coalesce(F.sum(F.when(F.col("_a") == 0, F.col("_e"))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("_e") == 0, F.col("_a"))), F.lit(0)).cast("bigint").alias("unexpected"),
    )
    return result.withColumn("equal", (F.col("missing") == 0) & (F.col("unexpected") == 0))


def equal(expected: DataFrame, actual: DataFrame) -> bool:
    """True when the diff lists no rows; two frames without rows are equal
    whatever their columns."""
    row = counts(expected, actual).first()
    return bool(row["equal"])
