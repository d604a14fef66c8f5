"""Repairs of collections in place: a field of mixed types gets one type, and a
faulty copy of a table gets the rows of its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow import session
from docflow.errors import StageError
from docflow.functions import documents as D
from docflow.operators import reconcile
from docflow.operators.extract import extract
from docflow.operators.load import LoadResult, load
from docflow.sources.collection import Collection


def field_to_decimal(spark: SparkSession, target: Collection, field: str, view: str, precision: int = 18, scale: int = 2) -> LoadResult:
    """Rewrite a collection over itself with one of its columns as a decimal.

    The column holds JSON values as text.  Numbers, numeric wrappers and strings
    that hold a number are rounded half-up; every other value becomes null and is
    kept in ``rejected``.  A column that is a decimal already keeps its values, so
    the repair can be run again."""
    stored = extract(spark, target, view=view).df
    former = F.col(field).cast("string")
    number = D.as_decimal(former, precision, scale)
    rejected = F.when(F.col("_number").isNull() & (former != "null"), former)
    if "rejected" in stored.columns:
        rejected = F.coalesce(rejected, "rejected")
    converted = stored.withColumn("_number", number).withColumn("rejected", rejected).withColumn(field, F.col("_number")).drop("_number")
    return load(spark, converted, target, mode="Overwrite", on_self_overwrite="detach")


def replica_repairs(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """What each row of ``copy`` needs to match ``source``, one row per key that
    needs anything: the ``action`` (insert, delete or replace), the ``copies`` that
    the copy holds of it, and for a replacement the names of the columns that
    differ in any of them.

    Keys are unique in the source.  Values are equal as in the strict diff: null
    equals null, NaN equals NaN, -0.0 equals 0.0.  Equal rows of the copy are
    counted before they travel, so a key repeated many times costs no more."""
    reconcile.check_same_schema(source, copy)
    values = [c for c in source.columns if c != key]
    held = copy.groupBy(*[F.col(f"`{c}`") for c in copy.columns]).agg(F.count("*").alias("copies"))
    held = held.select(F.col(f"`{key}`").alias("held_key"), F.struct(*[F.col(f"`{c}`") for c in values]).alias("held"), "copies")
    true = source.select(F.col(f"`{key}`").alias("true_key"), F.struct(*[F.col(f"`{c}`") for c in values]).alias("true"))
    both = true.join(held, F.col("true_key").eqNullSafe(F.col("held_key")), "full")
    differ = [F.when(~F.col("true")[c].eqNullSafe(F.col("held")[c]), F.lit(c)) for c in sorted(values)]
    both = both.select(
        F.when(F.col("true").isNotNull(), F.col("true_key")).otherwise(F.col("held_key")).alias(key),
        F.when(F.col("held").isNull(), "insert").when(F.col("true").isNull(), "delete").otherwise("replace").alias("action"),
        F.coalesce("copies", F.lit(0)).alias("copies"),
        F.array_compact(F.array(*differ)).alias("differ"),
    )
    found = both.groupBy(key, "action").agg(
        F.sum("copies").alias("copies"), *[F.max(F.array_contains("differ", c)).alias(f"_{k}") for k, c in enumerate(sorted(values))]
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"_{k}"), F.lit(c)) for k, c in enumerate(sorted(values))]))
    changed = F.when(F.col("action") == "replace", changed).otherwise(F.array().cast("array<string>"))
    found = found.select(key, "action", "copies", changed.alias("changed_columns"))
    return found.where((F.col("action") != "replace") | (F.col("copies") != 1) | (F.size("changed_columns") > 0))


def repair_replica(spark: SparkSession, source: DataFrame, target: Collection, key: str) -> DataFrame:
    """Make a copied collection hold exactly the rows of ``source``, and return
    the repairs that it took (see :func:`replica_repairs`).

    The repairs are written down first and applied in one overwrite, after which
    the collection is compared with the source again.  Run again, it finds
    nothing to repair."""
    noted = session.scratch_dir(spark, "repairs")
    replica_repairs(source, target.load(spark, source.schema), key).write.parquet(noted)
    repairs = spark.read.parquet(noted)
    if repairs.isEmpty():
        return repairs
    same = lambda df, rows: df[key].eqNullSafe(rows["_key"])
    touched = repairs.select(F.col(key).alias("_key"), F.col("action").alias("_action"))
    stored = target.load(spark, source.schema)
    kept = stored.join(touched, same(stored, touched), "left_anti")
    wanted = touched.where("_action <> 'delete'")
    load(spark, kept.unionByName(source.join(wanted, same(source, wanted), "left_semi")), target, mode="Overwrite", on_self_overwrite="detach")
    left = reconcile.strict_summary(source, target.load(spark, source.schema)).first()
    if left["missing"] or left["unexpected"]:
        raise StageError(f"{target.label} still differs from its source after the repair", {"missing": left["missing"], "unexpected": left["unexpected"]})
    return repairs
