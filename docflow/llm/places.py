"""Places of rows in a sorted table, however many rows a group has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflow.llm.tables import settled, small_side

ROWS = 200_000  # in a range, about


def numbered(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``df`` with ``place``, from 1 in each ``group``, and ``of``, the group's
    rows. ``group`` has no nulls.

    Rows are written in ranges of about equal size, so a group may span many of
    them; a row's place is its place in the range after the rows of the group's
    earlier ranges. Reruns differ only among rows that ``order`` leaves equal."""
    df = settled(df)
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + df.count() // ROWS)
    laid = settled(df.repartitionByRange(ranges, group, *order).withColumn("range", F.spark_partition_id()))
    counts = laid.groupBy(group, "range").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    earlier = F.sum("rows").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    counts = counts.select(group, "range", earlier.alias("earlier"), F.sum("rows").over(whole).alias("of"))
    place = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    placed = laid.withColumn("place", place).join(small_side(settled(counts)), [group, "range"])
    return placed.withColumn("place", F.col("earlier") + F.col("place")).drop("range", "earlier")
