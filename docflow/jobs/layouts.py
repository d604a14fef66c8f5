"""Jobs that show the four partition layouts on the document store dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.jobs.common import table
from docflow.operators.layout import distribute


def keep_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay doc_store out with neither a count nor keys: no row moves, and
    the partition count stays what it was."""
    frame = table(spark, data_dir, "doc_store")
    laid_out = distribute(frame)
    same = laid_out.rdd.getNumPartitions() == frame.rdd.getNumPartitions()
    return laid_out.agg(F.count(F.lit(1)).alias("rows")).withColumn("same_partitions", F.lit(same))


def round_robin_repartition(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Spread doc_store round-robin over ``n`` partitions; one row per
    partition id with its row count, empty partitions included."""
    laid_out = distribute(table(spark, data_dir, "doc_store"), num_partitions=n)
    tagged = laid_out.withColumn("partition_id", F.spark_partition_id())
    counts = tagged.groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def hash_partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-partition doc_store by database and collection (Spark picks the
    count); per pair, its rows and the number of partitions holding them."""
    laid_out = distribute(table(spark, data_dir, "doc_store"), partition_by=["database", "collection"])
    tagged = laid_out.withColumn("_pid", F.spark_partition_id())
    return tagged.groupBy("database", "collection").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_pid").cast("int").alias("partitions"),
    )


def hash_partition_by_key_into_n(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Hash-partition doc_store by database and collection into exactly
    ``n`` partitions; per pair, its rows, partitions and partition id."""
    laid_out = distribute(table(spark, data_dir, "doc_store"), num_partitions=n, partition_by=["database", "collection"])
    total = laid_out.rdd.getNumPartitions()
    tagged = laid_out.withColumn("_pid", F.spark_partition_id())
    return tagged.groupBy("database", "collection").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_pid").cast("int").alias("partitions"),
        F.min("_pid").cast("int").alias("partition_id"),
    ).withColumn("num_partitions", F.lit(total).cast("int"))


# Reference SQL (DuckDB over the same tables).
KEEP_LAYOUT_SQL = "SELECT COUNT(*) AS rows, TRUE AS same_partitions FROM doc_store"
ROWS_PER_PAIR_SQL = """
SELECT database, collection, COUNT(*) AS rows, 1 AS partitions
FROM doc_store GROUP BY database, collection
"""
