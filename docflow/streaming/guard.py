"""Streaming input and the stages' batch-only guard.

Both stages are batch-only: a load whose input is a streaming frame and an
extract asked to run in streaming mode fail before touching any store.
:func:`stream_table` opens a Parquet table as a stream, which is how such an
input typically arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.errors import StageError


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table opened as a stream with the table's own schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def refuse_streaming(df: DataFrame, stage: str, stats: dict | None = None) -> None:
    """Raise when the frame is a stream."""
    if df.isStreaming:
        raise StageError(f"{stage} does not support streaming mode", stats)
