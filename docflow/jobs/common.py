"""Shared plumbing of the jobs: reading the tables of a data folder and
finding scratch space for the collections a job writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow import session
from docflow.sources.collection import Collection
from docflow.sources.docstore import DocumentStore


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``{data_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(spark: SparkSession, data_dir: str) -> DocumentStore:
    """The document store dump of a data folder."""
    return DocumentStore(table(spark, data_dir, "doc_store"))


def target(spark: SparkSession, label: str, name: str, format: str = "parquet", database: str = "db") -> Collection:
    """A new, not yet existing file collection in the job's scratch space."""
    return Collection(session.scratch_dir(spark, label), database, name, format)


def view_name(label: str) -> str:
    """A view name unique to one run of a job."""
    import uuid

    return f"{label}_{uuid.uuid4().hex[:8]}"


# Reference SQL (DuckDB): a body is a document when it is valid JSON whose
# first non-blank character opens an object.
JSON_OBJECT_BODY_SQL = "json_valid(body) AND regexp_matches(body, '^[ \\t\\n\\r]*[{]')"
