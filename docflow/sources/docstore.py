"""A document store delivered as a dump table.

The dump has one row per exported document: ``doc_id``, ``database``,
``collection`` and the ``body`` as relaxed extended JSON, plus export
metadata.  A collection of the store is the rows of one (database,
collection) pair, compared exactly.  Extraction keeps the rows whose body is
a JSON object; the others are set aside by :meth:`DocumentStore.quarantine`.

Reading a collection filters on the two key columns, which reach the Parquet
scan as pushed filters (and prune folders when the dump is partitioned by
them, see :meth:`DocumentStore.split_by_collection`).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow import session
from docflow.functions import documents as D
from docflow.functions import store_options

log = logging.getLogger(__name__)

KEY_COLUMNS = ("database", "collection")


@dataclass
class DocumentStore:
    """A dump of many collections, one row per exported document."""

    frame: DataFrame
    body: str = "body"

    @classmethod
    def read(cls, spark: SparkSession, path: str, format: str = "parquet", options: dict | None = None):
        """Open a dump stored at ``path``; options go to the source unchanged."""
        return cls(spark.read.format(format).options(**(options or {})).load(path))

    def scan(self, database: str, collection: str) -> DataFrame:
        """Every row of one collection exactly as stored: repeats, later
        versions and malformed bodies included."""
        return self.frame.where((F.col("database") == F.lit(database)) & (F.col("collection") == F.lit(collection)))

    def parsing(self, frame: DataFrame | None = None) -> DataFrame:
        """Rows ready for per-body Python work (see
        :func:`docflow.session.spread_for_python`); filters stay below."""
        frame = self.frame if frame is None else frame
        return session.spread_for_python(frame)

    def with_status(self, frame: DataFrame | None = None) -> DataFrame:
        """Rows with ``body_status``: object, not_object or unparseable."""
        return self.parsing(frame).withColumn("body_status", D.body_status(F.col(self.body)))

    def documents(self, database: str | None = None, collection: str | None = None) -> DataFrame:
        """Rows whose body is a JSON object, of one collection or of all."""
        frame = self.frame if database is None else self.scan(database, collection)
        return self.parsing(frame).where(D.is_document(F.col(self.body)))

    def quarantine(self) -> DataFrame:
        """Rows whose body is not a JSON object, with the reason:
        'unparseable' for text that is not JSON, 'not_object' for other JSON."""
        status = D.body_status(F.col(self.body))
        return self.parsing().withColumn("reason", status).where(F.col("reason") != "object")

    def collection(
        self, database: str, name: str, options: dict | None = None, carry=(), schema: T.StructType | None = None
    ) -> "StoreCollection":
        """One collection as a source for :func:`docflow.operators.extract.extract`;
        ``schema`` skips inference when the inferred schema is already known."""
        return StoreCollection(self, database, name, dict(options or {}), tuple(carry), schema)

    def infer_all(self) -> dict:
        """``{(database, collection): (documents, schema)}`` for every
        collection of the dump, from a single pass over the bodies."""
        fields: dict = {}
        for r in D.field_types(self.parsing(), self.body, KEY_COLUMNS).collect():
            fields.setdefault((r["database"], r["collection"]), []).append(r)
        return {key: (sum(r["documents"] for r in rows if r["field"] is None), D.schema_of(rows)) for key, rows in fields.items()}

    def is_split_by_collection(self) -> bool:
        """True when every file of the dump already sits under
        ``database=.../collection=...`` folders, so that filters on the two
        keys prune folders and a split copy would gain nothing."""
        files = self.frame.inputFiles()
        return bool(files) and all(
            any(p.startswith("database=") for p in f.split("/")) and any(p.startswith("collection=") for p in f.split("/"))
            for f in files
        )

    def split_by_collection(self, spark: SparkSession, path: str) -> "DocumentStore":
        """Write the dump once, partitioned by database and collection, and
        return a store over that copy, so that reading one collection reads
        only its folder.  Worth it when many collections are extracted from
        one large dump."""
        self.frame.write.mode("errorifexists").partitionBy(*KEY_COLUMNS).parquet(path)
        # The explicit schema keeps the key columns as strings.
        return DocumentStore(spark.read.schema(self.frame.schema).parquet(path), self.body)


@dataclass
class StoreCollection:
    """One collection of a :class:`DocumentStore`, read with inferred columns.

    Columns and types follow the inference rules of
    :func:`docflow.functions.jsondoc.type_text`: wrappers become string,
    timestamp, decimal(38,18) or bigint; conflicting types become string.
    ``carry`` names dump columns (such as ``doc_id``) kept next to the
    document's own, under the prefix ``_store_``.
    """

    store: DocumentStore
    database: str
    name: str
    options: dict = field(default_factory=dict, repr=False)
    carry: tuple = ()
    schema: T.StructType | None = None

    @property
    def label(self) -> str:
        return f"{self.database}.{self.name}"

    def rows(self) -> DataFrame:
        """The collection's rows as stored; bodies that are not JSON objects
        drop out of inference and parsing on their own, and so do documents
        that don't meet a ``filter`` among the read options."""
        return self.store.parsing(self.store.scan(self.database, self.name))

    def _kept(self, schema: T.StructType) -> T.StructType:
        """The columns that a ``projection`` among the read options keeps."""
        names = store_options.projected(self.options)
        return schema if names is None else T.StructType([f for f in schema.fields if f.name in names])

    def infer_schema(self, sampling_ratio: float | None = None, seed: int = 17) -> T.StructType:
        """The inferred schema; the type summaries it is built from are
        bounded by the variety of the documents, not their number."""
        rows = self.rows()
        if sampling_ratio is not None and sampling_ratio < 1.0:
            rows = rows.sample(fraction=sampling_ratio, seed=seed)
        return D.schema_of(D.field_types(rows, self.store.body, meets=store_options.meeting(self.options)).collect())

    def read(self, spark: SparkSession, schema: T.StructType | None = None, declared: bool = False) -> DataFrame:
        """The collection as a frame: inferred columns, or the given schema
        when ``declared`` (values that don't fit become null)."""
        if schema is None:
            schema = self._kept(self.schema if self.schema is not None else self.infer_schema())
        _require_case_sensitivity(spark, schema)
        carried = [F.col(c).alias(f"_store_{c}") for c in self.carry]
        rows = self.rows().select(*carried, F.col(self.store.body).alias("_body"))
        parsed = D.typed_documents(rows, "_body", schema, declared, store_options.meeting(self.options))
        return parsed.select(*[f"_store_{c}" for c in self.carry], "_doc.*")


def _require_case_sensitivity(spark: SparkSession, schema: T.StructType) -> None:
    """Document keys are case-sensitive; names that differ only by case need a
    case-sensitive session to be told apart."""
    names = [f.name for f in schema.fields]
    if len({n.lower() for n in names}) != len(names):
        if spark.conf.get("spark.sql.caseSensitive", "false").lower() != "true":
            log.warning("collection has field names that differ only by case; enabling spark.sql.caseSensitive")
            spark.conf.set("spark.sql.caseSensitive", "true")
