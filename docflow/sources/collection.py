"""Addressing a collection through Spark's data source API.

A collection is named by a connection URI, a database and a collection name.
For file formats (``json``, ``parquet`` and any other file source) it lives in
the folder ``{uri}/{database}/{name}``.  Any other format is treated as a
connector: ``uri``, ``database`` and ``collection`` go to it as options along
with the extra ones.

The URI may hold a password, so it never appears in ``repr`` or statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

FILE_FORMATS = {"json", "parquet", "orc", "csv", "text", "avro"}

# JSON write options so that a document round trip keeps all-null fields and
# microseconds (the default writer cuts instants to milliseconds).  Reading
# needs no pattern: Spark's default parser is lenient and keeps microseconds,
# and it is faster than an explicit one.  Malformed documents fail the read.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
JSON_READ_OPTIONS = {"mode": "FAILFAST"}


# Sub-folders of collections that are upserted into; see docflow.operators.upsert.
FOLDER = "_folder"


@dataclass(frozen=True)
class Collection:
    """One collection of a store, reachable through a Spark data source."""

    uri: str = field(repr=False)
    database: str
    name: str
    format: str = "json"
    options: dict = field(default_factory=dict, repr=False, hash=False, compare=False)

    @property
    def is_files(self) -> bool:
        return self.format in FILE_FORMATS

    @property
    def path(self) -> str:
        """Folder of a file collection."""
        return f"{self.uri.rstrip('/')}/{self.database}/{self.name}"

    @property
    def label(self) -> str:
        """``database.name``, safe to log."""
        return f"{self.database}.{self.name}"

    def read_options(self) -> dict:
        opts = dict(JSON_READ_OPTIONS) if self.format == "json" else {}
        if not self.is_files:
            opts.update({"uri": self.uri, "database": self.database, "collection": self.name})
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts

    def write_options(self) -> dict:
        opts = dict(JSON_WRITE_OPTIONS) if self.format == "json" else {}
        if not self.is_files:
            opts.update({"uri": self.uri, "database": self.database, "collection": self.name})
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts

    def reader(self, spark, schema=None):
        r = spark.read.format(self.format).options(**self.read_options())
        if schema is not None:
            r = r.schema(schema)
        return r

    def load(self, spark, schema=None):
        """The collection as a frame (file collections read their folder)."""
        return self.with_folders(spark, schema).drop(FOLDER)

    def with_folders(self, spark, schema=None):
        """The same with the sub-folder of each row, where there are any."""
        r = self.reader(spark, schema)
        return r.load(self.path) if self.is_files else r.load()

