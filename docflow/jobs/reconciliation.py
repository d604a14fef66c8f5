"""Jobs that compare typed_rows with its faulty copy replica_rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.jobs.common import table
from docflow.operators import reconcile


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and the SHA-512 fingerprint of each typed_rows row."""
    rows = table(spark, data_dir, "typed_rows")
    return rows.select("row_id", reconcile.fingerprint_column(rows).alias("fingerprint"))


def dataset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of typed_rows (missing) or replica_rows (unexpected) whose
    fingerprint the other side lacks."""
    return reconcile.diff(table(spark, data_dir, "typed_rows"), table(spark, data_dir, "replica_rows"))


def strict_dataset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed multiset difference of typed_rows and replica_rows."""
    return reconcile.strict_diff(table(spark, data_dir, "typed_rows"), table(spark, data_dir, "replica_rows"))


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, missing and unexpected rows, and equality of typed_rows
    against replica_rows by fingerprint."""
    return reconcile.counts(table(spark, data_dir, "typed_rows"), table(spark, data_dir, "replica_rows"))


def dataset_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether typed_rows equals replica_rows, and itself, by fingerprints."""
    typed = table(spark, data_dir, "typed_rows")
    replica = table(spark, data_dir, "replica_rows")
    pairs = [
        reconcile.counts(typed, replica).select(F.lit("typed_vs_replica").alias("pair"), "equal"),
        reconcile.counts(typed, typed).select(F.lit("typed_vs_typed").alias("pair"), "equal"),
    ]
    return pairs[0].unionByName(pairs[1])


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_rows with every column cast to text under its own name."""
    return reconcile.stringify(table(spark, data_dir, "typed_rows"))


def rows_to_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and one compact JSON document per typed_rows row."""
    rows = table(spark, data_dir, "typed_rows")
    return rows.select("row_id", reconcile.to_documents(rows))


# Reference SQL (DuckDB over the same tables): the typed multiset difference.
STRICT_DIFF_SQL = """
SELECT 'missing' AS side, * FROM (SELECT * FROM typed_rows EXCEPT ALL SELECT * FROM replica_rows)
UNION ALL
SELECT 'unexpected' AS side, * FROM (SELECT * FROM replica_rows EXCEPT ALL SELECT * FROM typed_rows)
"""

# Reference SQL (DuckDB) for matching by fingerprint: a row's fingerprint is
# its JSON text, which shows instants to the millisecond, so rows are compared
# with the moment cut to the millisecond and nulls equal.
FINGERPRINTED_ROW = (
    "row_id, flag, day, amount, ratio, small_int, big_long, label, clock, "
    "date_trunc('millisecond', moment) AS moment, nothing"
)
RECONCILE_COUNTS_SQL = f"""
WITH e AS (SELECT {FINGERPRINTED_ROW} FROM typed_rows),
     a AS (SELECT {FINGERPRINTED_ROW} FROM replica_rows),
     missing AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a IS NOT DISTINCT FROM e)),
     unexpected AS (SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM e WHERE e IS NOT DISTINCT FROM a))
SELECT (SELECT COUNT(*) FROM typed_rows) AS expected_rows,
       (SELECT COUNT(*) FROM replica_rows) AS actual_rows,
       (SELECT COUNT(*) FROM missing) AS missing,
       (SELECT COUNT(*) FROM unexpected) AS unexpected,
       (SELECT COUNT(*) FROM missing) + (SELECT COUNT(*) FROM unexpected) = 0 AS equal
"""
PAIR_EQUALITY_SQL = f"""
WITH e AS (SELECT {FINGERPRINTED_ROW} FROM typed_rows),
     a AS (SELECT {FINGERPRINTED_ROW} FROM replica_rows)
SELECT 'typed_vs_replica' AS pair,
       NOT EXISTS (SELECT 1 FROM e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a IS NOT DISTINCT FROM e))
       AND NOT EXISTS (SELECT 1 FROM a WHERE NOT EXISTS (SELECT 1 FROM e WHERE e IS NOT DISTINCT FROM a)) AS equal
UNION ALL
SELECT 'typed_vs_typed' AS pair,
       NOT EXISTS (SELECT 1 FROM e WHERE NOT EXISTS (SELECT 1 FROM e AS f WHERE f IS NOT DISTINCT FROM e)) AS equal
"""
