"""The partition layout both stages may apply.

Four cases, chosen by what is given:

- neither a count nor keys: the frame is returned as it is, no shuffle;
- a count only: rows are spread round-robin over exactly that many partitions;
- keys only: rows are hash-partitioned by the keys, Spark picks the count;
- both: rows are hash-partitioned by the keys into exactly that many.

Rows are never changed.  Note that hashing by keys puts every row of a key
in one partition however many rows the key has; that is the operator's
purpose, so a key holding a large share of the data makes one large
partition.  Use a count only (round-robin) when balance matters more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.errors import ConfigError


def check_partition_count(num_partitions) -> int | None:
    """Reject counts below 1 (and non-integers) before any I/O."""
    if num_partitions is None:
        return None
    if isinstance(num_partitions, bool) or not isinstance(num_partitions, int):
        raise ConfigError(f"numPartitions must be an integer, got {num_partitions!r}")
    if num_partitions < 1:
        raise ConfigError(f"numPartitions must be at least 1, got {num_partitions}")
    return num_partitions


def key_columns(df: DataFrame, partition_by) -> list:
    """Resolve key names against the frame; dotted names are one column."""
    keys = list(partition_by or [])
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ConfigError(f"partition keys not found among the columns: {missing}")
    return [F.col(f"`{k}`") for k in keys]


def distribute(df: DataFrame, num_partitions: int | None = None, partition_by=None) -> DataFrame:
    """Apply the layout; see the module docstring for the four cases."""
    num_partitions = check_partition_count(num_partitions)
    keys = key_columns(df, partition_by)
    if num_partitions is None and not keys:
        return df
    if not keys:
        return df.repartition(num_partitions)
    if num_partitions is None:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)
