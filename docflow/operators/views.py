"""Publishing frames as session views, caching them, resolving them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from docflow.errors import StageError

STORAGE_LEVELS = {
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_AND_DISK_SER": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_ONLY_SER": StorageLevel.MEMORY_ONLY,
    "DISK_ONLY": StorageLevel.DISK_ONLY,
    "MEMORY_AND_DISK_2": StorageLevel.MEMORY_AND_DISK_2,
    "OFF_HEAP": StorageLevel.OFF_HEAP,
}


def storage_level(level) -> StorageLevel:
    """A StorageLevel from its name; PySpark's MEMORY_AND_DISK is already
    the serialized level, so the ``_SER`` names map to the plain ones."""
    if isinstance(level, StorageLevel):
        return level
    try:
        return STORAGE_LEVELS[str(level).upper()]
    except KeyError:
        raise StageError(f"unknown storage level {level!r}") from None


def publish(df: DataFrame, view: str, replace: bool = True) -> None:
    """Publish under a view name.  With ``replace`` any view of that name is
    replaced; without it the name must be free or the call fails."""
    if not view:
        raise StageError("a view name is required")
    if replace:
        df.createOrReplaceTempView(view)
    else:
        df.createTempView(view)


def view_exists(spark: SparkSession, view: str) -> bool:
    """Whether a view is published; a text that can't be a name names none."""
    try:
        return bool(view) and bool(spark.catalog.tableExists(view))
    except ParseException:
        return False


def resolve(spark: SparkSession, view: str) -> DataFrame:
    """The frame published under a view name."""
    return spark.table(view)


def persist_and_count(df: DataFrame, level="MEMORY_AND_DISK") -> int:
    """Cache at the given level and count at once to fill the cache."""
    df.persist(storage_level(level))
    return df.count()
