"""The load stage: a view (or frame) into a target collection.

The save mode is one of exactly ``Append``, ``ErrorIfExists``, ``Ignore`` and
``Overwrite`` (the default, which replaces whatever the target holds).  A
file target *exists* when its folder exists, even if it is empty.

Given partition keys and no count, the keys also go to the writer, so a file
target gets one sub-folder per key value; given a count, keys only shape the
shuffle and the files.  The stage returns its input frame, not the
repartitioned one, so callers can keep working with it.

Writes go through Spark's commit protocol (version 1 of the file output
committer), so a write that stops midway leaves no committed rows.

An overwrite never removes old rows before the new ones are safe.  For a file
target the new version is first written in full beside the old one; then
Spark's overwrite clears the target and the finished files are moved in.  A
write that fails leaves the old rows as they were, and the input may read from
the target itself.  A connector replaces its rows by its own means, so an input
that might read from it is first copied to the shared checkpoint folder.

By default an uncached input that reads from its own target is refused, as that
is more often a mistake than meant; ``on_self_overwrite="detach"`` allows it.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docflow import session
from docflow.errors import ConfigError, StageError
from docflow.operators import layout, views
from docflow.sources.collection import Collection
from docflow.streaming.guard import refuse_streaming

SAVE_MODES = {"Append": "append", "ErrorIfExists": "errorifexists", "Ignore": "ignore", "Overwrite": "overwrite"}

# Task output is only moved into place when the whole job commits.
COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}

SELF_OVERWRITE = "the input reads from the target; overwriting it would delete the input"


@dataclass
class LoadResult:
    df: DataFrame
    stats: dict = field(default_factory=dict)


def check_save_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ConfigError(f"saveMode must be one of {sorted(SAVE_MODES)}, got {mode!r}")
    return SAVE_MODES[mode]


def _under(path: str, root: str) -> bool:
    root = root.rstrip("/") + "/"
    return path.startswith(root) or path.rstrip("/") + "/" == root


def _is_cached(df: DataFrame) -> bool:
    """True when the frame, or one it is made from, is cached: the files under
    a cache don't show among the frame's input files."""
    level = df.storageLevel
    if level.useMemory or level.useDisk or level.useOffHeap:
        return True
    # A new frame, as a plan made before the caching doesn't show it.
    return "InMemoryRelation" in df.select("*")._jdf.queryExecution().withCachedData().toString()


def load(
    spark: SparkSession,
    source,
    target: Collection,
    *,
    mode: str = "Overwrite",
    num_partitions: int | None = None,
    partition_by=None,
    on_self_overwrite: str = "refuse",
) -> LoadResult:
    """Write every row of ``source`` (a view name or a frame) to ``target``.

    Statistics: inputView, partitionBy, saveMode in lower case and
    recordsWritten (0 when an Ignore load finds the target present).
    Failures raise :class:`StageError` carrying the statistics so far.
    """
    stats: dict = {
        "type": "load",
        "inputView": source if isinstance(source, str) else None,
        "partitionBy": list(partition_by or []),
    }
    try:
        spark_mode = check_save_mode(mode)
        stats["saveMode"] = spark_mode
        layout.check_partition_count(num_partitions)
        if isinstance(source, str):
            if not views.view_exists(spark, source):
                raise StageError(f"no view named {source!r} is published")
            df = views.resolve(spark, source)
        else:
            df = source
        refuse_streaming(df, "load")
        if partition_by and num_partitions is None:
            # Folders by key need no single task per key; large keys are split.
            out = df.hint("rebalance", *partition_by)
        else:
            out = layout.distribute(df, num_partitions, partition_by)
        exists = target.is_files and session.path_exists(spark, target.path)
        if exists and spark_mode == "ignore":
            stats["recordsWritten"] = 0
            return LoadResult(df, stats)
        if exists and spark_mode == "errorifexists":
            raise StageError(f"target {target.label} already exists")
        replaces = exists and spark_mode == "overwrite"
        if replaces and on_self_overwrite != "detach" and _reads_from(spark, df, target) and not _is_cached(df):
            raise StageError(SELF_OVERWRITE)
        if not target.is_files and spark_mode == "overwrite" and _may_read_connector(df):
            session.checkpoint_root(spark)
            out = layout.distribute(df.checkpoint(eager=True), num_partitions, partition_by)
        observation = Observation(f"docflow_load_{uuid.uuid4().hex}")
        observed = out.observe(observation, F.count(F.lit(1)).alias("rows"))
        options = target.write_options()
        if target.is_files:
            options = {**COMMIT_OPTIONS, **options}
        writer = observed.write.format(target.format).mode("errorifexists" if replaces else spark_mode).options(**options)
        if partition_by and num_partitions is None:
            writer = writer.partitionBy(*partition_by)
        try:
            if replaces:
                _replace(spark, writer, target)
            elif target.is_files:
                writer.save(target.path)
            else:
                writer.save()
        except StageError:
            raise
        except Exception as exc:
            raise StageError(f"load into {target.label} failed: {type(exc).__name__}") from exc
        stats["recordsWritten"] = int(observation.get.get("rows", 0))
        return LoadResult(df, stats)
    except StageError as exc:
        exc.stats = {**stats, **exc.stats}
        raise
    except Exception as exc:
        condition = exc.getCondition() if isinstance(exc, AnalysisException) else type(exc).__name__
        raise StageError(f"load into {target.label} failed: {condition or 'analysis error'}", stats) from exc


def _reads_from(spark: SparkSession, df: DataFrame, target: Collection) -> bool:
    root = session.qualified(spark, target.path)
    return any(_under(session.qualified(spark, unquote(f)), root) for f in df.inputFiles())


def _may_read_connector(df: DataFrame) -> bool:
    """False when the frame surely reads nothing but files and local rows."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for k in range(leaves.size()):
        leaf = leaves.apply(k)
        kind = leaf.getClass().getSimpleName()
        if kind == "LogicalRelation":
            kind = leaf.relation().getClass().getSimpleName()
        if kind not in ("HadoopFsRelation", "LocalRelation", "Range", "OneRowRelation"):
            return True
    return False


def _replace(spark: SparkSession, writer, target: Collection) -> None:
    """Write a new version beside the target, then put it in its place."""
    folder, _, name = target.path.rpartition("/")
    version = f".{name}-{uuid.uuid4().hex[:12]}"
    beside = f"{folder}/{version}"
    try:
        writer.save(beside)
    except Exception:
        session.remove_own(spark, beside)
        raise
    try:
        # Partitioned, an empty table has no files; so this only clears the target.
        spark.range(0).selectExpr("id a", "id b").write.partitionBy("b").mode("overwrite").parquet(target.path)
        session.move_entries(spark, beside, target.path)
    except Exception as exc:
        raise StageError(f"load into {target.label} stopped while replacing it; rows not yet there are in {version} beside it") from exc
    session.remove_own(spark, beside)
    # Frames cached over the target show its new rows.
    spark.catalog.refreshByPath(target.path)
