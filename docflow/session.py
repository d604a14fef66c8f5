"""Session helpers: scratch space on shared storage and file-system checks.

Jobs that need to write intermediate collections put them under the folder
the cluster names in ``spark.checkpoint.dir``, which is shared by every
executor.  Only when the setting is missing and Spark runs in local mode is a
folder of our own chosen, on the one machine that runs everything.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set for local sessions when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for it"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docflow-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one job's intermediate collections."""
    return f"{checkpoint_root(spark).rstrip('/')}/docflow/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when something exists at the path (an empty folder counts)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def move_entries(spark: SparkSession, source: str, target: str) -> None:
    """Move what a write has left in one folder into another."""
    fs, folder = _fs_path(spark, source)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name != "_SUCCESS" and not fs.rename(status.getPath(), path(_fs_path(spark, target)[1], name)):
            raise OSError(f"{name} can't be moved")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has just written."""
    fs, folder = _fs_path(spark, path)
    fs.delete(folder, True)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, for comparing locations."""
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Data files under a folder (names starting with '_' or '.' skipped)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, recursive)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        rel = str(status.getPath().toString())
        if name.startswith("_") or name.startswith("."):
            continue
        if any(part.startswith("_") or part.startswith(".") for part in rel.split("/")[-3:-1]):
            continue
        out.append(rel)
    return out


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Immediate sub-folder names of a folder."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory()]


def spread_for_python(df):
    """Spread rows over at least as many partitions as the cluster has cores
    before per-row Python work.  A small table read as one or two splits
    would otherwise keep all the parsing in one or two tasks; a large one
    already has enough splits and is returned unchanged, with no shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
