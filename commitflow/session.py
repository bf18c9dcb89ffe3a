"""Session helpers: the shared checkpoint folder and a session builder for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.  Only a local
    session with no setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="commitflow-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files, under the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system (local, HDFS, object store) it names."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, on whatever file system it names."""
    hpath, fs = _hadoop_path(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(hpath) or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def checkpoint_frame(df: DataFrame, small: bool = False) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and cut its lineage.

    A reliable checkpoint computes its input once to count it and again to write the
    files, so the input is persisted for the duration: the plan (often a Python step)
    runs once.  ``small`` marks a frame that grows with the requests of a run rather than
    with history (resolved refs, boundaries, tag chains); recomputing such a frame is
    cheaper than caching it, so it is not persisted.  The result reads only the
    checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    if small:
        return df.checkpoint(eager=True)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


@contextmanager
def _fixed_plans(spark: SparkSession):
    """Plan without adaptive execution, which hides how the rows of a result are dealt to partitions."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def checkpoint_by(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize ``df`` dealt and sorted by ``keys``, so that joins and groupings on them neither shuffle nor sort it again."""
    checkpoint_dir(df.sparkSession)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with _fixed_plans(df.sparkSession):
        dealt = df.repartition(partitions, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return dealt.checkpoint(eager=True)
        finally:
            dealt.unpersist()


def small_side(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; for stored frames of narrow rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "commitflow") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


# Materialized inputs of this process, by application, purpose, plan and input files.
_PREPARED: dict = {}


def _file_versions(spark: SparkSession, files: list[str]) -> tuple:
    """Path, size and modification time of input files, listed once per folder."""
    found = []
    for folder in sorted({f.rpartition("/")[0] for f in files}):
        hpath, fs = _hadoop_path(spark, folder)
        found += [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath)]
    return tuple(sorted(found))


def prepared_once(df: DataFrame, purpose: tuple, build) -> DataFrame:
    """``build(df)``, materialized once per session and table version, then reused.

    Several operators of a job (and later jobs on the same tables) need the same prepared
    form of a large table, such as the commit graph or the tree index.  The key holds the
    plan and the input files with their sizes and times, so a table that gains files or is
    rewritten in place is prepared afresh.
    """
    spark = df.sparkSession
    try:
        files = _file_versions(spark, df.inputFiles())
    except (Py4JError, PySparkException):  # without versions, a stored result might be out of date
        return build(df)
    key = (spark.sparkContext.applicationId, purpose, df.semanticHash(), files)
    hit = _PREPARED.get(key)
    if hit is not None and hit[0].sameSemantics(df):
        return hit[1]
    out = build(df)
    _PREPARED[key] = (df, out)
    return out


def forget_prepared(df: DataFrame) -> None:
    """Drop what :func:`prepared_once` keeps for ``df``; for frames of one batch of a long-running stream."""
    for key in [key for key, (given, _) in _PREPARED.items() if given.sameSemantics(df)]:
        del _PREPARED[key]
