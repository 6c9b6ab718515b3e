"""Spark session settings and the shared working folder.

Every job in the library assumes wall-clock timestamps (``TIMESTAMP_NTZ``)
and a UTC session zone, so that date arithmetic never shifts by a zone.
Written intermediate tables and streaming checkpoints go under the folder
the cluster names in ``spark.checkpoint.dir``; a local session without one
gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tarmac",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONFIG.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session created elsewhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written work tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a private
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
        found = sc.getCheckpointDir()
    return found


def work_path(spark: SparkSession, name: str, fresh: bool = False, scope: str | None = None) -> str:
    """A path under the shared folder for the work table ``name``.

    The same name and ``scope`` (usually the input folder) give the same
    path within a session, so rerunning a job overwrites its own output and
    jobs over different inputs never share a table; ``fresh`` gives a new,
    empty folder that is removed when the application ends.
    """
    base = shared_dir(spark).rstrip("/")
    scoped = f"-{hashlib.sha1(scope.encode()).hexdigest()[:10]}" if scope else ""
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    path = f"{base}/tables/{name}{scoped}{suffix}"
    if fresh:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        files.deleteOnExit(folder)
    return path


def lasting_path(spark: SparkSession, name: str, scope: str) -> str:
    """Where an output that later sessions need is kept: models and prediction histories.

    Lies under ``spark.tarmac.dir`` if that is set, else beside the checkpoints
    in ``spark.checkpoint.dir``. The same settings, name and input folder give
    the same path in every session. A local session with neither setting keeps
    it as long as its private folder.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.tarmac.dir", None) or conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/lasting/{name}-{hashlib.sha1(scope.encode()).hexdigest()[:10]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used by local tools."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
