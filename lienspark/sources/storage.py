"""Storage helpers that work on any Hadoop-compatible file system.

Jobs that write results use a *work folder* under the session's checkpoint
directory (``spark.checkpoint.dir``), which on a cluster names shared
storage.  Tables that must be replaced as one commit are written as
versioned folders: a new version becomes visible only once Spark has
committed it (its ``_SUCCESS`` marker exists), so a stopped run never leaves
a half-written table in view and a rerun leaves exactly one current copy.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
VERSION_PREFIX = "v="


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``) to shared storage.
    Only a local-mode session without one gets a fresh private folder, so
    tests and single-machine runs work out of the box.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: jobs need a shared folder for checkpoints and work tables"
            )
        root = tempfile.mkdtemp(prefix="lienspark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/work/{name}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file atomically: a hidden temporary file renamed into place.

    An existing file is never replaced.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = _jvm(spark)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        raise FileExistsError(f"could not commit {path}: it already exists")


def new_version_path(base: str) -> str:
    """Path of a new version folder; names sort by creation time."""
    return f"{base.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Version folders under ``base`` that Spark committed, oldest first."""
    out = []
    for name in list_names(spark, base):
        if name.startswith(VERSION_PREFIX) and exists(spark, f"{base.rstrip('/')}/{name}/_SUCCESS"):
            out.append(f"{base.rstrip('/')}/{name}")
    return out


def current_version(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def write_versioned(df: DataFrame, base: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                    **options) -> str:
    """Write ``df`` as a new committed version of the table at ``base``; returns the version folder."""
    path = new_version_path(base)
    writer = df.write.format(fmt).mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_versioned(spark: SparkSession, base: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the current committed version of the table at ``base``."""
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


ATTEMPT_PREFIX = "attempt="


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder``; a rerun adds an attempt instead of replacing one."""
    path = f"{folder.rstrip('/')}/{ATTEMPT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_attempt(spark: SparkSession, folder: str, newest: bool = False) -> str | None:
    """The first (or ``newest``) attempt under ``folder`` that Spark committed, or None.

    Attempts of the same unit of work hold the same rows, so any committed
    one is the unit's result; uncommitted ones are ignored.
    """
    for name in sorted(list_names(spark, folder), reverse=newest):
        if name.startswith(ATTEMPT_PREFIX) and exists(spark, f"{folder.rstrip('/')}/{name}/_SUCCESS"):
            return f"{folder.rstrip('/')}/{name}"
    return None
