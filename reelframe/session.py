"""Session helpers: a tuned session for scripts, and the shared work folder.

The library never changes settings of a session it is handed.  Jobs that
need durable scratch space (lineage cuts, stream checkpoints, written
results) use the folder named by ``spark.checkpoint.dir``; on a cluster that
setting must point at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "reelframe", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a private folder is
    created and registered; on a cluster an unset folder is an error, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running reelframe jobs")
    root = tempfile.mkdtemp(prefix="reelframe-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared work folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works on any store."""
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Directory check through Hadoop's file system, so a path without a
    scheme resolves against the cluster's default file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a commit marker) through Hadoop's file system."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside ``folder`` (empty when it does not exist)."""
    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursive delete; callers only pass folders they created themselves."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


OWNER_MARKER = "_reelframe_output"


def claim_output(spark: SparkSession, path: str) -> str:
    """Make ``path`` a folder this library may write into.

    A missing or empty folder is claimed with a marker file; a folder that
    holds the marker was claimed earlier (for a resumed or repeated job).
    A non-empty folder without the marker is refused, so job outputs never
    overwrite data the library did not write."""
    path = path.rstrip("/")
    names = list_names(spark, path)
    if names and OWNER_MARKER not in names:
        raise FileExistsError(f"{path} is not empty and was not created by reelframe")
    if OWNER_MARKER not in names:
        write_text(spark, f"{path}/{OWNER_MARKER}", "")
    return path
