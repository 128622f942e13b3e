"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or write tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  When the session names none
(a local-mode run or a test), a private folder is created once per
application and registered as the checkpoint folder, so that
``DataFrame.checkpoint()`` works as well.  On a cluster the setting is
required: a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_local_bases: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; make a local one only when unset."""
    sc = spark.sparkContext
    base = sc.getConf().get(_CONF_KEY, None) or spark.conf.get(_CONF_KEY, None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a shared folder: jobs write tables and checkpoints there"
            )
        app = sc.applicationId
        if app not in _local_bases:
            _local_bases[app] = tempfile.mkdtemp(prefix="spindle-")
        base = _local_bases[app]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df, job: str):
    """Write ``df`` as Parquet into a fresh run folder and read it back.

    Used before multi-pass work (model fits, several reports) to cut lineage:
    later passes read the written table instead of recomputing the input, and
    a lost executor costs a re-read, not a recomputation.
    """
    path = f"{run_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none when it doesn't exist."""
    root, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


_SNAPSHOT = "snapshot="


def write_snapshot(df, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``table_path``; return its folder.

    Snapshots are never changed or removed: a rerun adds a newer snapshot, and
    a write that stops half-way leaves a folder without Spark's success
    marker, which readers skip.  Names sort by creation time.
    """
    import time

    folder = f"{table_path.rstrip('/')}/{_SNAPSHOT}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def latest_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """The newest complete snapshot folder of a table, or None."""
    root, fs = _fs(spark, table_path)
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith(_SNAPSHOT):
            folder = f"{table_path.rstrip('/')}/{name}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")):
                return folder
    return None
