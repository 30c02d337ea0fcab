"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that hold the jobs' semantics (UTC calendar) and their scale behaviour
# (adaptive re-planning, skew splitting of hot join partitions).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Settings that a session may choose otherwise.
DEFAULTS = {
    # A task holds what it read in memory to combine or sort it. These bound what it reads from
    # files and from a shuffle, however large the table is. A few columns of ordered rows take
    # some ten bytes a row in a shuffle, and many times that in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Jobs that rewrite months write most rows several times; this makes their files smaller.
    "spark.sql.parquet.compression.codec": "zstd",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, enable adaptive execution and set ``DEFAULTS`` where nothing else was chosen.

    All day, hour and month labels are UTC calendar values, so the session
    time zone must be UTC before any plan is built.
    """
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage put their files below it. On a
    cluster the setting must name shared storage; a local-mode session
    without it gets a fresh temporary folder, since there every task runs on
    this machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job"
            )
        path = tempfile.mkdtemp(prefix="cartlake-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


_made: set[str] = set()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    base = shared_dir(spark)
    name = f"cartlake-{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in base and not base.startswith("file:"):
        path = base.rstrip("/") + "/" + name
        _made.add(path)
        return path
    local = base[len("file:"):] if base.startswith("file:") else base
    path = os.path.join(local, name)
    os.makedirs(path, exist_ok=True)
    _made.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` has made in this process, with all it holds."""
    if path not in _made:
        raise ValueError(f"not a working folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)
