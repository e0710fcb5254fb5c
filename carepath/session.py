"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs never pick a machine-local folder on a cluster. Intermediate tables, checkpoints and
job outputs that have no caller-given path go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def local_session(app_name: str = "carepath", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, the same on every call.

    Reads ``spark.checkpoint.dir`` from the session, or else the folder that the caller gave
    the context. When neither is set and the session is local, a new temporary folder is made
    once per context and registered as the checkpoint folder; on a cluster that is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[key]
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="carepath-")
    sc.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "checkpoints"))
    return _LOCAL_FALLBACK[key]


def work_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A stable output path for ``job`` run on ``source`` inside the shared folder.

    The same job over the same input always gets the same path, so a rerun replaces its
    earlier output instead of adding to it.
    """
    source = source.rstrip("/") if "://" in source else os.path.abspath(source)
    token = hashlib.sha1(source.encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "carepath", job, token, *parts])


def run_path(spark: SparkSession, job: str, source: str) -> str:
    """A new output path for one run of ``job`` on ``source``.

    Results that read from it stay valid whatever runs later, and runs side by side don't meet.
    """
    return work_path(spark, job, source, f"run-{uuid.uuid4().hex}")


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system as Hadoop sees them, whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """True when some file or folder matches the path, which may hold wildcards."""
    target, files = _hadoop(spark, pattern)
    return bool(files.globStatus(target))


class Scratch:
    """Intermediate tables of one job run, in a folder of their own under the shared folder.

    ``store`` writes a DataFrame and reads it back, which cuts its lineage and survives lost
    executors. ``release`` deletes the tables this object wrote, except those still needed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = "/".join([shared_dir(spark), "carepath", "scratch", f"{job}-{uuid.uuid4().hex}"])
        self._numbers = count()
        self._written: list[str] = []

    def path(self) -> str:
        """A new path inside the folder, for one table or set of files of this run."""
        self._written.append(f"{self._folder}/{next(self._numbers)}")
        return self._written[-1]

    def store(self, frame: DataFrame) -> DataFrame:
        path = self.path()
        frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def release(self, *needed: DataFrame) -> None:
        used = [name for frame in needed for name in frame.inputFiles()]
        for path in list(self._written):
            if not any(f"{path.split('://')[-1]}/" in name for name in used):
                target, files = _hadoop(self._spark, path)
                files.delete(target, True)
                self._written.remove(path)


def checkpoint_ready(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    shared_dir(spark)
