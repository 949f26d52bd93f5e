"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: Parts of a table that a task reads at once, for steps that take seconds for each megabyte, such as
#: decoding JSON. By default they hold up to 128 MB, and most tasks wait for the last ones.
EVEN_READS = {"spark.sql.files.maxPartitionBytes": str(16 << 20)}


def use_utc(spark: SparkSession) -> None:
    """Alert times and window bounds are rendered in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Taken from ``spark.checkpoint.dir``, which a cluster points at storage every
    executor can reach. Only a local run may leave it unset; it gets a fresh temporary
    folder, registered in its place.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sensorwatch-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/sensorwatch/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def conf_override(spark: SparkSession, settings: dict[str, str]):
    """Set session settings for a block and restore the previous values."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


class HadoopFs:
    """Directory operations on whatever file system a path lives on.

    Uses the Hadoop FileSystem of the running JVM, so the same calls work for a
    local folder, HDFS or an object store connector.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def qualified(self, p: str) -> str:
        """The path with the file system that Spark takes it to be on, as other readers need it."""
        return self._fs.makeQualified(self._path(p)).toString()

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def children(self, p: str) -> list[str]:
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p))]
