"""Where jobs keep checkpoints and written tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local run may name none; a fresh temporary
folder is then taken and registered as the checkpoint folder. Every
job writes to a new, uniquely named sub-folder, so no run overwrites another
run's files.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext where there is one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="stockwave-")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder path for one job's output, under the shared root."""
    return os.path.join(shared_root(spark), "stockwave", f"{name}-{uuid.uuid4().hex[:12]}")


#: Lets Spark delete an execution's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Rounds:
    """Round results of an iterative job, written as Parquet tables under one new folder.

    Reading a round back gives a plan that starts at a file scan, so plans do
    not grow with the number of rounds and a lost executor recomputes at most
    the current round. Rounds a job no longer needs are deleted; only folders
    written by this object are ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, name)
        self.count = 0
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next round, in folders by ``partition_by`` if given, and return it read back.

        The shuffle files of the write are freed at its end: later rounds read
        the written table, so a job of many rounds needs the disk of one.
        """
        self.count += 1
        path = f"{self.root}/round-{self.count:05d}"
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path, partitionBy=partition_by)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        saved = self.spark.read.parquet(path)
        self._paths[id(saved)] = path
        return saved

    def discard(self, saved: DataFrame) -> None:
        """Delete a round returned by :meth:`save` once nothing will read it again."""
        path = self._paths.pop(id(saved), None)
        if path is None:
            return
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
