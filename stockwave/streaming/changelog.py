"""Sinks that keep the changes of each micro-batch, and fold old ones into snapshots.

A micro-batch writes its rows to ``<sink>/batch_id=<id>`` with overwrite, so a
batch replayed after a failure replaces its own rows. Every ``fold_every``
batches, those already committed are combined into one table,
``<sink>/_folded/upto=<id>``, which counts once Spark's ``_SUCCESS`` marker is
there. Reading takes the newest such table and the batches after it, so a
result costs as much as the groups there are and a few batches of changes,
however long the stream has run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
FOLD_EVERY = 16


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """A sink's rows, or no rows with the given columns if no micro-batch has written yet."""
    fs, path = _path(spark, sink)
    declared = f"{schema}, {BATCH_COLUMN} int"
    if fs.exists(path):
        return spark.read.schema(declared).parquet(sink)
    return spark.createDataFrame([], declared)


def newest_folded(spark: SparkSession, sink: str) -> int | None:
    """The last batch in the newest complete snapshot, or None if there is none."""
    fs, base = _path(spark, f"{sink}/_folded")
    names = [status.getPath().getName() for status in fs.listStatus(base)] if fs.exists(base) else []
    done = [name for name in names if fs.exists(_path(spark, f"{sink}/_folded/{name}/_SUCCESS")[1])]
    return max((int(name.removeprefix("upto=")) for name in done), default=None)


@dataclass(frozen=True)
class Changelog:
    """The columns of a sink, and how to reduce changes to those that still count.

    ``reduce`` takes and returns the columns and ``batch_id``; applying it to
    reduced rows together with newer ones must give what all rows would.
    """

    schema: str
    reduce: Callable[[DataFrame], DataFrame]

    def write(self, batch: DataFrame, batch_id: int, sink: str, fold_every: int = FOLD_EVERY) -> None:
        """Write a micro-batch's changes; first fold the earlier ones if it is time."""
        if batch_id and batch_id % fold_every == 0:
            self._fold(batch.sparkSession, sink, batch_id - 1)
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")

    def read(self, spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
        """The changes that still count, without the batch they came from; only those before the newest batch if it is given."""
        changes = self._changes(spark, sink)
        if before is not None:
            changes = changes.where(F.col(BATCH_COLUMN) < before)
        return self.reduce(changes).drop(BATCH_COLUMN)

    def _changes(self, spark: SparkSession, sink: str) -> DataFrame:
        log = read_sink(spark, sink, self.schema)
        folded = newest_folded(spark, sink)
        if folded is None:
            return log
        snapshot = spark.read.schema(f"{self.schema}, {BATCH_COLUMN} int").parquet(f"{sink}/_folded/upto={folded}/")
        return snapshot.unionByName(log.where(F.col(BATCH_COLUMN) > folded))

    def _fold(self, spark: SparkSession, sink: str, upto: int) -> None:
        if newest_folded(spark, sink) == upto:
            return
        # A failed attempt may have left rows of the batch that is being written.
        committed = self._changes(spark, sink).where(F.col(BATCH_COLUMN) <= upto)
        self.reduce(committed).write.mode("overwrite").parquet(f"{sink}/_folded/upto={upto}")


def newest_versions(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Keep the newest version of every group."""

    def reduce(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in keys]
        newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
        return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return reduce
