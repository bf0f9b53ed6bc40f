"""Tables kept up to date by merging batches of readings.

A merge writes only the batch's own per-position partial result to
``<root>/deltas/batch=<id>/``, replacing that folder, so it costs as much as
the batch has, and merging a batch id again can never count it twice. Every ``compact_every`` merges the pending deltas are folded into a
new snapshot ``<root>/snapshots/v=<n>/`` holding the whole table keyed by
positionId (``table/``) and the ids folded into it (``batches/``); a snapshot
counts once its batch list is committed (Spark's ``_SUCCESS`` marker), so an
interrupted compaction leaves the previous snapshot in force. Reading a
table combines its newest snapshot with the deltas not yet folded in.

Partial results combine by max, min and sum, so the table does not depend
on how readings were split into batches or in which order they came.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.functions.columns import mean_from_parts
from stockwave.operators.inventory import current_reading

# Merges between two compactions.
COMPACT_EVERY = 8


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed snapshot under ``root``, or None if there is none."""
    fs, base = _hadoop_path(spark, f"{root}/snapshots")
    if not fs.exists(base):
        return None
    jvm = spark.sparkContext._jvm
    numbers = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "batches/_SUCCESS")
        if name.startswith("v=") and fs.exists(marker):
            numbers.append(int(name[2:]))
    return max(numbers) if numbers else None


class MergedTable:
    """One merged table: how a batch becomes a partial row per position, and how partials combine."""

    def __init__(self, schema: str, partial: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]):
        self.schema = schema
        self.partial = partial
        self.combine = combine

    def _folded(self, spark: SparkSession, root: str, version: int | None) -> DataFrame:
        if version is None:
            return spark.createDataFrame([], "batch string")
        return spark.read.parquet(f"{root}/snapshots/v={version}/batches")

    def _pending(self, spark: SparkSession, root: str, version: int | None) -> list[str]:
        """Ids of the batches merged since a snapshot."""
        fs, path = _hadoop_path(spark, f"{root}/deltas")
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        folded = {row["batch"] for row in self._folded(spark, root, version).collect()}
        return sorted({name.removeprefix("batch=") for name in names if name.startswith("batch=")} - folded)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """The table: newest snapshot combined with the deltas merged since; no other delta is read."""
        version = latest_snapshot(spark, root)
        return self._combined(spark, root, version, self._pending(spark, root, version))

    def _combined(self, spark: SparkSession, root: str, version: int | None, batches: list[str]) -> DataFrame:
        # Paths are patterns to Spark, so special characters of an id are escaped.
        paths = [f"{root}/deltas/batch={re.sub(r'([][{}*?])', r'\\\1', batch)}" for batch in batches]
        if version is not None:
            paths.append(f"{root}/snapshots/v={version}/table")
        if not paths:
            return self.combine(spark.createDataFrame([], self.schema))
        return self.combine(spark.read.schema(self.schema).parquet(*paths))

    def merge(self, spark: SparkSession, root: str, batch: DataFrame, batch_id: str, compact_every: int = COMPACT_EVERY) -> None:
        """Merge one batch; a batch id merged before changes nothing."""
        version = latest_snapshot(spark, root)
        if not self._folded(spark, root, version).where(F.col("batch") == str(batch_id)).isEmpty():
            return
        self.partial(batch).write.mode("overwrite").parquet(f"{root}/deltas/batch={batch_id}")
        if len(self._pending(spark, root, version)) >= compact_every:
            self.compact(spark, root)

    def compact(self, spark: SparkSession, root: str) -> None:
        """Fold every pending delta into a new snapshot."""
        version = latest_snapshot(spark, root)
        pending = self._pending(spark, root, version)
        ids = spark.createDataFrame([(batch,) for batch in pending], "batch string")
        new = 1 if version is None else version + 1
        self._combined(spark, root, version, pending).write.mode("overwrite").parquet(f"{root}/snapshots/v={new}/table")
        self._folded(spark, root, version).unionByName(ids).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/snapshots/v={new}/batches"
        )


CURRENT_STOCK = MergedTable(
    "positionId bigint, eventTime bigint, amount decimal(10,2)",
    partial=current_reading,
    combine=current_reading,
)


def _partial_statistics(batch: DataFrame) -> DataFrame:
    return (
        batch.where(F.col("positionId").isNotNull())
        .groupBy("positionId")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("amount").alias("n"),
            F.sum("amount").cast("decimal(30,2)").alias("total"),
            F.max("amount").alias("Max_Amount"),
            F.min("amount").alias("Min_Amount"),
            F.max("eventTime").alias("last_time"),
        )
    )


def _combined_statistics(partials: DataFrame) -> DataFrame:
    return partials.groupBy("positionId").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("n").cast("bigint").alias("n"),
        F.sum("total").cast("decimal(30,2)").alias("total"),
        F.max("Max_Amount").alias("Max_Amount"),
        F.min("Min_Amount").alias("Min_Amount"),
        F.max("last_time").alias("last_time"),
    )


POSITION_SUMMARY = MergedTable(
    "positionId bigint, readings bigint, n bigint, total decimal(30,2), "
    "Max_Amount decimal(10,2), Min_Amount decimal(10,2), last_time bigint",
    partial=_partial_statistics,
    combine=_combined_statistics,
)


def merge_current_stock(
    spark: SparkSession, root: str, batch: DataFrame, batch_id: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Upsert a batch of readings into the current-stock table keyed by positionId.

    The current reading of a position is the one with the latest time, then
    the largest amount (nulls losing), so an older reading never replaces a
    newer one, whatever the order of batches.
    """
    CURRENT_STOCK.merge(spark, root, batch, batch_id, compact_every)


def current_stock(spark: SparkSession, root: str) -> DataFrame:
    """The current-stock table: positionId, eventTime, amount."""
    return CURRENT_STOCK.read(spark, root).select("positionId", "eventTime", "amount")


def merge_position_statistics(
    spark: SparkSession, root: str, batch: DataFrame, batch_id: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Merge a batch of readings into the per-position summary (counts, sum, max, min, last time).

    Sums are not idempotent, so a batch id is stored once: merging it again
    rewrites its own delta or, once folded into a snapshot, is skipped.
    """
    POSITION_SUMMARY.merge(spark, root, batch, batch_id, compact_every)


def position_statistics_summary(spark: SparkSession, root: str) -> DataFrame:
    """The merged summary as a report: readings, max, min, twice-rounded mean and last time."""
    summary = POSITION_SUMMARY.read(spark, root)
    return summary.select(
        "positionId",
        "readings",
        "Max_Amount",
        "Min_Amount",
        mean_from_parts(F.col("total"), F.col("n")).alias("Average_Amount"),
        "last_time",
    )
