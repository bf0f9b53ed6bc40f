"""Merged tables do not depend on how readings are split or ordered, and re-merging adds nothing."""

import uuid

from pyspark.sql import functions as F

from stockwave.operators import inventory
from stockwave.plans import merges
from stockwave.sources.tables import read_table, table_path
from tests.conftest import rows_of


def _split(amounts, parts, salt):
    keyed = amounts.withColumn("_b", F.pmod(F.xxhash64(F.lit(salt), *amounts.columns, F.monotonically_increasing_id()), F.lit(parts)))
    keyed = keyed.cache()
    return [keyed.where(F.col("_b") == i).drop("_b") for i in range(parts)]


def test_current_stock_merge_is_order_free_and_idempotent(spark, sf001, tmp_path):
    amounts = read_table(spark, table_path(sf001, "amounts"), "amounts")
    want = rows_of(inventory.current_reading(amounts))
    for parts, order, every in ((3, [2, 0, 1, 0], 2), (2, [1, 0, 1], 8), (4, [3, 2, 1, 0, 2], 1)):
        root = str(tmp_path / uuid.uuid4().hex)
        batches = _split(amounts, parts, parts)
        for i in order:
            merges.merge_current_stock(spark, root, batches[i], f"b{i}", compact_every=every)
        assert rows_of(merges.current_stock(spark, root)) == want


def test_position_statistics_merge_counts_each_batch_once(spark, sf001, tmp_path):
    amounts = read_table(spark, table_path(sf001, "amounts"), "amounts")
    root = str(tmp_path / uuid.uuid4().hex)
    batches = _split(amounts, 3, 11)
    for i, every in ((1, 2), (2, 2), (1, 2), (0, 2), (2, 2)):
        merges.merge_position_statistics(spark, root, batches[i], f"b{i}", compact_every=every)
    assert merges.latest_snapshot(spark, root) == 1
    got = rows_of(merges.position_statistics_summary(spark, root))
    stats = inventory.amount_statistics(amounts.where(F.col("positionId").isNotNull()))
    extra = (
        amounts.where(F.col("positionId").isNotNull())
        .groupBy("positionId")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("eventTime").alias("last_time"))
    )
    want = rows_of(
        stats.join(extra, "positionId").select(
            "positionId", "readings", "Max_Amount", "Min_Amount", "Average_Amount", "last_time"
        )
    )
    assert got == want


def test_statistics_merge_before_any_compaction(spark, sf001, tmp_path):
    amounts = read_table(spark, table_path(sf001, "amounts"), "amounts")
    root = str(tmp_path / uuid.uuid4().hex)
    batches = _split(amounts, 2, 5)
    for i in (0, 1, 0):
        merges.merge_position_statistics(spark, root, batches[i], f"b{i}", compact_every=100)
    assert merges.latest_snapshot(spark, root) is None
    got = rows_of(merges.position_statistics_summary(spark, root))
    want = rows_of(inventory.amount_statistics(amounts.where(F.col("positionId").isNotNull())))
    assert {k[:1] + k[2:5] for k in got} == {k for k in want}


def test_reads_after_a_compaction_touch_no_folded_delta(spark, tmp_path):
    root = str(tmp_path / "stock")
    for i, batch_id in enumerate(["a[1]", "b {2}", "c", "a[1]"]):
        batch = spark.createDataFrame([(i % 3, i % 3 + 1, 100)], "positionId long, amount int, eventTime long")
        batch = batch.withColumn("amount", F.col("amount").cast("decimal(10,2)"))
        merges.merge_position_statistics(spark, root, batch, batch_id, compact_every=2)
    assert merges.latest_snapshot(spark, root) == 1
    summary = merges.position_statistics_summary(spark, root)
    assert {(r["positionId"], r["readings"]) for r in summary.collect()} == {(0, 1), (1, 1), (2, 1)}
    assert {name.split("/stock/")[1].split("/")[0] for name in summary.inputFiles()} == {"snapshots", "deltas"}
    assert all("batch=c/" in name for name in summary.inputFiles() if "/deltas/" in name)
