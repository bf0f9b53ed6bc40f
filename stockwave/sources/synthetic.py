"""Reproducible synthetic positions and readings of any size.

Every value is a hash draw of (seed, tag, positionId[, reading number]), so a
table depends only on its parameters: not on partitioning, cluster size or
row order, and the n-row output is a prefix (by id) of the (n+1)-row output.
Rows are generated on the executors from ``spark.range``; nothing passes
through the Spark driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.functions.columns import hash_draw
from stockwave.schemas import AMOUNT_TYPE

# Times are drawn from the 48 hours before as_of_ms.
WINDOW_MS = 172_800_000
# Products are P-1 .. P-199.
PRODUCTS = 199
# Each position gets 1 to 3 readings.
MAX_READINGS = 3
# Amounts are 1.00 .. 1000.00, drawn as whole cents.
MIN_CENTS, MAX_CENTS = 100, 100_000
# 2026-12-01 00:00 UTC, so default runs are reproducible.
DEFAULT_AS_OF_MS = 1_796_083_200_000


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("positionId"))


def generate_positions(
    spark: SparkSession,
    n: int = 500,
    *,
    seed: int = 0,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    partitions: int | None = None,
) -> DataFrame:
    """n positions: warehouse ``W-<id>``, product ``P-<1..199>``, a time in the 48 h before as_of_ms."""
    pid = F.col("positionId")
    return _ids(spark, n, partitions).select(
        pid,
        F.concat(F.lit("W-"), pid.cast("string")).alias("warehouse"),
        F.concat(F.lit("P-"), (1 + F.pmod(hash_draw(seed, "product", pid), F.lit(PRODUCTS))).cast("string"))
        .alias("product"),
        (F.lit(as_of_ms) - F.pmod(hash_draw(seed, "created", pid), F.lit(WINDOW_MS))).alias("eventTime"),
    )


def generate_amounts(
    spark: SparkSession,
    n: int = 500,
    *,
    seed: int = 0,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    partitions: int | None = None,
) -> DataFrame:
    """1 to 3 readings per position 1..n: an amount in 1.00..1000.00 and its own time.

    Reading times are independent of the position's time and of each other,
    so readings are not in time order.
    """
    pid = F.col("positionId")
    k = F.col("reading")
    count = 1 + F.pmod(hash_draw(seed, "count", pid), F.lit(MAX_READINGS))
    readings = _ids(spark, n, partitions).withColumn("reading", F.explode(F.sequence(F.lit(1).cast("long"), count)))
    cents = F.lit(MIN_CENTS) + F.pmod(hash_draw(seed, "amount", pid, k), F.lit(MAX_CENTS - MIN_CENTS + 1))
    return readings.select(
        pid,
        (cents.cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE).alias("amount"),
        (F.lit(as_of_ms) - F.pmod(hash_draw(seed, "read", pid, k), F.lit(WINDOW_MS))).alias("eventTime"),
    )
