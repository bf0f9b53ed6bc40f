"""Warehouse stock reports over positions and readings.

A reading is a level, not a change: the current stock of a position is its
latest reading, never a sum. Readings with a null position or time are never
current. Every function here returns a lazy DataFrame built from built-in
expressions; the notes say where a busy position (one key holding a large
share of the readings) is split before it reaches a single task.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwave.functions.columns import MS_PER_DAY, day_of, mean_from_parts, twice_rounded_mean
from stockwave.functions.frames import busy_keys, prior_max, spread_join

# Default moment of the as-of report: 2026-10-31 00:00 UTC.
DEFAULT_AS_OF_MS = 1_793_404_800_000
# Time blocks that split a busy position for previous-reading windows: one
# minute keeps a block small even when one position holds a third of all
# readings, and the per-block summary is never larger than the readings.
BLOCK_MS = 60_000


def readings(amounts: DataFrame) -> DataFrame:
    """Amounts rows that can be current: positionId and eventTime both known."""
    return amounts.where(F.col("positionId").isNotNull() & F.col("eventTime").isNotNull())


def latest_reading_time(amounts: DataFrame) -> DataFrame:
    """When each position was last read; the null id is a group of its own.

    A grouped max: Spark combines map-side, so a busy position costs one row
    per map task in the shuffle.
    """
    return amounts.groupBy("positionId").agg(F.max("eventTime").alias("eventTime"))


def latest_readings(amounts: DataFrame) -> DataFrame:
    """Every reading at its position's latest time: ties, exact repeats and null amounts kept.

    ``rank() == 1`` keeps ties (``row_number`` or ``max_by`` would drop them) and
    lets Spark put a partial group limit before the shuffle, so each map task
    sends only its own latest rows of a busy position.
    """
    latest_first = Window.partitionBy("positionId").orderBy(F.col("eventTime").desc())
    return (
        readings(amounts)
        .withColumn("_rank", F.rank().over(latest_first))
        .where(F.col("_rank") == 1)
        .select("positionId", "eventTime", "amount")
    )


def current_amounts(positions: DataFrame, amounts: DataFrame) -> DataFrame:
    """Current stock of each position with its warehouse and product, sorted by positionId.

    Inner join: positions without readings and readings without positions
    vanish, and a position listed n times gives n rows per current reading.
    The position's own eventTime plays no part.
    """
    latest = latest_readings(amounts).select("positionId", "amount")
    slots = positions.select("positionId", "warehouse", "product")
    return (
        slots.join(latest, "positionId", "inner")
        .select("positionId", "warehouse", "product", "amount")
        .orderBy("positionId")
    )


def amount_statistics(amounts: DataFrame) -> DataFrame:
    """Max, min and twice-rounded mean amount per positionId over its whole history.

    Repeats count, null amounts are skipped and times ignored; the null id is a
    group of its own.
    """
    return amounts.groupBy("positionId").agg(
        F.max("amount").alias("Max_Amount"),
        F.min("amount").alias("Min_Amount"),
        twice_rounded_mean(F.col("amount")).alias("Average_Amount"),
    )


def position_statistics(positions: DataFrame, amounts: DataFrame) -> DataFrame:
    """Per-position statistics with warehouse and product, sorted by positionId.

    Statistics are aggregated before the join (one row per id), so the join is
    one-to-few whatever the number of readings.
    """
    stats = amount_statistics(amounts.where(F.col("positionId").isNotNull()))
    slots = positions.select("positionId", "warehouse", "product")
    return (
        slots.join(stats, "positionId", "inner")
        .select("positionId", "warehouse", "product", "Max_Amount", "Min_Amount", "Average_Amount")
        .orderBy("positionId")
    )


def current_reading(amounts: DataFrame) -> DataFrame:
    """One current reading per position: latest time, then largest amount, null amounts losing.

    ``max(struct(eventTime, amount))`` orders by time and then amount with
    nulls lowest, and combines map-side like any grouped max.
    """
    best = F.max(F.struct("eventTime", "amount")).alias("_best")
    return (
        readings(amounts)
        .groupBy("positionId")
        .agg(best)
        .select("positionId", F.col("_best.eventTime").alias("eventTime"), F.col("_best.amount").alias("amount"))
    )


def _stock_totals(positions: DataFrame, amounts: DataFrame, by: str) -> DataFrame:
    places = positions.where(F.col("positionId").isNotNull()).select("positionId", by).distinct()
    current = current_reading(amounts).select("positionId", "amount")
    return (
        places.join(current, "positionId", "inner")
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("positions"), F.sum("amount").alias("total"))
    )


def warehouse_stock_totals(positions: DataFrame, amounts: DataFrame) -> DataFrame:
    """Current stock summed per warehouse (values as stored, null is a group).

    A position registered under two warehouses counts in both.
    """
    return _stock_totals(positions, amounts, "warehouse")


def product_stock_totals(positions: DataFrame, amounts: DataFrame) -> DataFrame:
    """Current stock summed per product (values as stored, null is a group)."""
    return _stock_totals(positions, amounts, "product")


def amounts_as_of(amounts: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Stock of every position as it stood at ``as_of_ms``, from the reading history.

    The time filter reaches the Parquet scan, so later readings are never read.
    """
    return current_reading(amounts.where(F.col("eventTime") <= F.lit(as_of_ms)))


def low_stock_positions(amounts: DataFrame, threshold: float | str = "10.00") -> DataFrame:
    """Positions whose current amount is known and strictly below ``threshold``."""
    limit = F.lit(Decimal(str(threshold)))
    return current_reading(amounts).where(F.col("amount") < limit)


def top_positions_by_amount(amounts: DataFrame, k: int = 10) -> DataFrame:
    """The k positions with the most current stock, ties broken by positionId.

    Sort-and-limit plans as a per-task top-k followed by one small merge.
    """
    top = (
        current_reading(amounts)
        .where(F.col("amount").isNotNull())
        .orderBy(F.col("amount").desc(), F.col("positionId").asc())
        .limit(k)
    )
    by_rank = Window.orderBy(F.col("amount").desc(), F.col("positionId").asc())
    return top.select(F.row_number().over(by_rank).alias("rank"), "positionId", "amount")


def stale_positions(positions: DataFrame, amounts: DataFrame, max_age_ms: int = MS_PER_DAY) -> DataFrame:
    """Registered positions not read within ``max_age_ms`` before the newest reading, or never read.

    The newest reading time is a scalar subquery, evaluated once.
    """
    newest = amounts.select(F.max("eventTime")).scalar()
    last = amounts.groupBy("positionId").agg(F.max("eventTime").alias("last_time"))
    ids = positions.where(F.col("positionId").isNotNull()).select("positionId").distinct()
    return (
        ids.join(last, "positionId", "left")
        .where(F.col("last_time").isNull() | (F.col("last_time") < newest - F.lit(max_age_ms)))
        .select("positionId", "last_time")
    )


def daily_position_statistics(amounts: DataFrame) -> DataFrame:
    """Per position and UTC day: number of readings, max, min and twice-rounded mean amount."""
    return (
        readings(amounts)
        .withColumn("day", day_of(F.col("eventTime")))
        .groupBy("positionId", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("amount").alias("max_amount"),
            F.min("amount").alias("min_amount"),
            twice_rounded_mean(F.col("amount")).alias("avg_amount"),
        )
    )


def position_reading_counts(amounts: DataFrame) -> DataFrame:
    """How often and over what period each position was read.

    Rows are first counted per (position, time), so distinct times are a plain
    count and repeated readings are combined before the second shuffle.
    """
    per_time = (
        amounts.where(F.col("positionId").isNotNull())
        .groupBy("positionId", "eventTime")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return per_time.groupBy("positionId").agg(
        F.sum("_rows").alias("readings"),
        F.count("eventTime").alias("distinct_times"),
        F.min("eventTime").alias("first_time"),
        F.max("eventTime").alias("last_time"),
    )


def reading_deltas(amounts: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Change of stock between each reading and the previous reading of its position.

    Readings collapse to one per (positionId, eventTime), the largest amount.
    The previous reading is found per time block and carried across blocks
    (:func:`prior_max`), so a busy position is spread over many tasks rather
    than sorted in one.
    """
    known = readings(amounts).where(F.col("amount").isNotNull())
    points = known.groupBy("positionId", "eventTime").agg(F.max("amount").alias("amount"))
    block = F.floor(F.col("eventTime") / F.lit(block_ms))
    with_prev = prior_max(
        points, "positionId", ["eventTime"], [block], F.struct("eventTime", "amount"), "_prev"
    )
    return with_prev.select(
        "positionId",
        "eventTime",
        "amount",
        F.col("_prev.eventTime").alias("previous_time"),
        (F.col("amount") - F.col("_prev.amount")).cast("decimal(11,2)").alias("change"),
    )


def reading_anomalies(amounts: DataFrame, min_readings: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their position's mean.

    Statistics are one grouped aggregate; joining them back on positionId is
    the only per-row step, with a busy position's readings spread over tasks.
    """
    known = amounts.where(F.col("positionId").isNotNull() & F.col("amount").isNotNull())
    value = F.col("amount").cast("double")
    stats = (
        known.groupBy("positionId")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd"))
        .where((F.col("_n") >= min_readings) & (F.col("sd") > 0))
        .drop("_n")
    )
    busy = busy_keys(known, ["positionId"])
    return (
        spread_join(known, stats, "positionId", "inner", busy, deal_by=F.monotonically_increasing_id())
        .where(F.abs(value - F.col("mean")) > F.lit(sigmas) * F.col("sd"))
        .select("positionId", "eventTime", "amount", "mean", "sd")
    )


def late_readings(
    amounts: DataFrame, arrival: list[str] | None = None, block_rows: int = 1 << 20
) -> DataFrame:
    """Readings that arrived after a newer reading of the same position had arrived.

    ``arrival`` names the columns giving arrival order, most significant
    first, the last one a row counter (for stored files: modification time,
    path, row index). Output: the late reading, its arrival columns, the
    newest time already seen for its position and how far behind it was.
    """
    arrival = arrival or ["arrival"]
    known = readings(amounts)
    blocks = [F.col(c) for c in arrival[:-1]] + [F.floor(F.col(arrival[-1]) / F.lit(block_rows))]
    seen = prior_max(known, "positionId", arrival, blocks, F.col("eventTime"), "newest_before")
    return (
        seen.where(F.col("eventTime") < F.col("newest_before"))
        .select(
            "positionId",
            "amount",
            "eventTime",
            *arrival,
            "newest_before",
            (F.col("newest_before") - F.col("eventTime")).alias("lateness_ms"),
        )
    )


def position_reading_gaps(amounts: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Per position, the longest interval between consecutive distinct reading times.

    Positions read at fewer than two distinct times have no interval and no
    row. Among equally long intervals the latest is reported. The previous
    time comes from :func:`prior_max` over time blocks, so a busy position is
    never sorted in one task.
    """
    times = readings(amounts).select("positionId", "eventTime").distinct()
    block = F.floor(F.col("eventTime") / F.lit(block_ms))
    with_prev = prior_max(times, "positionId", ["eventTime"], [block], F.col("eventTime"), "_prev")
    gap = (F.col("eventTime") - F.col("_prev")).alias("gap")
    longest = F.max(F.when(F.col("_prev").isNotNull(), F.struct(gap, F.col("eventTime").alias("end"))))
    return (
        with_prev.groupBy("positionId")
        .agg(F.count(F.lit(1)).alias("distinct_times"), longest.alias("_g"))
        .where(F.col("_g").isNotNull())
        .select(
            "positionId",
            "distinct_times",
            F.col("_g.gap").alias("longest_gap_ms"),
            (F.col("_g.end") - F.col("_g.gap")).alias("gap_start"),
            F.col("_g.end").alias("gap_end"),
        )
    )


def warehouse_reading_statistics(positions: DataFrame, amounts: DataFrame) -> DataFrame:
    """Per warehouse (as stored, null a group): positions read, readings, max, min and mean amount.

    A position registered under two warehouses counts in both. Readings are
    first reduced to one partial row per position (count, sum, max, min),
    so the join to warehouses moves one row per position, and the mean is
    rebuilt exactly from the summed parts (twice rounded, like the
    per-position report).
    """
    places = positions.where(F.col("positionId").isNotNull()).select("positionId", "warehouse").distinct()
    per_position = (
        amounts.where(F.col("positionId").isNotNull())
        .groupBy("positionId")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("amount").alias("_n"),
            F.sum("amount").alias("_total"),
            F.max("amount").alias("_max"),
            F.min("amount").alias("_min"),
        )
    )
    return (
        places.join(per_position, "positionId")
        .groupBy("warehouse")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.sum("_rows").alias("readings"),
            F.max("_max").alias("max_amount"),
            F.min("_min").alias("min_amount"),
            F.sum("_total").alias("_total"),
            F.sum("_n").alias("_n"),
        )
        .select(
            "warehouse",
            "positions",
            "readings",
            "max_amount",
            "min_amount",
            mean_from_parts(F.col("_total"), F.col("_n")).alias("avg_amount"),
        )
    )


# Expected results as DuckDB SQL over views named after the tables. Averages are
# rounded exactly: the mean in millionths, half away from zero, then cents.
LATEST_READING_TIME_SQL = """
SELECT positionId, max(eventTime) AS eventTime FROM amounts GROUP BY positionId
"""

LATEST_READINGS_SQL = """
SELECT a.positionId, a.eventTime, a.amount
FROM amounts a
JOIN (SELECT positionId, max(eventTime) AS t FROM amounts
      WHERE positionId IS NOT NULL GROUP BY positionId) l
  ON a.positionId = l.positionId AND a.eventTime = l.t
"""

CURRENT_AMOUNTS_SQL = """
WITH latest AS (
  SELECT a.positionId, a.amount
  FROM amounts a
  JOIN (SELECT positionId, max(eventTime) AS t FROM amounts
        WHERE positionId IS NOT NULL GROUP BY positionId) l
    ON a.positionId = l.positionId AND a.eventTime = l.t)
SELECT p.positionId, p.warehouse, p.product, latest.amount
FROM positions p JOIN latest ON p.positionId = latest.positionId
ORDER BY p.positionId
"""

AMOUNT_STATISTICS_SQL = """
WITH s AS (
  SELECT positionId, max(amount) AS mx, min(amount) AS mn,
         sum(CAST(amount * 100 AS HUGEINT)) AS c, count(amount) AS n
  FROM amounts GROUP BY positionId),
m AS (
  SELECT *, CASE WHEN n > 0 THEN sign(c) * ((abs(c) * 20000 + n) // (2 * n)) END AS u6 FROM s)
SELECT positionId, mx AS Max_Amount, mn AS Min_Amount,
       CAST(CAST(sign(u6) * ((abs(u6) + 5000) // 10000) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
            AS DECIMAL(11,2)) AS Average_Amount
FROM m
"""

POSITION_STATISTICS_SQL = """
WITH s AS (
  SELECT positionId, max(amount) AS mx, min(amount) AS mn,
         sum(CAST(amount * 100 AS HUGEINT)) AS c, count(amount) AS n
  FROM amounts WHERE positionId IS NOT NULL GROUP BY positionId),
m AS (
  SELECT *, CASE WHEN n > 0 THEN sign(c) * ((abs(c) * 20000 + n) // (2 * n)) END AS u6 FROM s)
SELECT p.positionId, p.warehouse, p.product, mx AS Max_Amount, mn AS Min_Amount,
       CAST(CAST(sign(u6) * ((abs(u6) + 5000) // 10000) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
            AS DECIMAL(11,2)) AS Average_Amount
FROM positions p JOIN m ON p.positionId = m.positionId
ORDER BY p.positionId
"""

# The current reading of each position: latest time, then largest amount.
_CURRENT_READING_CTE = """
current_reading AS (
  SELECT positionId, eventTime, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY positionId
                                 ORDER BY eventTime DESC, amount DESC NULLS LAST) AS rn
    FROM amounts WHERE positionId IS NOT NULL AND eventTime IS NOT NULL) WHERE rn = 1)
"""

WAREHOUSE_STOCK_TOTALS_SQL = "WITH " + _CURRENT_READING_CTE + """
SELECT p.warehouse, count(*) AS positions, CAST(sum(c.amount) AS DECIMAL(20,2)) AS total
FROM (SELECT DISTINCT positionId, warehouse FROM positions WHERE positionId IS NOT NULL) p
JOIN current_reading c ON p.positionId = c.positionId
GROUP BY p.warehouse
"""

PRODUCT_STOCK_TOTALS_SQL = "WITH " + _CURRENT_READING_CTE + """
SELECT p.product, count(*) AS positions, CAST(sum(c.amount) AS DECIMAL(20,2)) AS total
FROM (SELECT DISTINCT positionId, product FROM positions WHERE positionId IS NOT NULL) p
JOIN current_reading c ON p.positionId = c.positionId
GROUP BY p.product
"""

AMOUNTS_AS_OF_SQL = """
SELECT positionId, eventTime, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY positionId
                               ORDER BY eventTime DESC, amount DESC NULLS LAST) AS rn
  FROM amounts WHERE positionId IS NOT NULL AND eventTime <= 1793404800000) WHERE rn = 1
"""

LOW_STOCK_POSITIONS_SQL = "WITH " + _CURRENT_READING_CTE + """
SELECT positionId, eventTime, amount FROM current_reading WHERE amount < 10.00
"""

TOP_POSITIONS_BY_AMOUNT_SQL = "WITH " + _CURRENT_READING_CTE + """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, positionId) AS INTEGER) AS rank, positionId, amount
FROM current_reading WHERE amount IS NOT NULL
ORDER BY amount DESC, positionId LIMIT 10
"""

STALE_POSITIONS_SQL = """
WITH last AS (SELECT positionId, max(eventTime) AS last_time FROM amounts GROUP BY positionId),
ids AS (SELECT DISTINCT positionId FROM positions WHERE positionId IS NOT NULL)
SELECT ids.positionId, last.last_time
FROM ids LEFT JOIN last ON ids.positionId = last.positionId
WHERE last.last_time IS NULL
   OR last.last_time < (SELECT max(eventTime) FROM amounts) - 86400000
"""

DAILY_POSITION_STATISTICS_SQL = """
WITH s AS (
  SELECT positionId,
         CAST(DATE '1970-01-01' + CAST(floor(eventTime / 86400000) AS INTEGER) AS DATE) AS day,
         count(*) AS readings, max(amount) AS mx, min(amount) AS mn,
         sum(CAST(amount * 100 AS HUGEINT)) AS c, count(amount) AS n
  FROM amounts WHERE positionId IS NOT NULL AND eventTime IS NOT NULL
  GROUP BY 1, 2),
m AS (
  SELECT *, CASE WHEN n > 0 THEN sign(c) * ((abs(c) * 20000 + n) // (2 * n)) END AS u6 FROM s)
SELECT positionId, day, CAST(readings AS BIGINT) AS readings, mx AS max_amount, mn AS min_amount,
       CAST(CAST(sign(u6) * ((abs(u6) + 5000) // 10000) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
            AS DECIMAL(11,2)) AS avg_amount
FROM m
"""

POSITION_READING_COUNTS_SQL = """
SELECT positionId, count(*) AS readings, count(DISTINCT eventTime) AS distinct_times,
       min(eventTime) AS first_time, max(eventTime) AS last_time
FROM amounts WHERE positionId IS NOT NULL GROUP BY positionId
"""

READING_DELTAS_SQL = """
WITH p AS (
  SELECT positionId, eventTime, max(amount) AS amount FROM amounts
  WHERE positionId IS NOT NULL AND eventTime IS NOT NULL AND amount IS NOT NULL
  GROUP BY positionId, eventTime)
SELECT positionId, eventTime, amount,
       lag(eventTime) OVER w AS previous_time,
       CAST(amount - lag(amount) OVER w AS DECIMAL(11,2)) AS change
FROM p WINDOW w AS (PARTITION BY positionId ORDER BY eventTime)
"""

READING_ANOMALIES_SQL = """
WITH k AS (SELECT * FROM amounts WHERE positionId IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT positionId, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS mean,
             stddev_pop(CAST(amount AS DOUBLE)) AS sd
      FROM k GROUP BY positionId)
SELECT k.positionId, k.eventTime, k.amount, s.mean, s.sd
FROM k JOIN s ON k.positionId = s.positionId
WHERE s.n >= 10 AND s.sd > 0 AND abs(CAST(k.amount AS DOUBLE) - s.mean) > 3 * s.sd
"""

POSITION_READING_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT positionId, eventTime FROM amounts
  WHERE positionId IS NOT NULL AND eventTime IS NOT NULL),
g AS (
  SELECT positionId, eventTime AS gap_end,
         eventTime - lag(eventTime) OVER (PARTITION BY positionId ORDER BY eventTime) AS gap,
         count(*) OVER (PARTITION BY positionId) AS distinct_times
  FROM t),
r AS (
  SELECT *, row_number() OVER (PARTITION BY positionId ORDER BY gap DESC, gap_end DESC) AS rn
  FROM g WHERE gap IS NOT NULL)
SELECT positionId, distinct_times, gap AS longest_gap_ms, gap_end - gap AS gap_start, gap_end
FROM r WHERE rn = 1
"""

WAREHOUSE_READING_STATISTICS_SQL = """
WITH places AS (SELECT DISTINCT positionId, warehouse FROM positions WHERE positionId IS NOT NULL),
r AS (SELECT p.warehouse, a.positionId, a.amount
      FROM places p JOIN amounts a ON a.positionId = p.positionId),
s AS (
  SELECT warehouse, count(DISTINCT positionId) AS positions, count(*) AS readings,
         max(amount) AS max_amount, min(amount) AS min_amount,
         sum(CAST(amount * 100 AS HUGEINT)) AS c, count(amount) AS n
  FROM r GROUP BY warehouse),
m AS (
  SELECT *, CASE WHEN n > 0 THEN sign(c) * ((abs(c) * 20000 + n) // (2 * n)) END AS u6 FROM s)
SELECT warehouse, positions, readings, max_amount, min_amount,
       CAST(CAST(sign(u6) * ((abs(u6) + 5000) // 10000) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
            AS DECIMAL(11,2)) AS avg_amount
FROM m
"""
