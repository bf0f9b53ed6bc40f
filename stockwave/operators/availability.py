"""How stock held over time: availability of each position, and daily closing stock of each warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwave.functions.columns import day_of
from stockwave.functions.frames import prior_max
from stockwave.operators.inventory import BLOCK_MS, readings
from stockwave.schemas import TOTAL_TYPE


def stock_availability(amounts: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Per position with two readings or more: its time-weighted average level, the time it was empty, and its outages.

    A reading's level holds until the next reading of its position; the last
    reading only ends the period. Readings with a null play no part, and of
    several at the same time the largest amount counts. An outage is an
    unbroken spell at 0 or less. Each reading looks back at the one before it,
    within blocks of time, so a busy position is spread over many tasks.
    """
    levels = amounts.dropna(subset=["positionId", "amount", "eventTime"]).groupBy("positionId", "eventTime").agg(F.max("amount").alias("amount"))
    block = F.floor(F.col("eventTime") / block_ms)
    timed = prior_max(levels, "positionId", ["eventTime"], [block], F.struct("eventTime", "amount"), "before")
    held = (F.col("eventTime") - F.col("before.eventTime")).cast("decimal(20,0)")
    begins = ((F.col("amount") <= 0) & F.coalesce(F.col("before.amount") > 0, F.lit(True))).cast("int")
    return (
        timed.groupBy("positionId")
        .agg(
            F.min("eventTime").alias("from_time"),
            F.max("eventTime").alias("to_time"),
            F.sum(F.col("before.amount") * held).alias("_weighted"),
            F.sum(F.when(F.col("before.amount") <= 0, held).otherwise(0)).cast("bigint").alias("empty_ms"),
            (F.sum(begins) - F.max_by(begins, "eventTime")).alias("outages"),
        )
        .where(F.col("from_time") < F.col("to_time"))
        .select(
            "positionId",
            "from_time",
            "to_time",
            (F.col("_weighted").cast("double") / (F.col("to_time") - F.col("from_time"))).alias("average_level"),
            "empty_ms",
            "outages",
        )
    )


def warehouse_daily_stock(positions: DataFrame, amounts: DataFrame) -> DataFrame:
    """Closing stock of every warehouse on every UTC day, from the first reading's to the last one's: day, warehouse, positions, total.

    A position's last known amount carries over days without readings. It is
    not repeated for each day: only changes of closing stock are summed per
    warehouse and day, and running totals over these few rows give every day's
    stock. A position registered under several warehouses counts in each.
    Warehouses begin with the first day on which a position of theirs was read.
    """
    closing = (
        readings(amounts)
        .groupBy("positionId", day_of(F.col("eventTime")).alias("day"))
        .agg(F.max(F.struct("eventTime", "amount"))["amount"].alias("amount"))
    )
    by_day = Window.partitionBy("positionId").orderBy("day")  # a row a day at most
    before, first = F.lag("amount").over(by_day), F.row_number().over(by_day) == 1
    changes = closing.select(
        "positionId",
        "day",
        first.cast("int").alias("positions"),
        (F.coalesce("amount", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("total"),
        (F.col("amount").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("known"),
    )
    places = positions.where(F.col("positionId").isNotNull()).select("positionId", "warehouse").distinct()
    summed = changes.join(places, "positionId").groupBy("warehouse", "day").agg(*[F.sum(c).alias(c) for c in ("positions", "total", "known")])

    in_order = Window.partitionBy("warehouse").orderBy("day")
    running = summed.select("warehouse", "day", F.lead("day").over(in_order).alias("next"), *[F.sum(c).over(in_order).alias(c) for c in ("positions", "total", "known")])
    last_day = readings(amounts).select(day_of(F.max("eventTime"))).scalar()
    until = F.coalesce(F.date_sub("next", 1), last_day)
    return running.select(
        F.explode(F.sequence("day", until)).alias("day"),
        "warehouse",
        "positions",
        F.when(F.col("known") > 0, F.col("total")).cast(TOTAL_TYPE).alias("total"),
    )


STOCK_AVAILABILITY_SQL = """
WITH levels AS (
  SELECT positionId, eventTime, max(amount) AS amount FROM amounts
  WHERE positionId IS NOT NULL AND amount IS NOT NULL AND eventTime IS NOT NULL GROUP BY ALL),
timed AS (
  SELECT *, lead(eventTime) OVER w AS until, lag(amount) OVER w AS before FROM levels WINDOW w AS (PARTITION BY positionId ORDER BY eventTime))
SELECT positionId, min(eventTime) AS from_time, max(until) AS to_time,
       sum(amount::DOUBLE * (until - eventTime)) / (max(until) - min(eventTime)) AS average_level,
       coalesce(sum(until - eventTime) FILTER (amount <= 0), 0)::BIGINT AS empty_ms,
       count(*) FILTER (amount <= 0 AND coalesce(before > 0, true)) AS outages
FROM timed WHERE until IS NOT NULL GROUP BY positionId
"""

WAREHOUSE_DAILY_STOCK_SQL = """
WITH readings AS (
  SELECT *, (DATE '1970-01-01' + (eventTime // 86400000)::INTEGER) AS day FROM amounts WHERE positionId IS NOT NULL AND eventTime IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM readings),
closing AS (
  SELECT positionId, day, amount FROM readings
  QUALIFY row_number() OVER (PARTITION BY positionId, day ORDER BY eventTime DESC, amount DESC NULLS LAST) = 1),
stock AS (
  SELECT d.day, p.positionId, c.amount FROM days d CROSS JOIN (SELECT DISTINCT positionId FROM closing) p
  ASOF JOIN closing c ON p.positionId = c.positionId AND d.day >= c.day)
SELECT day, warehouse, count(*) AS positions, sum(amount)::DECIMAL(20,2) AS total
FROM stock JOIN (SELECT DISTINCT positionId, warehouse FROM positions) USING (positionId) GROUP BY day, warehouse
"""
