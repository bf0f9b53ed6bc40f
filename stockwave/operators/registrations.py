"""Where a position was registered, and when: the clean directory, and readings with the registration in force."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.functions.frames import prior_max
from stockwave.operators.inventory import BLOCK_MS


def registrations(positions: DataFrame) -> DataFrame:
    """One registration per position and time: positionId, eventTime, warehouse, product.

    Of several at the same time the smallest warehouse counts, then the
    smallest product, nulls last. Rows without an id or a time are left out.
    """
    choice = F.min(F.struct(F.col("warehouse").isNull(), "warehouse", F.col("product").isNull(), "product")).alias("_of")
    return (
        positions.where(F.col("positionId").isNotNull() & F.col("eventTime").isNotNull())
        .groupBy("positionId", "eventTime")
        .agg(choice)
        .select("positionId", "eventTime", "_of.warehouse", "_of.product")
    )


def readings_with_registration(positions: DataFrame, amounts: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Every reading with the warehouse and product its position was registered under when it was taken.

    Registrations and readings of a position are put in one order of time, and
    each reading takes the newest registration before it. A busy position is
    cut into blocks of time on the way, so no task sorts all its readings. All
    amounts rows stay; those without an id or a time, of unknown positions, or
    from before the first registration have none.
    """
    placed = registrations(positions).select(
        "positionId",
        "eventTime",
        F.lit(None).cast("decimal(10,2)").alias("amount"),
        F.lit(False).alias("is_reading"),
        F.struct(F.col("eventTime").alias("registered_time"), "warehouse", "product").alias("registration"),
    )
    known = F.col("positionId").isNotNull() & F.col("eventTime").isNotNull()
    none = F.lit(None).cast(placed.schema["registration"].dataType).alias("registration")
    taken = amounts.where(known).select("positionId", "eventTime", "amount", F.lit(True).alias("is_reading"), none)
    in_force = prior_max(
        placed.unionByName(taken),
        "positionId",
        ["eventTime", "is_reading"],
        [F.floor(F.col("eventTime") / block_ms)],
        F.col("registration"),
        "in_force",
    )
    found = in_force.where("is_reading").select("positionId", "amount", "eventTime", "in_force.*")
    return found.unionByName(amounts.where(~known).select("positionId", "amount", "eventTime"), allowMissingColumns=True)


def position_master(positions: DataFrame) -> DataFrame:
    """One row per position: its latest known warehouse and product, tidied, and when it was first and last registered.

    Tidying removes outer spaces and puts warehouse codes in upper case; an
    empty value counts as unknown. The two columns may come from different
    rows. A row without a time is older than any other, and of several values
    at the same time the smallest counts.
    """

    def latest(value: Column) -> Column:
        # Bitwise inversion turns the order of times round, with no overflow.
        dated = F.struct(F.col("eventTime").isNull(), F.bitwise_not("eventTime"), value.alias("value"))
        return F.min(F.when(value != "", dated))["value"]

    return (
        positions.where(F.col("positionId").isNotNull())
        .groupBy("positionId")
        .agg(
            latest(F.upper(F.trim("warehouse"))).alias("warehouse"),
            latest(F.trim("product")).alias("product"),
            F.min("eventTime").alias("first_time"),
            F.max("eventTime").alias("last_time"),
        )
    )


READINGS_WITH_REGISTRATION_SQL = """
WITH registered AS (
  SELECT positionId, eventTime AS registered_time, warehouse, product
  FROM positions WHERE positionId IS NOT NULL AND eventTime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY positionId, eventTime ORDER BY warehouse NULLS LAST, product NULLS LAST) = 1)
SELECT a.positionId, a.amount, a.eventTime, r.registered_time, r.warehouse, r.product
FROM amounts a ASOF LEFT JOIN registered r ON a.positionId = r.positionId AND a.eventTime >= r.registered_time
"""

POSITION_MASTER_SQL = """
WITH tidy AS (
  SELECT positionId, eventTime, nullif(upper(trim(warehouse, ' ')), '') AS warehouse, nullif(trim(product, ' '), '') AS product
  FROM positions WHERE positionId IS NOT NULL),
of_warehouse AS (
  SELECT positionId, warehouse FROM tidy WHERE warehouse IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY positionId ORDER BY eventTime DESC NULLS LAST, warehouse) = 1),
of_product AS (
  SELECT positionId, product FROM tidy WHERE product IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY positionId ORDER BY eventTime DESC NULLS LAST, product) = 1)
SELECT t.positionId, any_value(w.warehouse) AS warehouse, any_value(p.product) AS product, min(eventTime) AS first_time, max(eventTime) AS last_time
FROM tidy t LEFT JOIN of_warehouse w USING (positionId) LEFT JOIN of_product p USING (positionId) GROUP BY t.positionId
"""
