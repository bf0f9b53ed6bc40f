"""Forecast each position's stock a day after its last reading.

The model is a mean-reverting level per position: readings fluctuate around
a position's mean, and the deviation of one reading carries over to the next
with persistence rho (the lag-one correlation of its readings). Over a
horizon of h, with readings every d on average, the deviation shrinks by
rho ** (h / d):

    forecast = mean + rho ** (h / d) * (last - mean)

rho near 1 keeps the last level (a random walk), rho near 0 predicts the
mean. A position's own rho rests on few readings, so it is shrunk toward
the persistence pooled over all positions, in proportion to how many steps
the position has (an empirical-Bayes estimate; positions with no steps take
the pooled value). All statistics are grouped built-in aggregates; the
pooled value is one scalar subquery; the previous reading
of each reading comes from :func:`reading_deltas`, which splits busy
positions into time blocks, so no position is sorted in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.functions.columns import MS_PER_DAY
from stockwave.operators.inventory import current_reading, reading_deltas

# Weight, in reading steps, of the pooled persistence in each position's estimate.
PRIOR_STEPS = 10


def fit_stock_model(amounts: DataFrame) -> DataFrame:
    """Per-position model: readings, mean, persistence rho, mean interval, last reading."""
    steps = reading_deltas(amounts).where(F.col("previous_time").isNotNull())
    amount = F.col("amount").cast("double")
    previous = (F.col("amount") - F.col("change")).cast("double")
    persistence = (
        steps.groupBy("positionId")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.try_divide(
                F.covar_pop(amount, previous), F.stddev_pop(amount) * F.stddev_pop(previous)
            ).alias("_rho"),
            F.avg((F.col("eventTime") - F.col("previous_time")).cast("double")).alias("interval_ms"),
        )
    )
    level = (
        amounts.where(F.col("positionId").isNotNull() & F.col("eventTime").isNotNull() & F.col("amount").isNotNull())
        .groupBy("positionId")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(F.col("amount").cast("double")).alias("mean_amount"))
    )
    last = current_reading(amounts.where(F.col("amount").isNotNull())).select(
        "positionId", F.col("eventTime").alias("last_time"), F.col("amount").alias("last_amount")
    )
    measured = persistence.where(F.col("_rho").isNotNull())
    pooled = F.coalesce(
        measured.select(F.try_divide(F.sum(F.col("_rho") * F.col("pairs")), F.sum("pairs"))).scalar(), F.lit(0.0)
    )
    steps_seen = F.when(F.col("_rho").isNotNull(), F.col("pairs")).otherwise(F.lit(0))
    shrunk = (F.coalesce(F.col("_rho"), F.lit(0.0)) * steps_seen + pooled * PRIOR_STEPS) / (steps_seen + PRIOR_STEPS)
    rho = F.greatest(F.lit(0.0), F.least(F.lit(1.0), shrunk))
    return (
        level.join(last, "positionId")
        .join(persistence, "positionId", "left")
        .select(
            "positionId",
            "readings",
            "mean_amount",
            rho.alias("rho"),
            "interval_ms",
            "last_time",
            "last_amount",
        )
    )


def predict_stock(model: DataFrame, at_ms: F.Column) -> F.Column:
    """Forecast amount (double) of a fitted model row at time ``at_ms``."""
    horizon = F.greatest(F.lit(0.0), (at_ms - F.col("last_time")).cast("double"))
    steps = F.when(F.col("interval_ms") > 0, horizon / F.col("interval_ms")).otherwise(F.lit(1.0))
    carry = F.when(F.col("rho") >= 1.0, F.lit(1.0)).otherwise(F.pow(F.col("rho"), steps))
    last = F.col("last_amount").cast("double")
    return F.col("mean_amount") + carry * (last - F.col("mean_amount"))


def stock_level_forecast(amounts: DataFrame, positions: DataFrame, horizon_ms: int = MS_PER_DAY) -> DataFrame:
    """Forecast per registered position, with its latest registration's warehouse and product (one without a time counts as the oldest)."""
    slot = (
        positions.where(F.col("positionId").isNotNull())
        .groupBy("positionId")
        .agg(F.max(F.struct("eventTime", "warehouse", "product")).alias("_slot"))
    )
    model = fit_stock_model(amounts)
    target = F.col("last_time") + F.lit(horizon_ms)
    return model.join(slot, "positionId").select(
        "positionId",
        F.col("_slot.warehouse").alias("warehouse"),
        F.col("_slot.product").alias("product"),
        "readings",
        "last_time",
        "last_amount",
        F.round("mean_amount", 2).cast("decimal(12,2)").alias("mean_amount"),
        F.round("rho", 4).alias("persistence"),
        target.alias("forecast_time"),
        F.round(predict_stock(model, target), 2).cast("decimal(12,2)").alias("forecast_amount"),
    )
