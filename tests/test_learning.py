"""Held-out accuracy of the forecast and of the link predictor."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stockwave import schemas
from stockwave.operators import forecast, links
from stockwave.sources.tables import read_table, table_path


def _series(spark, rho, positions=40, length=60, seed=1):
    """Made-up mean-reverting stock series, one reading an hour."""
    rnd = random.Random(seed)
    rows = []
    for p in range(1, positions + 1):
        mean, x = 100.0 * p, 100.0 * p
        for t in range(length):
            x = mean + rho * (x - mean) + rnd.gauss(0, 10)
            rows.append((p, round(x, 2), t * 3_600_000))
    df = spark.createDataFrame(rows, "positionId long, a double, eventTime long")
    return df.select("positionId", F.col("a").cast("decimal(10,2)").alias("amount"), "eventTime")


def _held_out_errors(spark, amounts):
    last_time = amounts.groupBy("positionId").agg(F.max("eventTime").alias("_t"))
    marked = amounts.join(last_time, "positionId")
    history = marked.where(F.col("eventTime") < F.col("_t")).drop("_t")
    target = marked.where(F.col("eventTime") == F.col("_t")).select("positionId", "eventTime", "amount")
    model = forecast.fit_stock_model(history)
    scored = model.join(target.withColumnRenamed("amount", "actual"), "positionId").select(
        F.abs(forecast.predict_stock(model, F.col("eventTime")) - F.col("actual").cast("double")).alias("model"),
        F.abs(F.col("last_amount") - F.col("actual")).cast("double").alias("last"),
        F.abs(F.col("mean_amount") - F.col("actual").cast("double")).alias("mean"),
    )
    return scored.agg(F.avg("model"), F.avg("last"), F.avg("mean")).first()


def test_forecast_learns_noise_around_a_mean(spark):
    model, last, mean = _held_out_errors(spark, _series(spark, rho=0.0))
    assert model < last and model <= mean * 1.1


def test_forecast_learns_persistence(spark):
    model, last, mean = _held_out_errors(spark, _series(spark, rho=0.95, length=200))
    assert model <= last * 1.05 and model < mean


def test_forecast_report_has_one_row_per_registered_position(spark, sf001):
    amounts = read_table(spark, table_path(sf001, "amounts"), "amounts")
    positions = read_table(spark, table_path(sf001, "positions"), "positions")
    report = forecast.stock_level_forecast(amounts, positions)
    assert report.count() == report.select("positionId").distinct().count()
    assert report.where(F.col("forecast_time") != F.col("last_time") + 86_400_000).count() == 0
    assert report.where(F.col("forecast_amount").isNull()).count() == 0


def test_link_prediction_ranks_hidden_retweets_above_chance(spark, sf001):
    tables = [read_table(spark, table_path(sf001, t), t) for t in ("retweets", "message_users", "users")]
    auc = links.evaluate_link_model(*tables)
    assert not math.isnan(auc) and auc > 0.6
    scored = links.retweet_link_prediction(*tables)
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.count() == scored.select("USER_ID", "SUBSCRIBER_ID").distinct().count()


def test_forecast_beats_the_last_reading_on_stored_readings(spark, sf001):
    amounts = read_table(spark, table_path(sf001, "amounts"), "amounts").where(
        "positionId IS NOT NULL AND eventTime IS NOT NULL AND amount IS NOT NULL"
    )
    last_time = amounts.groupBy("positionId").agg(F.max("eventTime").alias("_t"))
    marked = amounts.join(last_time, "positionId")
    history = marked.where(F.col("eventTime") < F.col("_t")).drop("_t")
    target = (
        marked.where(F.col("eventTime") == F.col("_t"))
        .groupBy("positionId", "eventTime")
        .agg(F.max("amount").alias("actual"))
    )
    model = forecast.fit_stock_model(history)
    errors = model.join(target, "positionId").select(
        F.abs(forecast.predict_stock(model, F.col("eventTime")) - F.col("actual").cast("double")).alias("model"),
        F.abs(F.col("last_amount") - F.col("actual")).cast("double").alias("last"),
    )
    model_error, last_error = errors.agg(F.median("model"), F.median("last")).first()
    assert model_error < last_error


def test_link_model_learns_from_a_written_table(spark, monkeypatch):
    """Made-up graph: 60 subscribers took a message of user 1 from user 2. Learning passes over its rows many times."""
    learned = []

    class Recorder:
        def fit(self, rows):
            learned.append(rows)
            raise InterruptedError

    monkeypatch.setattr(links, "_pipeline", Recorder)
    retweets = spark.createDataFrame([(2, s, 9) for s in range(3, 63)], schemas.RETWEETS)
    owners = spark.createDataFrame([(1, 9)], schemas.MESSAGE_USERS)
    users = spark.range(1, 63).withColumnRenamed("id", "USER_ID")
    with pytest.raises(InterruptedError):
        links.retweet_link_prediction(retweets, owners, users)
    assert learned[0].count() > 0 and "Join" not in learned[0]._jdf.queryExecution().optimizedPlan().toString()
