"""Skew-safe helpers: chunked row expansion and blocked prefix maxima."""

from collections import Counter

from pyspark.sql import functions as F

from stockwave.functions.frames import expand_counts, prior_max, require_columns
from stockwave.schemas import USERS


def test_expand_counts_in_chunks_gives_exact_copies(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k string, n long")
    got = Counter(r.k for r in expand_counts(df, "n", chunk=3).collect())
    assert got == Counter({"a": 10, "b": 1, "d": 7})
    assert expand_counts(df, "n", chunk=3).columns == ["k"]


def test_prior_max_equals_a_running_maximum(spark):
    rows = [(k, t, v) for k in (1, 2) for t, v in enumerate([5, 3, 9, 1, 9, 4, 12, 0, 2])]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = {(r.k, r.t): r.before for r in prior_max(df, "k", ["t"], [F.floor(F.col("t") / 2)], F.col("v"), "before").collect()}
    for k in (1, 2):
        best = None
        for t, v in enumerate([5, 3, 9, 1, 9, 4, 12, 0, 2]):
            assert got[(k, t)] == best
            best = v if best is None else max(best, v)


def test_require_columns_is_case_insensitive_and_orders_columns(spark):
    df = spark.createDataFrame([("x", 1, "y", "z")], "last_name string, user_id int, first_name string, other string")
    out = require_columns(df, USERS, "users")
    assert out.columns == ["USER_ID", "FIRST_NAME", "LAST_NAME"]
    assert out.first() == (1, "y", "x")
