"""Approximate reports stay within their stated error bounds of the exact answers."""

import math
from collections import Counter, defaultdict

from stockwave.operators import sketches
from stockwave.sources.tables import read_table, table_path


def test_distinct_retweeters_estimates_within_bounds(spark, sf001):
    retweets = read_table(spark, table_path(sf001, "retweets"), "retweets")
    exact = defaultdict(set)
    for r in retweets.collect():
        if r.USER_ID is not None and r.SUBSCRIBER_ID is not None:
            exact[r.USER_ID].add(r.SUBSCRIBER_ID)
    got = {r.USER_ID: r.subscribers for r in sketches.approx_distinct_retweeters(retweets).collect()}
    assert set(got) == set(exact)
    errors = []
    for user, subs in exact.items():
        n = len(subs)
        assert abs(got[user] - n) <= max(2, 0.15 * n)
        errors.append(abs(got[user] - n) / n)
    assert sum(errors) / len(errors) <= 0.05


def test_amount_quantiles_within_rank_error(spark, sf001):
    amounts = read_table(spark, table_path(sf001, "amounts"), "amounts")
    values = defaultdict(list)
    for r in amounts.collect():
        if r.positionId is not None and r.amount is not None:
            values[r.positionId].append(r.amount)
    got = {r.positionId: r for r in sketches.approx_amount_quantiles(amounts).collect()}
    assert set(got) == set(values)
    for pid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pid].readings == n
        for q, est in ((0.5, got[pid].p50), (0.9, got[pid].p90)):
            j = max(1, math.ceil(q * n))
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(i - j) for i in ranks) <= slack, (pid, q, est)


def test_top_retweeted_users_within_bounds(spark, sf001):
    retweets = read_table(spark, table_path(sf001, "retweets"), "retweets")
    counts = Counter(r.USER_ID for r in retweets.collect() if r.USER_ID is not None)
    n = sum(counts.values())
    e = 0.001 * n
    got = sketches.approx_top_retweeted_users(retweets, k=10).collect()
    assert len(got) == 10
    kth = sorted(counts.values(), reverse=True)[9]
    returned = {r.USER_ID for r in got}
    for r in got:
        assert abs(r.estimate - counts[r.USER_ID]) <= e
        assert counts[r.USER_ID] >= kth - 2 * e
    assert all(u in returned for u, c in counts.items() if c > kth + 2 * e)
    assert [r.estimate for r in got] == sorted((r.estimate for r in got), reverse=True)


def test_heavy_hitter_summary_with_tiny_capacity_keeps_bound(spark):
    # A hot key holding a third of all rows, spread over many partitions.
    rows = [(1, 2, 3)] * 3000 + [(u, 1, 1) for u in range(2, 6002)]
    df = spark.createDataFrame(rows, "USER_ID long, SUBSCRIBER_ID long, MESSAGE_ID long").repartition(7)
    got = sketches.approx_top_retweeted_users(df, k=1, epsilon=0.01).collect()
    assert got[0].USER_ID == 1 and abs(got[0].estimate - 3000) <= 0.01 * 9000


def test_top_users_on_a_flat_distribution_still_returns_k_rows(spark):
    # Every user retweeted once: all counters cancel out in each partition.
    rows = [(u, 1, 1) for u in range(1, 6001)]
    df = spark.createDataFrame(rows, "USER_ID long, SUBSCRIBER_ID long, MESSAGE_ID long").repartition(3)
    got = sketches.approx_top_retweeted_users(df, k=10, epsilon=0.001).collect()
    assert len(got) == 10 and len({r.USER_ID for r in got}) == 10
    assert all(abs(r.estimate - 1) <= 6 for r in got)


def test_top_users_with_fewer_users_than_k(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, 2, 3), (2, 1, 3), (None, 1, 1)], "USER_ID long, SUBSCRIBER_ID long, MESSAGE_ID long")
    got = [tuple(r) for r in sketches.approx_top_retweeted_users(df, k=10).collect()]
    assert got == [(1, 2), (2, 1)]
