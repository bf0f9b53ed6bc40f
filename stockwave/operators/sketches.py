"""Approximate reports with bounded error and small, mergeable state.

Distinct counts use HyperLogLog sketches and quantiles KLL sketches, both
built-in Spark aggregates that combine map-side and keep a small state for
small groups. Heavy hitters use a Misra-Gries summary per partition, merged
with a grouped sum; only summaries, never raw rows, cross the shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.functions.columns import cents
from stockwave.schemas import AMOUNT_TYPE


def approx_distinct_retweeters(retweets: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated number of distinct known subscribers per known user.

    An HLL sketch with 2**12 buckets has a relative standard error near 1.6%
    and is exact-by-list for small groups; repeats never change it.
    """
    return (
        retweets.where(F.col("USER_ID").isNotNull() & F.col("SUBSCRIBER_ID").isNotNull())
        .groupBy("USER_ID")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("SUBSCRIBER_ID", lg_config_k)).alias("subscribers"))
    )


def approx_amount_quantiles(amounts: DataFrame, k: int = 1024) -> DataFrame:
    """Per position: number of known amounts and approximate median and 90th percentile.

    Amounts enter a KLL sketch as whole cents, so every answer is an actual
    reading. The sketch is exact up to about k items and keeps normalised
    rank error well under 1% beyond that.
    """
    sketched = (
        amounts.where(F.col("positionId").isNotNull() & F.col("amount").isNotNull())
        .groupBy("positionId")
        .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_bigint(cents(F.col("amount")), k).alias("_s"))
    )

    def quantile(q: float) -> F.Column:
        value = F.kll_sketch_get_quantile_bigint("_s", F.lit(q))
        return (value.cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)

    return sketched.select("positionId", "readings", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def _summaries(capacity: int, k: int):
    """The per-partition summary function.

    Everything it uses is defined inside it, so Spark ships it to the Python
    workers by value and the workers need only pandas and numpy, not this
    package.
    """

    def misra_gries(counts, capacity):
        # Keep at most `capacity` counters: subtract the next-largest count from
        # all of them and drop those that reach zero.
        import numpy

        if len(counts) <= capacity:
            return counts
        cut = numpy.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
        reduced = counts - cut
        return reduced[reduced > 0]

    def summarise(batches):
        import pandas

        counters = pandas.Series(dtype="int64")
        seen = []
        for batch in batches:
            counts = batch["USER_ID"].dropna().astype("int64").value_counts()
            if len(seen) < k:
                seen = list(dict.fromkeys(seen + counts.index.tolist()[:k]))[:k]
            merged = counters.add(counts, fill_value=0).astype("int64")
            counters = misra_gries(merged, capacity)
        # Up to k ids seen here, at count 0, so that k users can be returned
        # even when every counter was cancelled out.
        fillers = pandas.Series(0, index=pandas.Index([u for u in seen if u not in counters.index], dtype="int64"))
        both = pandas.concat([counters, fillers])
        yield pandas.DataFrame({"USER_ID": both.index.astype("int64"), "count": both.to_numpy(dtype="int64")})

    return summarise


def approx_top_retweeted_users(retweets: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """The k users with the most outgoing edges, by estimate, in one pass over the edges.

    Each partition streams its Arrow batches through a Misra-Gries summary of
    ``ceil(1 / epsilon)`` counters, which undercounts any user by at most
    ``epsilon * n_p`` for a partition of n_p rows. Summing the partition
    summaries per user therefore undercounts by at most ``epsilon * N``
    overall, so every returned estimate is within ``epsilon * N`` of the truth
    and every user ahead of the k-th by more than twice that is returned.

    A user missing from every summary has a true count of at most
    ``epsilon * N``, so it may be returned with estimate 0: each partition also
    reports up to k ids it saw, which guarantees k rows whenever k users exist.
    """
    capacity = int(np.ceil(1.0 / epsilon))
    summaries = retweets.select("USER_ID").where(F.col("USER_ID").isNotNull()).mapInPandas(
        _summaries(capacity, k), "USER_ID long, count long"
    )
    estimates = summaries.groupBy("USER_ID").agg(F.sum("count").alias("estimate"))
    return estimates.orderBy(F.col("estimate").desc(), F.col("USER_ID").asc()).limit(k)
