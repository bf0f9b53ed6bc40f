"""Exact search of the highest inner products through vector approximations.

Every block of vectors keeps a coarse cell number for each component beside
the exact values. For a query, the cells bound the score of every vector from
above; exact vectors are then read in the order of their bounds until no
unread vector can reach the k best scores any more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 16
READ_AT_ONCE = 64


def whole_units(components: Column, units: int) -> Column:
    """Each component in whole units of 1/units, rounded down; null for a null vector or one with a null or non-finite component."""
    bad = F.exists(components, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(components, lambda x: F.floor(x.cast("double") * units).cast("long")))


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell number of each component, and the edges of each component's cells: as many vectors in one cell as in another."""
    edges = np.quantile(vectors, np.linspace(0, 1, CELLS + 1), axis=0)
    cells = np.empty(vectors.shape, np.uint8)
    for k in range(vectors.shape[1]):
        cells[:, k] = np.clip(np.searchsorted(edges[:, k], vectors[:, k], "right") - 1, 0, CELLS - 1)
    return cells, edges


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of the k highest scores of each query in a block of vectors, never the query's own row."""
    cells, edges = approximate(vectors)
    across = np.arange(vectors.shape[1])
    low, high = edges[cells, across], edges[cells.astype(int) + 1, across]
    asked = queries.astype(float)
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    slack = 1e-9 * (np.abs(asked) @ np.maximum(np.abs(low), np.abs(high)).T + 1)  # for rounding in the bounds
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    if largest >= 2**62:  # beyond 64 bits: exact, and slow
        vectors, queries = vectors.astype(object), queries.astype(object)
    found = []
    for query_id, query, bound in zip(query_ids.tolist(), queries, bounds + slack):
        order = np.argsort(-bound, kind="stable")
        order = order[ids[order] != query_id]
        best: list[tuple[int, int]] = []
        step, at = max(READ_AT_ONCE, k), 0
        while at < len(order) and (len(best) < k or bound[order[at]] >= -best[-1][0]):
            read = order[at : at + step]
            best = sorted(best + list(zip((-(vectors[read] @ query)).tolist(), ids[read].tolist())))[:k]
            at, step = at + step, step * 2
        found += [(query_id, vector_id, max(-(2**63), min(2**63 - 1, -score))) for score, vector_id in best]
    return found


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096) -> DataFrame:
    """The k highest inner products of each query with all vectors but its own row: query_id, rank, vec_id, score.

    Both tables have vec_id and an array of whole numbers named units; rows
    without either take no part, and vectors are compared only with those of
    their own length. Ties go to the smaller vec_id. Queries with fewer than
    k other vectors get them all. Scores beyond 64 bits count as the largest
    (or smallest) 64-bit number. An id given by several rows is searched as
    one query for each of them.

    Vectors and queries are dealt into blocks of about ``block`` rows, and
    each pair of blocks meets in one task, so no task holds more than two
    blocks and nothing is broadcast.
    """
    usable = F.col("vec_id").isNotNull() & F.col("units").isNotNull()
    vectors = vectors.where(usable).select("vec_id", "units")
    queries = queries.where(usable).select("vec_id", "units")
    n_vectors, n_queries = vectors.count(), queries.count()
    across, down = -(-n_vectors // block) or 1, -(-n_queries // block) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select(
            F.size("units").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
            "vec_id",
            "units",
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            length = left["length"][0].as_py()
            ids, asked = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            flat = [np.asarray(t["units"].combine_chunks().flatten()).reshape(len(t), length) for t in (left, right)]
            rows = best_in_block(ids, flat[0], asked, flat[1], k)
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["length", "v", "q"]
    met = (
        dealt(vectors, "v", across, "q", down)
        .groupBy(*keys)
        .cogroup(dealt(queries, "q", down, "v", across).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
