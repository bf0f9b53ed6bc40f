"""Iterative graph jobs on the retweet graph: influence rank, communities, cascade waves.

Each round is a handful of joins and grouped aggregates over edge tables;
the Spark driver only loops over rounds and reads one scalar per round to decide
whether to stop. Round results are written as tables under the shared
checkpoint folder and read back, so plans stay short and a lost executor
costs at most one round.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.functions.frames import busy_keys, spread_join
from stockwave.plans.storage import Rounds


def _rank_steps(damping: float, sent_as: str) -> tuple[Callable, Callable, Callable]:
    """The work of one block of users in a rank computation: describe its edges, do a round, name its ranks.

    A block's edges go out as one number for each other user they reach,
    always in the same order, so only the first message has to name those
    users. Rows with the source -1 are what a block keeps for itself. The
    functions carry all they use, so workers need not have this package.
    """

    def link(edges: pa.Table) -> pa.Table:
        block, to, dst, w = (edges[name].to_numpy() for name in ("block", "to", "dst", "w"))
        ids, place = np.unique(edges["id"].to_numpy(), return_inverse=True)
        total = np.bincount(place, w)
        order = np.lexsort((dst, to))
        place, w, to, dst = place[order], w[order], to[order], dst[order]
        another = np.concatenate([[True], dst[1:] != dst[:-1]])
        begins = np.flatnonzero(another)
        blocks, first = np.unique(to[begins], return_index=True)
        reached = [part.tobytes() for part in np.split(dst[begins], first[1:])]
        own = [place.astype(np.int32), w, total, another, blocks, first]
        return pa.table({
            "to": pa.array([block[0], *blocks], pa.int64()),
            "source": pa.array([-1] + [block[0]] * len(blocks), pa.int64()),
            "ids": pa.array([ids.tobytes(), *reached], pa.binary()),
            "links": pa.array([[part.tobytes() for part in own]] + [None] * len(blocks), pa.list_(pa.binary())),
        })

    def numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind)

    def users(linked: pa.Table) -> tuple[np.ndarray, np.ndarray, int, list[bytes] | None]:
        """The block's users in order, where each id of its rows stands among them, how many of these ids endorse others, and its links."""
        linked = linked.sort_by("source")
        ids, place = np.unique(numbers(linked["ids"], "i8"), return_inverse=True)
        if linked["source"][0].as_py() != -1:
            return ids, place, 0, None
        return ids, place, len(linked["ids"][0].as_py()) // 8, linked["links"][0].as_py()

    def advance(n: int, dangling: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def one_round(sent: pa.Table, linked: pa.Table) -> pa.Table:
            block = linked["to"][0].as_py()
            ids, place, endorsing, links = users(linked)
            rank, change = np.ones(len(ids)), 1.0
            if sent.num_rows:
                sent = sent.sort_by("source")
                old = np.frombuffer(sent["values"][0].as_py())
                received = np.bincount(place[endorsing:], numbers(sent["values"][1:], sent_as), len(ids))
                rank = 1 - damping + damping * (received + dangling / n)
                change = float(np.max(np.abs(rank - old) / rank))
            silent = np.ones(len(ids), bool)
            silent[place[:endorsing]] = False
            to, values = [block], [rank.tobytes()]
            if links:
                at, w, total, another, blocks, first = (np.frombuffer(part, kind) for part, kind in zip(links, ("i4", "i8", "f8", "?", "i8", "i8")))
                given = np.add.reduceat((rank[place[:endorsing]] / total)[at] * w, np.flatnonzero(another)).astype(sent_as)
                to, values = [block, *blocks], [*values, *(part.tobytes() for part in np.split(given, first[1:]))]
            rest = [None] * (len(to) - 1)
            return pa.table({
                "to": pa.array(to, pa.int64()),
                "source": pa.array([-1] + [block] * len(rest), pa.int64()),
                "values": pa.array(values, pa.binary()),
                "users": pa.array([len(ids), *rest], pa.int64()),
                "change": pa.array([change, *rest], pa.float64()),
                "dangling": pa.array([float(rank[silent].sum()), *rest], pa.float64()),
            })

        return one_round

    def name(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ranks(sent: pa.Table, linked: pa.Table) -> pa.Table:
            return pa.table({"USER_ID": users(linked)[0], "rank": np.frombuffer(sent["values"][0].as_py()) / n})

        return ranks

    return link, advance, name


def user_influence_rank(
    retweets: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 500,
    rounds_per_cut: int = 4,
    block_edges: int = 2_000_000,
) -> DataFrame:
    """PageRank of users, where a subscriber retweeting from a user endorses that user.

    Edges with both ids known and different are weighted by their row count;
    each subscriber spreads its rank over the users it retweeted from in
    proportion to those weights, and users that endorse nobody spread theirs
    evenly over all N users. Rounds stop when no rank changes by more than
    ``tolerance`` relative to itself; the result then lies within about
    ``tolerance * damping / (1 - damping)`` of the fixed point.

    Users are dealt by a hash over blocks of about ``block_edges`` edges, which
    stay in memory (or on disk). In a round, a block sends each other block one
    packed number for every user there that its own users endorse: 4 bytes, or
    8 for a tolerance below 1e-6. The round's one action returns the largest
    relative change and the rank mass of users that endorse nobody. Every
    ``rounds_per_cut`` rounds what was sent is written to the shared folder and
    read back, which bounds what a lost executor must recompute.
    """
    spark = retweets.sparkSession
    rounds = Rounds(spark, "influence_rank")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = StorageLevel.MEMORY_AND_DISK
    link, advance, name = _rank_steps(damping, "f4" if tolerance >= 1e-6 else "f8")
    blocks = F.lit(1 + retweets.count() // block_edges)
    u, s = F.col("USER_ID"), F.col("SUBSCRIBER_ID")
    weights = (
        retweets.where(u.isNotNull() & s.isNotNull() & (u != s))
        .groupBy(s.cast("long").alias("id"), u.cast("long").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
        .withColumns({"block": F.pmod(F.xxhash64("id"), blocks), "to": F.pmod(F.xxhash64("dst"), blocks)})
    )
    linked = weights.groupBy("block").applyInArrow(link, "to long, source long, ids binary, links array<binary>")
    linked = linked.repartition(parts, "to").sortWithinPartitions("to").persist(keep)
    schema = "to long, source long, values binary, users long, change double, dangling double"
    sent = spark.createDataFrame([], schema)
    n, dangling = 0, 0.0
    for done in range(max_rounds + 1):  # the first time, every user starts with the same rank
        new = sent.groupBy("to").cogroup(linked.groupBy("to")).applyInArrow(advance(n, dangling), schema)
        new = rounds.save(new) if done and done % rounds_per_cut == 0 else new.persist(keep)
        n, change, dangling = new.agg(F.sum("users"), F.max("change"), F.sum("dangling")).first()
        sent.unpersist()
        sent = new
        if n is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"influence rank did not converge to {tolerance} in {max_rounds} rounds")
    own = sent.where(F.col("source") == -1).groupBy("to").cogroup(linked.groupBy("to"))
    result = rounds.save(own.applyInArrow(name(n), "USER_ID long, rank double"))
    for cached in (sent, linked):
        cached.unpersist()
    return result


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbour-or-self."""
    both = edges.select(F.col("hi").alias("x"), F.col("lo").alias("y")).union(
        edges.select(F.col("lo").alias("x"), F.col("hi").alias("y"))
    )
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    larger = both.where(F.col("y") > F.col("x"))
    return (
        spread_join(larger, smallest, "x", "inner", busy_keys(larger, ["x"]))
        .select(F.col("y").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (
        spread_join(edges, smallest, "hi", "inner", busy_keys(edges, ["hi"]))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
    )
    return moved.union(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def retweet_communities(retweets: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of the undirected retweet graph, labelled by their smallest user id.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014): every round
    is linear in the edges, no node's neighbourhood is paired up, and the
    edge set converges to one star per component centred on its smallest id.
    A round writes the edges after each of the two steps and compares them with the
    previous set (a full outer join counting unmatched edges). The links of a
    user with very many neighbours are dealt over several tasks.
    """
    spark = retweets.sparkSession
    rounds = Rounds(spark, "communities")
    u, s = F.col("USER_ID"), F.col("SUBSCRIBER_ID")
    nodes = (
        retweets.where(u.isNotNull())
        .select(u.alias("id"))
        .union(retweets.where(s.isNotNull()).select(s.alias("id")))
        .distinct()
    )
    edges = rounds.save(
        retweets.where(u.isNotNull() & s.isNotNull() & (u != s))
        .select(F.greatest(u, s).alias("hi"), F.least(u, s).alias("lo"))
        .distinct()
    )
    for _ in range(max_rounds):
        large = rounds.save(_large_star(edges))
        nxt = rounds.save(_small_star(large))
        rounds.discard(large)
        settled = (
            nxt.withColumn("_new", F.lit(1))
            .join(edges.withColumn("_old", F.lit(1)), ["hi", "lo"], "full_outer")
            .where(F.col("_new").isNull() | F.col("_old").isNull())
            .isEmpty()
        )
        rounds.discard(edges)
        edges = nxt
        if settled:
            break
    else:
        raise RuntimeError(f"communities did not settle in {max_rounds} rounds")
    centre = edges.groupBy("hi").agg(F.min("lo").alias("centre"))
    return nodes.join(centre, nodes["id"] == centre["hi"], "left").select(
        F.col("id").alias("USER_ID"), F.coalesce("centre", "id").alias("component")
    )


def message_distances(retweets: DataFrame, message_users: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Hops from a message's owners to every user its cascade reached, per message.

    Breadth-first search over (user, message) pairs, all messages at once:
    owners are at distance 0, and each round follows the distinct edges
    carrying the message out of the newest frontier, keeping pairs not seen
    before. Depth is unbounded (``max_rounds=None``); the search stops when a
    frontier is empty, which it must, as every round reaches new pairs.
    Every frontier is written once; the pairs seen so far are the union of the
    written frontiers. The edges of a user whose message very many subscribers
    took are dealt over several tasks. Returns (USER_ID, MESSAGE_ID, dist).
    """
    spark = retweets.sparkSession
    rounds = Rounds(spark, "cascade_distances")
    m = F.col("MESSAGE_ID")
    owners = (
        message_users.where(F.col("USER_ID").isNotNull() & m.isNotNull())
        .select("USER_ID", "MESSAGE_ID")
        .distinct()
    )
    edges = (
        retweets.where(F.col("USER_ID").isNotNull() & F.col("SUBSCRIBER_ID").isNotNull() & m.isNotNull())
        .select("USER_ID", "SUBSCRIBER_ID", "MESSAGE_ID")
        .distinct()
    )
    owned = owners.select("MESSAGE_ID").distinct()
    hops = rounds.save(spread_join(edges, owned, "MESSAGE_ID", "left_semi", busy_keys(retweets, ["MESSAGE_ID"])))
    busy = busy_keys(hops, ["USER_ID", "MESSAGE_ID"])
    frontier = rounds.save(owners.withColumn("dist", F.lit(0)))
    seen = frontier
    depths = itertools.count(1) if max_rounds is None else range(1, max_rounds + 1)
    for depth in depths:
        reached = (
            spread_join(hops, frontier.select("USER_ID", "MESSAGE_ID"), ["USER_ID", "MESSAGE_ID"], "inner", busy)
            .select(F.col("SUBSCRIBER_ID").alias("USER_ID"), "MESSAGE_ID")
            .distinct()
            .join(seen.select("USER_ID", "MESSAGE_ID"), ["USER_ID", "MESSAGE_ID"], "left_anti")
            .withColumn("dist", F.lit(depth))
        )
        frontier = rounds.save(reached)
        if frontier.isEmpty():
            break
        seen = seen.unionByName(frontier)
    else:
        raise RuntimeError(f"cascades still growing after {max_rounds} hops")
    rounds.discard(hops)
    return seen


def waved_edges(retweets: DataFrame, message_users: DataFrame) -> DataFrame:
    """Retweet rows with their wave: 1 + the distance of their USER_ID from the message's owners.

    Rows reached from no owner are left out; repeated rows stay repeated.
    """
    dist = message_distances(retweets, message_users)
    pair = ["USER_ID", "MESSAGE_ID"]
    joined = spread_join(retweets, dist, pair, "inner", busy_keys(retweets, pair), deal_by=F.monotonically_increasing_id())
    return joined.withColumn("wave", (F.col("dist") + 1).cast("int"))


def retweet_waves(retweets: DataFrame, message_users: DataFrame) -> DataFrame:
    """Per message and wave, the number of retweet rows at that depth of its cascade."""
    return (
        waved_edges(retweets, message_users)
        .groupBy("MESSAGE_ID", "wave")
        .agg(F.count(F.lit(1)).alias("edges"))
    )


def cascade_reach(retweets: DataFrame, message_users: DataFrame) -> DataFrame:
    """Per owned message with a cascade: distinct non-owner users reached and the deepest wave."""
    owners = (
        message_users.where(F.col("USER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull())
        .select(F.col("USER_ID").alias("SUBSCRIBER_ID"), "MESSAGE_ID", F.lit(True).alias("_owner"))
        .distinct()
    )
    waved = waved_edges(retweets, message_users).join(owners, ["SUBSCRIBER_ID", "MESSAGE_ID"], "left")
    reached = F.when(F.col("_owner").isNull(), F.col("SUBSCRIBER_ID"))
    return waved.groupBy("MESSAGE_ID").agg(
        F.countDistinct(reached).alias("reached"), F.max("wave").alias("depth")
    )


# Expected results as DuckDB SQL over views named after the tables. The recursive
# part is a breadth-first search: each (user, message) pair is kept at the
# round it is first reached.
_CASCADE_DISTANCES_CTE = """
WITH RECURSIVE
owners AS (
  SELECT DISTINCT USER_ID, MESSAGE_ID FROM message_users
  WHERE USER_ID IS NOT NULL AND MESSAGE_ID IS NOT NULL),
hops AS (
  SELECT DISTINCT USER_ID, SUBSCRIBER_ID, MESSAGE_ID FROM retweets
  WHERE USER_ID IS NOT NULL AND SUBSCRIBER_ID IS NOT NULL AND MESSAGE_ID IS NOT NULL),
dist(USER_ID, MESSAGE_ID, d) USING KEY (USER_ID, MESSAGE_ID) AS (
  SELECT USER_ID, MESSAGE_ID, 0 FROM owners
  UNION
  SELECT DISTINCT h.SUBSCRIBER_ID, h.MESSAGE_ID, dist.d + 1
  FROM dist JOIN hops h ON h.USER_ID = dist.USER_ID AND h.MESSAGE_ID = dist.MESSAGE_ID
  WHERE NOT EXISTS (SELECT 1 FROM recurring.dist r
                    WHERE r.USER_ID = h.SUBSCRIBER_ID AND r.MESSAGE_ID = h.MESSAGE_ID)),
waved AS (
  SELECT r.USER_ID, r.SUBSCRIBER_ID, r.MESSAGE_ID, CAST(dist.d + 1 AS INTEGER) AS wave
  FROM retweets r JOIN dist ON r.USER_ID = dist.USER_ID AND r.MESSAGE_ID = dist.MESSAGE_ID)
"""

RETWEET_WAVES_SQL = _CASCADE_DISTANCES_CTE + """
SELECT MESSAGE_ID, wave, count(*) AS edges FROM waved GROUP BY MESSAGE_ID, wave
"""

CASCADE_REACH_SQL = _CASCADE_DISTANCES_CTE + """
SELECT w.MESSAGE_ID,
       count(DISTINCT CASE WHEN o.USER_ID IS NULL THEN w.SUBSCRIBER_ID END) AS reached,
       max(w.wave) AS depth
FROM waved w
LEFT JOIN owners o ON o.USER_ID = w.SUBSCRIBER_ID AND o.MESSAGE_ID = w.MESSAGE_ID
GROUP BY w.MESSAGE_ID
"""

# Smallest id reachable from each node: labels spread along undirected links,
# and a node's row is replaced only by a smaller label.
RETWEET_COMMUNITIES_SQL = """
WITH RECURSIVE
nodes AS (
  SELECT USER_ID AS id FROM retweets WHERE USER_ID IS NOT NULL
  UNION SELECT SUBSCRIBER_ID FROM retweets WHERE SUBSCRIBER_ID IS NOT NULL),
links AS (
  SELECT DISTINCT USER_ID AS a, SUBSCRIBER_ID AS b FROM retweets
  WHERE USER_ID IS NOT NULL AND SUBSCRIBER_ID IS NOT NULL AND USER_ID <> SUBSCRIBER_ID
  UNION
  SELECT DISTINCT SUBSCRIBER_ID, USER_ID FROM retweets
  WHERE USER_ID IS NOT NULL AND SUBSCRIBER_ID IS NOT NULL AND USER_ID <> SUBSCRIBER_ID),
label(id, component) USING KEY (id) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT l.b, min(label.component)
  FROM label JOIN links l ON l.a = label.id
  JOIN recurring.label r ON r.id = l.b
  WHERE label.component < r.component
  GROUP BY l.b)
SELECT id AS USER_ID, component FROM label
"""
