"""Connected groups of linked ids, found without gathering a group anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.plans.storage import Rounds


def smallest_linked(rounds: Rounds, links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: node, root. ``links`` has the columns a and b.

    Each round points every node to one of its neighbours or itself and
    replaces the nodes of all links by what they point to. The first round
    takes the smallest id, which settles most groups at once; later ones take
    the smallest of newly drawn hashes, so that about half of the nodes of any
    long chain or large star go each time. Rounds are written tables, and the
    joins are between plain tables, so adaptive execution splits a node with
    very many links.
    """
    links = rounds.save(links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    steps = []
    while not links.isEmpty():
        seed = len(steps)

        def drawn(node: str) -> Column:
            return F.struct((F.xxhash64(F.lit(seed), node) if seed else F.col(node)).alias("draw"), F.col(node).cast("long").alias("id"))

        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = ends.groupBy("a").agg(F.min(drawn("b")).alias("least")).select(F.col("a").alias("node"), F.least("least", drawn("a"))["id"].alias("to"))
        points = rounds.save(points)
        steps.append(points)
        moved = links
        for end in ("a", "b"):
            moved = moved.join(points, F.col(end) == F.col("node")).drop("node", end).withColumnRenamed("to", end)
        moved = moved.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = rounds.save(moved.distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[-1].withColumnRenamed("to", "root")
    for n, points in enumerate(reversed(steps[:-1]), 1):
        later = roots.withColumnRenamed("node", "at")
        roots = points.join(later, F.col("to") == F.col("at"), "left").select("node", F.coalesce("root", "to").alias("root"))
        roots = rounds.save(roots) if n % 4 == 0 else roots
    if len(steps) == 1:  # by smallest id already
        return roots
    roots = rounds.save(roots)
    return roots.join(roots.groupBy("root").agg(F.min("node").alias("smallest")), "root").select("node", F.col("smallest").alias("root"))


def shared_keys(keyed: DataFrame, most_weight: int, most: int = 1024) -> DataFrame:
    """Which nodes to compare: key, parts, node, for the keys that several nodes have.

    ``keyed`` has the columns node, weight and key. Of keys with the same
    nodes one is kept. ``parts`` is the number of blocks that a key's nodes
    are dealt into, so that a block has about ``most`` nodes and
    ``most_weight`` of weight at most.
    """
    drawn = F.xxhash64("node")
    # Sums, as a node given twice would cancel out in an exclusive or; in halves, which do not overflow.
    members = [F.sum(drawn.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned(drawn, 32)).alias("high")]
    several = (
        keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.min("node").alias("least"), *members)
        .where(F.col("n") > 1)
        .groupBy("n", "least", "low", "high", "weight").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.greatest(F.col("weight") / most_weight, F.col("n") / most)).cast("int").alias("parts"))
    )
    return keyed.join(several, "key").select("key", "parts", "node")


def blocks_to_compare(shared: DataFrame, contents: DataFrame) -> DataFrame:
    """One row for each pair of blocks of a key: the key, and ``members``, which lists node and packed.

    ``contents`` has node and packed (what to compare). However many nodes
    share a key, a row holds two blocks at most, and all pairs of nodes meet.
    """
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    placed = shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node")
    blocks = placed.join(contents, "node").groupBy("key", "i", "j").agg(F.collect_list(F.struct("node", "packed")).alias("members"))
    return blocks.where(F.size("members") > 1).select("key", "members")


class Forest:
    """Union-find over the numbers below n."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Link two numbers; whether they were apart before."""
        a, b = self.root(i), self.root(j)
        self.parent[max(a, b)] = min(a, b)
        return a != b


PLACES = 1 << 25


def likely_among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` may be in ``ids``: all that are, and few others while ids has some millions at most.

    A join of texts with a few ids need not send every text over the network.
    The ids are marked in a bitmap of four megabytes, however many there are,
    which every task reads; a join after this decides.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(PLACES))
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("shiftright", byte, (bit % 8).cast("int")) % 2 == 1
    found = rows.join(F.broadcast(maps), F.bitmap_bucket_number(place) == F.col("_bucket")).where(marked)
    return found.select(rows.columns)
