"""Retweet-cascade reports over a directed multigraph of edges.

An edge ``(USER_ID, SUBSCRIBER_ID, MESSAGE_ID)`` says the subscriber retweeted
the message from the user. A chain is an ordered pair of edges (a, b) with
``a.SUBSCRIBER_ID = b.USER_ID`` and the same message; nulls never match,
repeated edges are separate members and a self-retweet pairs with itself.

Chain counts never list chains: for a middle user B and message m, the
number of chains through (B, m) is ``in(B, m) * out(B, m)``, so counts come
from one grouped count of edge ends per (user, message). Only
:func:`second_wave_paths`, whose output *is* the list of chains, joins edges
to edges.

The first- and second-wave rankings keep the report's semantics on purpose:
a user's count covers every outgoing edge whatever the message (first wave),
the middle user of a chain is credited rather than its originator (second
wave), and the count is shown on each message the user owns.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER_MESSAGE_COLUMNS = ["USER_ID", "FIRST_NAME", "LAST_NAME", "MESSAGE_ID", "TEXT"]


def user_messages(users: DataFrame, message_users: DataFrame, messages: DataFrame) -> DataFrame:
    """Each user with every message they own: links joined to texts and names (inner).

    Repeated rows on any side multiply; links without a text or a user vanish.
    """
    links = message_users.select("USER_ID", "MESSAGE_ID")
    texts = messages.select("MESSAGE_ID", "TEXT")
    names = users.select("USER_ID", "FIRST_NAME", "LAST_NAME")
    return links.join(texts, "MESSAGE_ID", "inner").join(names, "USER_ID", "inner").select(*USER_MESSAGE_COLUMNS)


def first_wave_counts(retweets: DataFrame) -> DataFrame:
    """Outgoing edges per USER_ID, whatever the message, subscriber or depth; null is a group."""
    return retweets.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("NUMBER_RETWEETS"))


def _in_counts(retweets: DataFrame) -> DataFrame:
    """Edges into each (user, message): (B, MESSAGE_ID, n_in)."""
    return (
        retweets.where(F.col("SUBSCRIBER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull())
        .groupBy(F.col("SUBSCRIBER_ID").alias("B"), "MESSAGE_ID")
        .agg(F.count(F.lit(1)).alias("n_in"))
    )


def _out_counts(retweets: DataFrame) -> DataFrame:
    """Edges out of each (user, message): (B, MESSAGE_ID, n_out)."""
    return (
        retweets.where(F.col("USER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull())
        .groupBy(F.col("USER_ID").alias("B"), "MESSAGE_ID")
        .agg(F.count(F.lit(1)).alias("n_out"))
    )


def edge_ends(retweets: DataFrame) -> DataFrame:
    """Both ends of every edge carrying a known message: (B, MESSAGE_ID, i, o).

    An edge is one incoming end (i = 1) at its subscriber and one outgoing
    end (o = 1) at its user; unknown ends are dropped.
    """
    sides = F.array(
        F.struct(F.col("SUBSCRIBER_ID").alias("B"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("USER_ID").alias("B"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )
    return (
        retweets.where(F.col("MESSAGE_ID").isNotNull())
        .select("MESSAGE_ID", F.inline(sides))
        .where(F.col("B").isNotNull())
    )


def in_out_counts(ends: DataFrame) -> DataFrame:
    """Edges into and out of each (user, message), from :func:`edge_ends` rows."""
    return ends.groupBy("B", "MESSAGE_ID").agg(F.sum("i").alias("n_in"), F.sum("o").alias("n_out"))


def chains_per_middle_user(counts: DataFrame) -> DataFrame:
    """Second-wave count per user from in/out counts: the sum over messages of n_in * n_out."""
    return (
        counts.where((F.col("n_in") > 0) & (F.col("n_out") > 0))
        .groupBy(F.col("B").alias("SUBSCRIBER_ID"))
        .agg(F.sum(F.col("n_in") * F.col("n_out")).alias("NUMBER_RETWEETS"))
    )


def second_wave_paths(retweets: DataFrame) -> DataFrame:
    """Every two-hop chain A -> B -> C carrying one message, as the full multiset.

    The output is quadratic in a busy (user, message) key by definition; the
    join is a plain equi-join so adaptive execution can split a skewed key.
    """
    first = retweets.select("USER_ID", "SUBSCRIBER_ID", "MESSAGE_ID").where(
        F.col("SUBSCRIBER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull()
    )
    onward = retweets.where(F.col("USER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull()).select(
        F.col("USER_ID").alias("SUBSCRIBER_ID"),
        F.col("SUBSCRIBER_ID").alias("NEXT_SUBSCRIBER_ID"),
        "MESSAGE_ID",
    )
    return first.join(onward, ["SUBSCRIBER_ID", "MESSAGE_ID"], "inner").select(
        "USER_ID", "SUBSCRIBER_ID", "NEXT_SUBSCRIBER_ID", "MESSAGE_ID"
    )


def second_wave_counts(retweets: DataFrame) -> DataFrame:
    """Chains through each middle user B: the sum over messages of in(B, m) * out(B, m).

    One scan: every edge contributes its two ends to a single grouped count
    per (user, message), combined map-side, so a busy user costs a handful of
    partial rows per task.
    """
    return chains_per_middle_user(in_out_counts(edge_ends(retweets)))


def rank_user_messages(
    counts: DataFrame, users: DataFrame, message_users: DataFrame, messages: DataFrame, k: int = 10
) -> DataFrame:
    """The first k user-message rows by count, then USER_ID, then MESSAGE_ID.

    Links are ranked by ids alone, among those that have a text and a user.
    Each of them gives at least one row, so the first k suffice; only they
    (k rows, hence the broadcasts) meet the texts, and then the names.
    Repeated links, texts and names multiply rows.
    """

    def first(rows: DataFrame) -> DataFrame:
        return rows.orderBy(F.col("NUMBER_RETWEETS").desc(), F.col("USER_ID").asc(), F.col("MESSAGE_ID").asc()).limit(k)

    links = message_users.select("USER_ID", "MESSAGE_ID").join(messages.select("MESSAGE_ID"), "MESSAGE_ID", "left_semi")
    links = first(counts.join(links.join(users.select("USER_ID"), "USER_ID", "left_semi"), "USER_ID"))
    texts = first(messages.select("MESSAGE_ID", "TEXT").join(F.broadcast(links), "MESSAGE_ID"))
    names = users.select("USER_ID", "FIRST_NAME", "LAST_NAME")
    return first(names.join(F.broadcast(texts), "USER_ID")).select(*USER_MESSAGE_COLUMNS, "NUMBER_RETWEETS")


def first_wave_top(
    retweets: DataFrame, message_users: DataFrame, users: DataFrame, messages: DataFrame, k: int = 10
) -> DataFrame:
    """Top k user-message rows by each user's count of outgoing edges."""
    counts = first_wave_counts(retweets.select("USER_ID")).where(F.col("USER_ID").isNotNull())
    return rank_user_messages(counts, users, message_users, messages, k)


def second_wave_top(
    retweets: DataFrame, message_users: DataFrame, users: DataFrame, messages: DataFrame, k: int = 10
) -> DataFrame:
    """Top k user-message rows by two-hop chains through each user (the middle user is credited)."""
    counts = second_wave_counts(retweets).withColumnRenamed("SUBSCRIBER_ID", "USER_ID")
    return rank_user_messages(counts, users, message_users, messages, k)


def walks_from(retweets: DataFrame, hops: int) -> DataFrame:
    """Number of same-message walks of ``hops`` edges starting at each (user, message).

    Built hop by hop: walks(x, m, j) = sum over edges x -> y carrying m of
    walks(y, m, j - 1). Each step joins distinct edges with counts to the
    previous (user, message) totals, so the work is linear in edges per hop.
    """
    edges = (
        retweets.where(F.col("USER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull())
        .groupBy("USER_ID", "SUBSCRIBER_ID", "MESSAGE_ID")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    walks = edges.groupBy(F.col("USER_ID").alias("B"), "MESSAGE_ID").agg(F.sum("_w").alias("walks"))
    for _ in range(hops - 1):
        walks = (
            edges.where(F.col("SUBSCRIBER_ID").isNotNull())
            .join(walks.withColumnRenamed("B", "SUBSCRIBER_ID"), ["SUBSCRIBER_ID", "MESSAGE_ID"], "inner")
            .groupBy(F.col("USER_ID").alias("B"), "MESSAGE_ID")
            .agg(F.sum(F.col("_w") * F.col("walks")).alias("walks"))
        )
    return walks


def nth_wave_counts(retweets: DataFrame, k: int = 3) -> DataFrame:
    """k-chains per user B = e1.SUBSCRIBER_ID: sum over m of in(B, m) * walks(B, m, k - 1)."""
    if k < 2:
        raise ValueError("k must be at least 2")
    return (
        _in_counts(retweets)
        .join(walks_from(retweets, k - 1), ["B", "MESSAGE_ID"], "inner")
        .groupBy(F.col("B").alias("USER_ID"))
        .agg(F.sum(F.col("n_in") * F.col("walks")).alias("NUMBER_RETWEETS"))
    )


def nth_wave_top(
    retweets: DataFrame,
    message_users: DataFrame,
    users: DataFrame,
    messages: DataFrame,
    k: int = 3,
    top: int = 10,
) -> DataFrame:
    """Top user-message rows by k-hop same-message chains through each user (k = 2 is the second wave)."""
    return rank_user_messages(nth_wave_counts(retweets, k), users, message_users, messages, top)


def second_wave_by_originator(retweets: DataFrame) -> DataFrame:
    """Chains started by each known user A: sum over A's edges a of the edges continuing a."""
    starts = (
        retweets.where(
            F.col("USER_ID").isNotNull() & F.col("SUBSCRIBER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull()
        )
        .groupBy("USER_ID", F.col("SUBSCRIBER_ID").alias("B"), "MESSAGE_ID")
        .agg(F.count(F.lit(1)).alias("_a"))
    )
    return (
        starts.join(_out_counts(retweets), ["B", "MESSAGE_ID"], "inner")
        .groupBy("USER_ID")
        .agg(F.sum(F.col("_a") * F.col("n_out")).alias("NUMBER_RETWEETS"))
    )


def message_retweet_counts(retweets: DataFrame) -> DataFrame:
    """Per known message: edges, distinct subscribers and distinct senders.

    Subscribers and senders are counted apart: counting both at once would
    take three rows for each edge, and a task would hold them all.
    """
    edges = retweets.where(F.col("MESSAGE_ID").isNotNull())
    subscribers = (
        edges.groupBy("MESSAGE_ID", "SUBSCRIBER_ID").agg(F.count(F.lit(1)).alias("_edges"))
        .groupBy("MESSAGE_ID").agg(F.sum("_edges").alias("retweets"), F.count("SUBSCRIBER_ID").alias("subscribers"))
    )
    senders = edges.select("MESSAGE_ID", "USER_ID").distinct().groupBy("MESSAGE_ID").agg(F.count("USER_ID").alias("senders"))
    return subscribers.join(senders, "MESSAGE_ID")


def top_retweeted_messages(retweets: DataFrame, messages: DataFrame, k: int = 10) -> DataFrame:
    """The k messages with the most edges (ties by MESSAGE_ID), with their text.

    The top k is cut before texts are attached: k is a proven bound, so the k
    ids are broadcast to pick their texts (the smallest non-null text per id)
    out of the messages scan.
    """
    counts = retweets.where(F.col("MESSAGE_ID").isNotNull()).groupBy("MESSAGE_ID").agg(
        F.count(F.lit(1)).alias("retweets")
    )
    top = counts.orderBy(F.col("retweets").desc(), F.col("MESSAGE_ID").asc()).limit(k)
    texts = (
        messages.join(F.broadcast(top.select("MESSAGE_ID")), "MESSAGE_ID", "left_semi")
        .groupBy("MESSAGE_ID")
        .agg(F.min("TEXT").alias("TEXT"))
    )
    by_rank = Window.orderBy(F.col("retweets").desc(), F.col("MESSAGE_ID").asc())
    return top.join(texts, "MESSAGE_ID", "left").select(
        F.row_number().over(by_rank).alias("rank"), "MESSAGE_ID", "TEXT", "retweets"
    )


def _pair_counts(retweets: DataFrame) -> DataFrame:
    """Edges per (known user, subscriber), the subscriber possibly null; combined map-side."""
    return retweets.where(F.col("USER_ID").isNotNull()).groupBy("USER_ID", "SUBSCRIBER_ID").agg(
        F.count(F.lit(1)).alias("_edges")
    )


def distinct_retweeters(retweets: DataFrame) -> DataFrame:
    """Per known user, the number of different known subscribers that retweeted from it.

    Edges are first counted per (user, subscriber), so the distinct count is a
    plain count of known subscribers per user.
    """
    return (
        _pair_counts(retweets.where(F.col("SUBSCRIBER_ID").isNotNull()))
        .groupBy("USER_ID")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )


def two_hop_reach(retweets: DataFrame) -> DataFrame:
    """Per known user A, distinct known users C at the end of A's chains A -> B -> C.

    Both hops are reduced to distinct edges first (repeats add nothing), the
    join emits (A, C) per middle (B, m), and those pairs are de-duplicated
    before counting.
    """
    first = (
        retweets.where(
            F.col("USER_ID").isNotNull() & F.col("SUBSCRIBER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull()
        )
        .select(F.col("USER_ID").alias("A"), F.col("SUBSCRIBER_ID").alias("B"), "MESSAGE_ID")
        .distinct()
    )
    second = (
        retweets.where(
            F.col("USER_ID").isNotNull() & F.col("SUBSCRIBER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull()
        )
        .select(F.col("USER_ID").alias("B"), F.col("SUBSCRIBER_ID").alias("C"), "MESSAGE_ID")
        .distinct()
    )
    pairs = first.join(second, ["B", "MESSAGE_ID"], "inner").select("A", "C").distinct()
    return pairs.groupBy(F.col("A").alias("USER_ID")).agg(F.count(F.lit(1)).alias("reach"))


def mutual_retweets(retweets: DataFrame) -> DataFrame:
    """Unordered user pairs with edges both ways, counted per direction, in one grouped pass."""
    u, s = F.col("USER_ID"), F.col("SUBSCRIBER_ID")
    edges = retweets.where(u.isNotNull() & s.isNotNull() & (u != s))
    return (
        edges.groupBy(F.least(u, s).alias("user_a"), F.greatest(u, s).alias("user_b"))
        .agg(
            F.count(F.when(u < s, F.lit(1))).alias("a_to_b"),
            F.count(F.when(u > s, F.lit(1))).alias("b_to_a"),
        )
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


def user_activity_summary(users: DataFrame, message_users: DataFrame, retweets: DataFrame) -> DataFrame:
    """One row per known directory user: owned messages, first- and second-wave counts, subscribers.

    Every part is aggregated to one row per user before the left joins, and
    missing parts count as 0.
    """
    ids = users.where(F.col("USER_ID").isNotNull()).select("USER_ID").distinct()
    owned = (
        message_users.where(F.col("USER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull())
        .groupBy("USER_ID")
        .agg(F.countDistinct("MESSAGE_ID").alias("messages"))
    )
    sent = _pair_counts(retweets).groupBy("USER_ID").agg(
        F.sum("_edges").alias("first_wave"), F.count("SUBSCRIBER_ID").alias("subscribers")
    )
    middle = second_wave_counts(retweets).select(
        F.col("SUBSCRIBER_ID").alias("USER_ID"), F.col("NUMBER_RETWEETS").alias("second_wave")
    )
    joined = reduce(lambda acc, part: acc.join(part, "USER_ID", "left"), [owned, sent, middle], ids)
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "USER_ID",
        F.coalesce("messages", zero).alias("messages"),
        F.coalesce("first_wave", zero).alias("first_wave"),
        F.coalesce("second_wave", zero).alias("second_wave"),
        F.coalesce("subscribers", zero).alias("subscribers"),
    )


# Expected results as DuckDB SQL over views named after the tables.
USER_MESSAGES_SQL = """
SELECT u.USER_ID, u.FIRST_NAME, u.LAST_NAME, m.MESSAGE_ID, m.TEXT
FROM message_users l
JOIN messages m ON l.MESSAGE_ID = m.MESSAGE_ID
JOIN users u ON l.USER_ID = u.USER_ID
"""

FIRST_WAVE_COUNTS_SQL = """
SELECT USER_ID, count(*) AS NUMBER_RETWEETS FROM retweets GROUP BY USER_ID
"""

FIRST_WAVE_TOP_SQL = """
WITH c AS (SELECT USER_ID, count(*) AS NUMBER_RETWEETS FROM retweets
           WHERE USER_ID IS NOT NULL GROUP BY USER_ID),
um AS (SELECT u.USER_ID, u.FIRST_NAME, u.LAST_NAME, m.MESSAGE_ID, m.TEXT
       FROM message_users l JOIN messages m ON l.MESSAGE_ID = m.MESSAGE_ID
       JOIN users u ON l.USER_ID = u.USER_ID)
SELECT um.*, c.NUMBER_RETWEETS FROM c JOIN um ON c.USER_ID = um.USER_ID
ORDER BY c.NUMBER_RETWEETS DESC, um.USER_ID, um.MESSAGE_ID LIMIT 10
"""

SECOND_WAVE_PATHS_SQL = """
SELECT a.USER_ID, a.SUBSCRIBER_ID, b.SUBSCRIBER_ID AS NEXT_SUBSCRIBER_ID, a.MESSAGE_ID
FROM retweets a JOIN retweets b ON a.SUBSCRIBER_ID = b.USER_ID AND a.MESSAGE_ID = b.MESSAGE_ID
"""

SECOND_WAVE_COUNTS_SQL = """
SELECT a.SUBSCRIBER_ID, count(*) AS NUMBER_RETWEETS
FROM retweets a JOIN retweets b ON a.SUBSCRIBER_ID = b.USER_ID AND a.MESSAGE_ID = b.MESSAGE_ID
GROUP BY a.SUBSCRIBER_ID
"""

SECOND_WAVE_TOP_SQL = """
WITH c AS (SELECT a.SUBSCRIBER_ID AS USER_ID, count(*) AS NUMBER_RETWEETS
           FROM retweets a JOIN retweets b
             ON a.SUBSCRIBER_ID = b.USER_ID AND a.MESSAGE_ID = b.MESSAGE_ID
           GROUP BY a.SUBSCRIBER_ID),
um AS (SELECT u.USER_ID, u.FIRST_NAME, u.LAST_NAME, m.MESSAGE_ID, m.TEXT
       FROM message_users l JOIN messages m ON l.MESSAGE_ID = m.MESSAGE_ID
       JOIN users u ON l.USER_ID = u.USER_ID)
SELECT um.*, c.NUMBER_RETWEETS FROM c JOIN um ON c.USER_ID = um.USER_ID
ORDER BY c.NUMBER_RETWEETS DESC, um.USER_ID, um.MESSAGE_ID LIMIT 10
"""

NTH_WAVE_TOP_SQL = """
WITH c AS (SELECT e1.SUBSCRIBER_ID AS USER_ID, count(*) AS NUMBER_RETWEETS
           FROM retweets e1
           JOIN retweets e2 ON e1.SUBSCRIBER_ID = e2.USER_ID AND e1.MESSAGE_ID = e2.MESSAGE_ID
           JOIN retweets e3 ON e2.SUBSCRIBER_ID = e3.USER_ID AND e2.MESSAGE_ID = e3.MESSAGE_ID
           GROUP BY e1.SUBSCRIBER_ID),
um AS (SELECT u.USER_ID, u.FIRST_NAME, u.LAST_NAME, m.MESSAGE_ID, m.TEXT
       FROM message_users l JOIN messages m ON l.MESSAGE_ID = m.MESSAGE_ID
       JOIN users u ON l.USER_ID = u.USER_ID)
SELECT um.*, c.NUMBER_RETWEETS FROM c JOIN um ON c.USER_ID = um.USER_ID
ORDER BY c.NUMBER_RETWEETS DESC, um.USER_ID, um.MESSAGE_ID LIMIT 10
"""

SECOND_WAVE_BY_ORIGINATOR_SQL = """
SELECT a.USER_ID, count(*) AS NUMBER_RETWEETS
FROM retweets a JOIN retweets b ON a.SUBSCRIBER_ID = b.USER_ID AND a.MESSAGE_ID = b.MESSAGE_ID
WHERE a.USER_ID IS NOT NULL
GROUP BY a.USER_ID
"""

MESSAGE_RETWEET_COUNTS_SQL = """
SELECT MESSAGE_ID, count(*) AS retweets, count(DISTINCT SUBSCRIBER_ID) AS subscribers,
       count(DISTINCT USER_ID) AS senders
FROM retweets WHERE MESSAGE_ID IS NOT NULL GROUP BY MESSAGE_ID
"""

TOP_RETWEETED_MESSAGES_SQL = """
WITH c AS (SELECT MESSAGE_ID, count(*) AS retweets FROM retweets
           WHERE MESSAGE_ID IS NOT NULL GROUP BY MESSAGE_ID),
t AS (SELECT MESSAGE_ID, min(TEXT) AS TEXT FROM messages GROUP BY MESSAGE_ID)
SELECT CAST(row_number() OVER (ORDER BY c.retweets DESC, c.MESSAGE_ID) AS INTEGER) AS rank,
       c.MESSAGE_ID, t.TEXT, c.retweets
FROM c LEFT JOIN t ON c.MESSAGE_ID = t.MESSAGE_ID
ORDER BY c.retweets DESC, c.MESSAGE_ID LIMIT 10
"""

DISTINCT_RETWEETERS_SQL = """
SELECT USER_ID, count(DISTINCT SUBSCRIBER_ID) AS subscribers FROM retweets
WHERE USER_ID IS NOT NULL AND SUBSCRIBER_ID IS NOT NULL GROUP BY USER_ID
"""

TWO_HOP_REACH_SQL = """
SELECT a.USER_ID, count(DISTINCT b.SUBSCRIBER_ID) AS reach
FROM retweets a JOIN retweets b ON a.SUBSCRIBER_ID = b.USER_ID AND a.MESSAGE_ID = b.MESSAGE_ID
WHERE a.USER_ID IS NOT NULL AND b.SUBSCRIBER_ID IS NOT NULL
GROUP BY a.USER_ID
"""

MUTUAL_RETWEETS_SQL = """
SELECT least(USER_ID, SUBSCRIBER_ID) AS user_a, greatest(USER_ID, SUBSCRIBER_ID) AS user_b,
       count(*) FILTER (WHERE USER_ID < SUBSCRIBER_ID) AS a_to_b,
       count(*) FILTER (WHERE USER_ID > SUBSCRIBER_ID) AS b_to_a
FROM retweets
WHERE USER_ID IS NOT NULL AND SUBSCRIBER_ID IS NOT NULL AND USER_ID <> SUBSCRIBER_ID
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE USER_ID < SUBSCRIBER_ID) > 0
   AND count(*) FILTER (WHERE USER_ID > SUBSCRIBER_ID) > 0
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT USER_ID FROM users WHERE USER_ID IS NOT NULL),
owned AS (SELECT USER_ID, count(DISTINCT MESSAGE_ID) AS messages FROM message_users
          WHERE USER_ID IS NOT NULL AND MESSAGE_ID IS NOT NULL GROUP BY USER_ID),
sent AS (SELECT USER_ID, count(*) AS first_wave, count(DISTINCT SUBSCRIBER_ID) AS subscribers
         FROM retweets WHERE USER_ID IS NOT NULL GROUP BY USER_ID),
middle AS (SELECT a.SUBSCRIBER_ID AS USER_ID, count(*) AS second_wave
           FROM retweets a JOIN retweets b
             ON a.SUBSCRIBER_ID = b.USER_ID AND a.MESSAGE_ID = b.MESSAGE_ID
           GROUP BY a.SUBSCRIBER_ID)
SELECT ids.USER_ID, coalesce(owned.messages, 0) AS messages, coalesce(sent.first_wave, 0) AS first_wave,
       coalesce(middle.second_wave, 0) AS second_wave, coalesce(sent.subscribers, 0) AS subscribers
FROM ids LEFT JOIN owned USING (USER_ID) LEFT JOIN sent USING (USER_ID) LEFT JOIN middle USING (USER_ID)
"""
