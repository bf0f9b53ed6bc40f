"""Whom and what to build a campaign on: users who reach the most people together, and how far hashtags travel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.plans.storage import Rounds

SEEDS_SCHEMA = "rank int, USER_ID bigint, new_subscribers bigint, total_subscribers bigint"

#: Letters, combining marks, decimal digits of any script and underscores after a number sign.
HASHTAG = r"#([\p{L}\p{M}\p{Nd}_]+)"


def campaign_seed_users(spark: SparkSession, retweets: DataFrame, k: int = 10, width: int = 1024) -> DataFrame:
    """Pick ``k`` users one after another, each the one who adds the most subscribers that no earlier pick reaches.

    Returns rank, USER_ID, new_subscribers and total_subscribers; of equals the
    smallest id is picked, and picking ends when nobody adds anyone. Rows with
    a null in either column play no part, and repeats add nothing.

    A user never adds more than all subscribers they have. So only the
    ``width`` users with the most subscribers are counted anew after each
    pick, until one of the others might add more than the best of them; then
    the circle is widened. The driver sees one user a round.
    """
    rounds = Rounds(spark, "campaign")
    pairs = rounds.save(retweets.dropna(subset=["USER_ID", "SUBSCRIBER_ID"]).select("USER_ID", "SUBSCRIBER_ID").distinct())
    sizes = rounds.save(pairs.groupBy("USER_ID").agg(F.count("*").alias("n")))
    by_size = [F.desc("n"), F.asc("USER_ID")]

    def within(width: int, picked: list[int]) -> tuple[DataFrame, tuple[int, int]]:
        """Pairs of the ``width`` largest users whose subscribers no pick reaches, and the first user beyond, as (-n, USER_ID)."""
        beyond = sizes.orderBy(*by_size).offset(width).limit(1).first()
        near = pairs
        if beyond:
            bound = (F.col("n") > beyond["n"]) | ((F.col("n") == beyond["n"]) & (F.col("USER_ID") < beyond["USER_ID"]))
            near = pairs.join(sizes.where(bound), "USER_ID", "left_semi")
        reached = pairs.where(F.col("USER_ID").isin(picked)).select("SUBSCRIBER_ID").distinct()
        near = rounds.save(near.join(reached, "SUBSCRIBER_ID", "left_anti")) if picked else near
        return near, (-beyond["n"], beyond["USER_ID"]) if beyond else (0, 0)

    picks: list[tuple[int, int, int, int]] = []
    near, beyond = within(width, [])
    while len(picks) < k:
        best = near.groupBy("USER_ID").agg(F.count("*").alias("n")).orderBy(*by_size).first()
        if beyond[0] and (best is None or (-best["n"], best["USER_ID"]) > beyond):
            width *= 8
            near, beyond = within(width, [p[1] for p in picks])
            continue
        if best is None:
            break
        picks.append((len(picks) + 1, best["USER_ID"], best["n"], best["n"] + (picks[-1][3] if picks else 0)))
        reached = near.where(F.col("USER_ID") == best["USER_ID"]).select("SUBSCRIBER_ID")
        near = rounds.save(near.join(reached, "SUBSCRIBER_ID", "left_anti"))
    return spark.createDataFrame(picks, SEEDS_SCHEMA)


def message_hashtags(messages: DataFrame) -> DataFrame:
    """The distinct hashtags of each message, in lower case: MESSAGE_ID, hashtag."""
    tags = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("TEXT", F.lit(HASHTAG)), F.lower)))
    return messages.where(F.col("MESSAGE_ID").isNotNull()).select("MESSAGE_ID", tags.alias("hashtag")).distinct()


def hashtag_reach(messages: DataFrame, retweets: DataFrame) -> DataFrame:
    """Per hashtag: messages that have it, retweets of these, and the distinct subscribers who made them.

    A message counts for each of its hashtags. Retweets are first counted per
    message and subscriber, so a message that went viral joins as one row per
    person, and people are then counted once per hashtag.
    """
    tags = message_hashtags(messages)
    passed_on = retweets.where(F.col("MESSAGE_ID").isNotNull()).groupBy("MESSAGE_ID", "SUBSCRIBER_ID").agg(F.count("*").alias("n"))
    per_person = passed_on.join(tags, "MESSAGE_ID").groupBy("hashtag", "SUBSCRIBER_ID").agg(F.sum("n").alias("n"))
    reach = per_person.groupBy("hashtag").agg(F.sum("n").alias("retweets"), F.count("SUBSCRIBER_ID").alias("subscribers"))
    used = tags.groupBy("hashtag").agg(F.count("*").alias("messages"))
    return used.join(reach, "hashtag", "left").fillna(0, ["retweets", "subscribers"]).select("hashtag", "messages", "retweets", "subscribers")


HASHTAG_REACH_SQL = r"""
WITH tags AS (
  SELECT DISTINCT MESSAGE_ID, lower(unnest(regexp_extract_all(TEXT, '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag
  FROM messages WHERE MESSAGE_ID IS NOT NULL)
SELECT hashtag, count(DISTINCT t.MESSAGE_ID) AS messages, count(r.MESSAGE_ID) AS retweets, count(DISTINCT r.SUBSCRIBER_ID) AS subscribers
FROM tags t LEFT JOIN retweets r ON t.MESSAGE_ID = r.MESSAGE_ID GROUP BY hashtag
"""
