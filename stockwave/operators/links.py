"""Predict which subscriber will next retweet directly from which user.

Candidates are exposures: subscriber s retweeted a message owned by user u
from someone else, but has never retweeted from u directly. Each exposure
edge yields one candidate row per owner of its message, so
candidate generation is linear in the edges and never pairs up a user's
neighbours.

A logistic regression (Spark ML, trained on the cluster) scores candidates
from graph features: exposures, distinct exposed messages, the user's
out-degree, the subscriber's in-degree and edges in the reverse direction.
It learns from the graph itself: a hash-chosen fifth of the direct
(user, subscriber) pairs is hidden, features are rebuilt without their
edges, and the model learns which candidates turn out to be hidden pairs.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.functions.frames import busy_keys, spread_join
from stockwave.plans.storage import Rounds

FEATURES = ["f_exposures", "f_messages", "f_user_out", "f_subscriber_in", "f_reverse"]
HIDDEN_SHARE = 5  # one pair in five is hidden when learning
SEED = 7


def _edges(retweets: DataFrame, users: DataFrame) -> DataFrame:
    """Retweets between two different known users, as counts of distinct (user, subscriber, message), written once."""
    known = users.where(F.col("USER_ID").isNotNull()).select("USER_ID").distinct()
    subscribers = known.withColumnRenamed("USER_ID", "SUBSCRIBER_ID")
    u, s = F.col("USER_ID"), F.col("SUBSCRIBER_ID")
    rows = retweets.where(u.isNotNull() & s.isNotNull() & (u != s))
    edges = rows.groupBy("USER_ID", "SUBSCRIBER_ID", "MESSAGE_ID").agg(F.count(F.lit(1)).alias("copies"))
    of_users = spread_join(edges, known, "USER_ID", "left_semi", busy_keys(rows, ["USER_ID"]))
    both = spread_join(of_users, subscribers, "SUBSCRIBER_ID", "left_semi", busy_keys(rows, ["SUBSCRIBER_ID"]))
    return Rounds(retweets.sparkSession, "link_edges").save(both)


def candidate_features(edges: DataFrame, message_users: DataFrame) -> DataFrame:
    """Exposure candidates (USER_ID, SUBSCRIBER_ID) without a direct edge, with their features."""
    owners = (
        message_users.where(F.col("USER_ID").isNotNull() & F.col("MESSAGE_ID").isNotNull())
        .select(F.col("USER_ID").alias("OWNER_ID"), "MESSAGE_ID")
        .distinct()
    )
    # Pairs with a direct edge are left out below, so here it does not matter from whom a subscriber took the message.
    taken = edges.where(F.col("MESSAGE_ID").isNotNull()).groupBy("SUBSCRIBER_ID", "MESSAGE_ID").agg(F.sum("copies").alias("copies"))
    exposed = (
        spread_join(taken, owners, "MESSAGE_ID", "inner", busy_keys(taken, ["MESSAGE_ID"]))
        .where(F.col("OWNER_ID") != F.col("SUBSCRIBER_ID"))
        .groupBy(F.col("OWNER_ID").alias("USER_ID"), "SUBSCRIBER_ID")
        .agg(F.sum("copies").alias("exposures"), F.count(F.lit(1)).alias("messages"))
    )
    direct = edges.groupBy("USER_ID", "SUBSCRIBER_ID").agg(F.sum("copies").alias("_direct"))
    reverse = direct.select(
        F.col("SUBSCRIBER_ID").alias("USER_ID"), F.col("USER_ID").alias("SUBSCRIBER_ID"), F.col("_direct").alias("_rev")
    )
    out_deg = edges.groupBy("USER_ID").agg(F.sum("copies").alias("_out"))
    in_deg = edges.groupBy("SUBSCRIBER_ID").agg(F.sum("copies").alias("_in"))
    candidates = Rounds(edges.sparkSession, "link_candidates").save(
        exposed.join(direct, ["USER_ID", "SUBSCRIBER_ID"], "left_anti").join(reverse, ["USER_ID", "SUBSCRIBER_ID"], "left")
    )
    with_out = spread_join(candidates, out_deg, "USER_ID", "left", busy_keys(candidates, ["USER_ID"]))
    with_both = spread_join(with_out, in_deg, "SUBSCRIBER_ID", "left", busy_keys(candidates, ["SUBSCRIBER_ID"]))
    zero = F.lit(0)
    return with_both.select(
        "USER_ID",
        "SUBSCRIBER_ID",
        "exposures",
        "messages",
        F.log1p("exposures").alias("f_exposures"),
        F.log1p("messages").alias("f_messages"),
        F.log1p(F.coalesce("_out", zero)).alias("f_user_out"),
        F.log1p(F.coalesce("_in", zero)).alias("f_subscriber_in"),
        F.log1p(F.coalesce("_rev", zero)).alias("f_reverse"),
    )


def _hidden(pair_user: F.Column, pair_sub: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(SEED), pair_user, pair_sub), F.lit(HIDDEN_SHARE)) == 0


def learning_set(retweets: DataFrame, message_users: DataFrame, users: DataFrame) -> DataFrame:
    """Candidates of the graph without its hidden pairs, labelled 1 if the pair was hidden."""
    return _learning_set(_edges(retweets, users), message_users)


def _learning_set(edges: DataFrame, message_users: DataFrame) -> DataFrame:
    hidden = _hidden(F.col("USER_ID"), F.col("SUBSCRIBER_ID"))
    visible = edges.where(~hidden)
    hidden_pairs = edges.where(hidden).select("USER_ID", "SUBSCRIBER_ID").distinct().withColumn("label", F.lit(1.0))
    return (
        candidate_features(visible, message_users)
        .join(hidden_pairs, ["USER_ID", "SUBSCRIBER_ID"], "left")
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_link_model(retweets: DataFrame, message_users: DataFrame, users: DataFrame):
    """Fit the scoring model on the graph's own hidden pairs."""
    return _pipeline().fit(learning_set(retweets, message_users, users))


def evaluate_link_model(retweets: DataFrame, message_users: DataFrame, users: DataFrame) -> float:
    """Area under the ROC curve on a held-out share of the learning candidates."""
    data = learning_set(retweets, message_users, users)
    test = F.pmod(F.xxhash64(F.lit(SEED + 1), "USER_ID", "SUBSCRIBER_ID"), F.lit(4)) == 0
    model = _pipeline().fit(data.where(~test))
    scored = model.transform(data.where(test))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def retweet_link_prediction(retweets: DataFrame, message_users: DataFrame, users: DataFrame) -> DataFrame:
    """Score every current exposure candidate: probability that s retweets from u next.

    With nothing to learn from (no candidates once pairs are hidden) there is
    no model, and candidates get no score.
    """
    edges = _edges(retweets, users)
    candidates = candidate_features(edges, message_users)
    found = _learning_set(edges, message_users).select("label", *FEATURES)
    learning = Rounds(retweets.sparkSession, "link_learning").save(found)
    if learning.isEmpty():
        return candidates.select(
            "USER_ID", "SUBSCRIBER_ID", "exposures", "messages", F.lit(None).cast("double").alias("score")
        )
    model = _pipeline().fit(learning)
    scored = model.transform(candidates)
    return scored.select(
        "USER_ID",
        "SUBSCRIBER_ID",
        "exposures",
        "messages",
        vector_to_array("probability")[1].alias("score"),
    )
