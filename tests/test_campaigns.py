"""Greedy choice of campaign users against a plain run over sets, and hashtags of odd texts."""

import numpy as np
import pytest

from stockwave.operators import campaigns


def plain_picks(rows, k):
    reach = {}
    for user, subscriber, _ in rows:
        if user is not None and subscriber is not None:
            reach.setdefault(user, set()).add(subscriber)
    covered, picks = set(), []
    while len(picks) < k:
        gain, user = min(((-len(s - covered), u) for u, s in reach.items()), default=(0, None))
        if not gain:
            break
        covered |= reach[user]
        picks.append((len(picks) + 1, user, -gain, len(covered)))
    return picks


@pytest.mark.parametrize("width", [1, 3, 1024])  # small circles have to be widened
def test_seed_users_equal_plain_greedy_choice(spark, width):
    random = np.random.default_rng(width)
    rows = [(int(u), int(s), 1) for u, s in zip(random.zipf(1.5, 400) % 40, random.integers(0, 60, 400))]
    rows += [(None, 1, 1), (2, None, 1), (100, 1000, 5), (99, 1001, 5), *rows[:50]]
    retweets = spark.createDataFrame(rows, "USER_ID bigint, SUBSCRIBER_ID bigint, MESSAGE_ID bigint").repartition(4)
    got = [tuple(r) for r in campaigns.campaign_seed_users(spark, retweets, k=12, width=width).collect()]
    assert got == plain_picks(rows, 12)


def test_picking_stops_when_nobody_adds_anyone(spark):
    retweets = spark.createDataFrame([(2, 1), (1, 1), (3, 1)], "USER_ID bigint, SUBSCRIBER_ID bigint")
    assert [tuple(r) for r in campaigns.campaign_seed_users(spark, retweets, width=1).collect()] == [(1, 1, 1, 1)]


def test_hashtags_of_odd_texts(spark):
    # Texts made up for the test; e and a combining accent are two characters.
    texts = ["#One#two #ONE ##three # no", "a#b_1-c #Ünï #ét", "#٣٤x #① #", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, "#four"), (None, "#five")], "MESSAGE_ID bigint, TEXT string")
    found = sorted((r["MESSAGE_ID"], r["hashtag"]) for r in campaigns.message_hashtags(rows).collect())
    assert found == sorted([(0, "one"), (0, "two"), (0, "three"), (0, "four"), (1, "b_1"), (1, "ünï"), (1, "ét"), (2, "٣٤x")])
