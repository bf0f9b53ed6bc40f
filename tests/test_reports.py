"""The four reports on hand-made inputs that reach every edge case, compared whole and in order."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from stockwave import schemas
from stockwave.operators import cascades, inventory
from tests.conftest import frame

# Positions and readings below are made up for the test.
POSITIONS = """
1,W-1,P-1,900
2,W-1,P-1,900
3,W-2,P-2,900
4,W-2,P-3,900
5,W-3,P-4,900
6,W-3,P-5,900
6,W-4,P-5,900
,W-5,P-6,900
"""

# Position 1: readings out of order; 2: a tie at the latest time and a half-cent
# mean; 3: a null latest amount; 4: only a null time; 5: no readings; 6: listed
# twice and a negative half-cent mean; 9: no position row.
AMOUNTS = """
1,10.00,300
1,30.00,100
1,25.00,200
2,1.00,500
2,1.01,500
3,7.00,100
3,,200
4,4.00,
6,-1.00,100
6,-1.01,200
9,9.00,100
,8.00,100
"""

# Users, messages and retweets below are made up for the test.
USERS = """
1,Ada,Reed
2,Ben,Cole
3,Cam,Diaz
4,Dee,Fox
5,Eli,Gray
6,Fay,Hill
7,Gus,Ito
8,Jayden,Johnson
9,Kim,Lane
10,Lou,Moss
12,Jacob,Smith
13,Noa,Park
14,Oli,Quinn
"""

MESSAGES = """
1,origin
2,tweet
3,something
4,four
5,five
6,six
7,seven
8,eight
9,nine
10,ten
11,eleven
12,twelve
13,thirteen
"""

MESSAGE_USERS = """
1,1
12,2
8,3
2,4
2,5
3,6
4,7
5,8
6,9
7,10
13,11
50,12
14,13
10,99
"""

# User 2 owns two messages and has a repeated edge; user 3 receives message 1
# twice and passes it on twice; user 4 has a null subscriber; user 5 a
# self-retweet and a null message; user 9 owns nothing; 10 owns a message
# without text; 50 is not a directory user; 14 is never retweeted.
RETWEETS = """
1,3,1
1,4,1
1,5,1
1,8,1
1,9,1
2,1,4
2,1,4
2,6,5
3,6,1
3,7,1
4,3,1
4,,7
5,5,8
5,14,
6,13,2
7,14,10
8,10,1
8,11,1
9,11,1
9,13,1
9,14,1
10,14,99
12,6,2
12,7,2
13,14,11
50,14,12
,14,1
"""


def _warehouse(spark):
    return frame(spark, POSITIONS, schemas.POSITIONS), frame(spark, AMOUNTS, schemas.AMOUNTS)


def _retweet_tables(spark):
    return (
        frame(spark, RETWEETS, schemas.RETWEETS),
        frame(spark, MESSAGE_USERS, schemas.MESSAGE_USERS),
        frame(spark, USERS, schemas.USERS),
        frame(spark, MESSAGES, schemas.MESSAGES),
    )


def test_current_amounts_keeps_ties_nulls_and_duplicates(spark):
    positions, amounts = _warehouse(spark)
    got = inventory.current_amounts(positions, amounts).collect()
    assert [r.positionId for r in got] == sorted(r.positionId for r in got)
    assert sorted(tuple(r) for r in got) == sorted([
        (1, "W-1", "P-1", D("10.00")),
        (2, "W-1", "P-1", D("1.00")),
        (2, "W-1", "P-1", D("1.01")),
        (3, "W-2", "P-2", None),
        (6, "W-3", "P-5", D("-1.01")),
        (6, "W-4", "P-5", D("-1.01")),
    ], key=lambda t: (t[0], t[1], str(t[3])))


def test_position_statistics_rounds_twice_half_away_from_zero(spark):
    positions, amounts = _warehouse(spark)
    got = [tuple(r) for r in inventory.position_statistics(positions, amounts).collect()]
    assert [r[0] for r in got] == [1, 2, 3, 4, 6, 6]
    assert sorted(got) == sorted([
        (1, "W-1", "P-1", D("30.00"), D("10.00"), D("21.67")),
        (2, "W-1", "P-1", D("1.01"), D("1.00"), D("1.01")),
        (3, "W-2", "P-2", D("7.00"), D("7.00"), D("7.00")),
        (4, "W-2", "P-3", D("4.00"), D("4.00"), D("4.00")),
        (6, "W-3", "P-5", D("-1.00"), D("-1.01"), D("-1.01")),
        (6, "W-4", "P-5", D("-1.00"), D("-1.01"), D("-1.01")),
    ])
    assert inventory.position_statistics(positions, amounts).schema["Average_Amount"].dataType.precision == 11


def test_mean_of_many_tiny_amounts_rounds_up_through_six_places(spark):
    amounts = spark.range(20001).select(
        F.lit(1).cast("long").alias("positionId"),
        F.when(F.col("id") < 10000, F.lit("0.01")).otherwise(F.lit("0.00")).cast("decimal(10,2)").alias("amount"),
        F.col("id").alias("eventTime"),
    )
    row = inventory.amount_statistics(amounts).first()
    assert row.Average_Amount == D("0.01")


def test_latest_readings_keep_exact_repeats(spark):
    amounts = frame(spark, "1,5.00,10\n1,5.00,10\n1,6.00,9\n,1.00,20\n2,,", schemas.AMOUNTS)
    got = sorted(tuple(r) for r in inventory.latest_readings(amounts).collect())
    assert got == [(1, 10, D("5.00")), (1, 10, D("5.00"))]


def test_first_wave_top_in_rank_order(spark):
    got = [tuple(r) for r in cascades.first_wave_top(*_retweet_tables(spark)).collect()]
    assert got == [
        (1, "Ada", "Reed", 1, "origin", 5),
        (2, "Ben", "Cole", 4, "four", 3),
        (2, "Ben", "Cole", 5, "five", 3),
        (3, "Cam", "Diaz", 6, "six", 2),
        (4, "Dee", "Fox", 7, "seven", 2),
        (5, "Eli", "Gray", 8, "eight", 2),
        (8, "Jayden", "Johnson", 3, "something", 2),
        (12, "Jacob", "Smith", 2, "tweet", 2),
        (6, "Fay", "Hill", 9, "nine", 1),
        (7, "Gus", "Ito", 10, "ten", 1),
    ]
    assert got[7] == (12, "Jacob", "Smith", 2, "tweet", 2)


def test_second_wave_top_credits_middle_user(spark):
    got = [tuple(r) for r in cascades.second_wave_top(*_retweet_tables(spark)).collect()]
    assert got == [
        (3, "Cam", "Diaz", 6, "six", 4),
        (8, "Jayden", "Johnson", 3, "something", 2),
        (4, "Dee", "Fox", 7, "seven", 1),
        (5, "Eli", "Gray", 8, "eight", 1),
        (6, "Fay", "Hill", 9, "nine", 1),
    ]
    assert got[1] == (8, "Jayden", "Johnson", 3, "something", 2)


def test_second_wave_counts_equal_grouped_paths(spark):
    retweets = _retweet_tables(spark)[0]
    paths = cascades.second_wave_paths(retweets).groupBy("SUBSCRIBER_ID").count()
    counts = cascades.second_wave_counts(retweets)
    assert sorted(tuple(r) for r in paths.collect()) == sorted(tuple(r) for r in counts.collect())


def test_nth_wave_with_two_hops_is_the_second_wave(spark):
    tables = _retweet_tables(spark)
    second = cascades.second_wave_top(*tables).collect()
    nth = cascades.nth_wave_top(*tables, k=2).collect()
    assert [tuple(r) for r in second] == [tuple(r) for r in nth]


def test_top_k_can_split_a_tie_and_limits_rows_not_users(spark):
    got = cascades.first_wave_top(*_retweet_tables(spark), k=3).collect()
    assert [(r.USER_ID, r.MESSAGE_ID) for r in got] == [(1, 1), (2, 4), (2, 5)]


def test_reports_on_empty_inputs(spark):
    positions, amounts = _warehouse(spark)
    empty = amounts.limit(0)
    assert inventory.current_amounts(positions, empty).count() == 0
    assert inventory.position_statistics(positions.limit(0), amounts).count() == 0
    r, mu, u, m = _retweet_tables(spark)
    assert cascades.second_wave_top(r.limit(0), mu, u, m).count() == 0


def test_int_ids_are_accepted(spark):
    r, mu, u, m = _retweet_tables(spark)
    r32 = r.select(*[F.col(c).cast("int").alias(c) for c in r.columns])
    got = [tuple(x) for x in cascades.first_wave_top(r32, mu, u, m).collect()]
    assert got[0] == (1, "Ada", "Reed", 1, "origin", 5)


def test_top_k_plans_without_full_sort_or_cartesian(spark):
    plan = cascades.first_wave_top(*_retweet_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
