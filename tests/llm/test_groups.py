"""Grouping of linked ids against union-find, in a bounded number of rounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwave.llm.groups import Forest, shared_keys, smallest_linked
from stockwave.llm.near_duplicates import near_duplicates
from stockwave.plans.storage import Rounds


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_groups_equal_union_find_in_few_rounds(spark, shape):
    random = np.random.default_rng(0)
    made = {
        "chain": [(i, i + 1) for i in range(1000)],
        "star": [(500, i) for i in range(1000)],
        "random": [tuple(p) for p in random.integers(0, 600, (400, 2)).tolist()],
        "none": [(7, 7)],
    }[shape]
    forest = Forest(1001)
    for a, b in made:
        forest.join(a, b)
    rounds = Rounds(spark, "groups")
    table = spark.createDataFrame(made + made[:3], "a long, b long")
    got = {r["node"]: r["root"] for r in smallest_linked(rounds, table).collect()}
    assert got == {i: forest.root(i) for a, b in made if a != b for i in (a, b)}
    assert rounds.count <= 2 * 20 + 8  # two tables a round, and the roots every few rounds


def test_keys_of_repeated_rows_do_not_cancel_out(spark):
    rows = [(5, 1, 10), (7, 1, 10), (7, 1, 10), (5, 1, 11), (8, 1, 11), (8, 1, 11)]
    keys = shared_keys(spark.createDataFrame(rows, "node long, weight long, key long"), 100)
    assert {r["key"] for r in keys.collect()} == {10, 11}


def test_near_duplicates_of_a_table_given_twice(spark):
    base = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(5, base), (7, base + " x"), (8, "y " + base), (9, "other text")], "doc_id long, text string")
    groups = near_duplicates(spark, docs.union(docs)).select("doc_id", "component_id")
    assert sorted(map(tuple, groups.collect())) == sorted([(5, 5), (7, 5), (8, 5), (9, 9)] * 2)
    assert groups.where(F.col("component_id").isNull()).count() == 0
