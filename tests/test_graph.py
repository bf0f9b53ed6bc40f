"""Graph jobs against brute-force versions on the sf0.01 retweet graph."""

from collections import defaultdict, deque
from functools import partial

import numpy as np
import pyarrow.compute as pc
import pytest

from stockwave.functions.frames import busy_keys
from stockwave.operators import graph, links
from stockwave.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def retweets(spark, sf001):
    return read_table(spark, table_path(sf001, "retweets"), "retweets")


@pytest.fixture(scope="module")
def edge_rows(retweets):
    return [tuple(r) for r in retweets.collect()]


@pytest.mark.parametrize("options", [{}, {"block_edges": 3_000, "tolerance": 1e-8}])
def test_influence_rank_solves_the_pagerank_equation(spark, retweets, edge_rows, options):
    got = {r.USER_ID: r.rank for r in graph.user_influence_rank(retweets, **options).collect()}
    edges = [(s, u) for u, s, _ in edge_rows if u is not None and s is not None and u != s]
    nodes = sorted({x for e in edges for x in e})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = defaultdict(float)
    for s, u in edges:
        w[(index[s], index[u])] += 1.0
    out = np.zeros(n)
    for (s, _), c in w.items():
        out[s] += c
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.zeros(n)
        for (s, u), c in w.items():
            new[u] += rank[s] * c / out[s]
        new = 0.15 / n + 0.85 * (new + rank[out == 0].sum() / n)
        done = np.abs(new - rank).max() < 1e-15
        rank = new
        if done:
            break
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert all(abs(got[v] - rank[index[v]]) <= 1e-4 * rank[index[v]] for v in nodes)


def test_influence_rank_sends_less_than_a_row_for_each_edge(spark):
    edges = spark.range(40_000).selectExpr("id % 200 as USER_ID", "200 + id div 200 as SUBSCRIBER_ID", "id as MESSAGE_ID")
    link, advance, _ = graph._rank_steps(0.85, "f4")
    table = edges.selectExpr("0L as block", "SUBSCRIBER_ID as id", "USER_ID % 2 as to", "USER_ID as dst", "1L as w").toArrow()
    linked = link(table)
    of_first = linked.filter(pc.equal(linked["to"], 0))
    sent = advance(0, 0.0)(linked.schema.empty_table(), of_first)
    shared = sent.filter(pc.not_equal(sent["source"], -1))
    assert sum(len(v.as_py()) for v in shared["values"]) == 4 * 200  # a number for each user reached, not for each of 40,000 edges


def test_communities_match_union_find(spark, retweets, edge_rows):
    got = {r.USER_ID: r.component for r in graph.retweet_communities(retweets).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, s, _ in edge_rows:
        for x in (u, s):
            if x is not None:
                parent.setdefault(x, x)
        if u is not None and s is not None:
            a, b = find(u), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    want = {x: min(group) for group in members.values() for x in group}
    assert got == want


def _python_waves(edge_rows, owner_rows):
    owners = defaultdict(set)
    for u, m in owner_rows:
        if u is not None and m is not None:
            owners[m].add(u)
    out_edges = defaultdict(list)
    for u, s, m in edge_rows:
        if u is not None and s is not None and m is not None:
            out_edges[(u, m)].append(s)
    dist = {}
    for m, us in owners.items():
        queue = deque()
        for u in us:
            dist[(u, m)] = 0
            queue.append((u, m))
        while queue:
            node = queue.popleft()
            for s in out_edges[node]:
                if (s, node[1]) not in dist:
                    dist[(s, node[1])] = dist[node] + 1
                    queue.append((s, node[1]))
    waves = defaultdict(int)
    for u, s, m in edge_rows:
        if (u, m) in dist and m is not None:
            waves[(m, dist[(u, m)] + 1)] += 1
    return dict(waves)


def test_retweet_waves_match_breadth_first_search(spark, sf001, retweets, edge_rows):
    message_users = read_table(spark, table_path(sf001, "message_users"), "message_users")
    owner_rows = [tuple(r) for r in message_users.collect()]
    got = {(r.MESSAGE_ID, r.wave): r.edges for r in graph.retweet_waves(retweets, message_users).collect()}
    assert got == _python_waves(edge_rows, owner_rows)
    assert max(w for _, w in got) >= 3


def test_communities_on_several_components(spark):
    # Three groups, a chain long enough to need several rounds, a self-retweet,
    # ids seen only beside a null, and repeated edges.
    chain = [(i + 1, i, 1) for i in range(20, 40)]
    rows = chain + [
        (5, 3, 1), (3, 5, 2), (7, 9, None), (9, 7, 1), (9, 7, 1),
        (11, 11, 1), (None, 13, 1), (15, None, 2), (2, 40, 3),
    ]
    df = spark.createDataFrame(rows, "USER_ID long, SUBSCRIBER_ID long, MESSAGE_ID long")
    got = {r.USER_ID: r.component for r in graph.retweet_communities(df).collect()}
    want = {3: 3, 5: 3, 7: 7, 9: 7, 11: 11, 13: 13, 15: 15}
    want.update({i: 2 for i in range(20, 41)})
    want[2] = 2
    assert got == want


def test_busy_users_and_messages_change_no_result(spark, monkeypatch):
    # User 1 is taken from by everybody, message 5 goes everywhere, and rows repeat.
    rows = [(1, s, 5) for s in range(2, 12)] * 2 + [(s, s + 1, 5) for s in range(2, 11)] + [(20, 21, 6), (21, 1, 6), (2, 21, 7)]
    retweets = spark.createDataFrame(rows, "USER_ID long, SUBSCRIBER_ID long, MESSAGE_ID long")
    owners = spark.createDataFrame([(1, 5), (3, 5), (20, 6)], "USER_ID long, MESSAGE_ID long")
    users = spark.createDataFrame([(u,) for u in range(1, 22)], "USER_ID long")

    def results():
        edges = links._edges(retweets, users)
        jobs = [
            graph.retweet_communities(retweets),
            graph.retweet_waves(retweets, owners),
            graph.cascade_reach(retweets, owners),
            links.candidate_features(edges, owners),
        ]
        return [sorted(map(str, job.collect())) for job in jobs]

    plain = results()
    assert all(plain)
    for module in (graph, links):
        monkeypatch.setattr(module, "busy_keys", partial(busy_keys, task_rows=2))
    assert results() == plain
