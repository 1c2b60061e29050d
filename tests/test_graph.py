"""Graph queries against plain-Python versions of the same algorithms."""

import os

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import duck_for
from wallscope.functions.ids import sql_parse_id
from wallscope.operators.graph import _choices, communities
from wallscope.plans import network


def components_by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    return {v: min(vs) for vs in members.values() for v in vs}


def pagerank_dense(edges, damping=0.85, iters=2000):
    vertices = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = np.zeros(n)
    for src, _ in edges:
        out[index[src]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        contrib = np.zeros(n)
        for src, dst in edges:
            contrib[index[dst]] += r[index[src]] / out[index[src]]
        dangling = r[out == 0].sum()
        new = (1 - damping) / n + damping * (contrib + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(vertices, r))


def test_components_on_built_rows(spark):
    # Made-up friend lists: a chain, a triangle, malformed ids, self edges, repeats.
    rows = [
        ("5", "4"), ("4", "3"), ("3", "2"), ("2", "1"), (" 1", "5 "),
        ("10", "11"), ("11", "12"), ("12", "10"), ("12", "10"),
        ("20", "20"), ("21", "DELETED"), ("id22", "23"), ("24", None), ("30", "-1"),
        ("40", "41.0"), ("41", "42"),
    ]
    friends = spark.createDataFrame(rows, "profile string, follower string")
    got = {r.user_id: r.component_id for r in network.friend_graph_components(friends).collect()}
    want = {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 12: 10, 41: 41, 42: 41}
    assert got == want


def _friend_edges(folder):
    con = duck_for(folder)
    return con.execute(
        f"SELECT DISTINCT {sql_parse_id('profile')}, {sql_parse_id('follower')} FROM friends "
        f"WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0 "
        f"AND {sql_parse_id('profile')} <> {sql_parse_id('follower')}"
    ).fetchall()


def test_components_match_union_find(spark):
    for ds in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], ds)
        from wallscope import jobs

        got = {r.user_id: r.component_id for r in jobs.friend_graph_components(spark, folder).collect()}
        assert got == components_by_union_find(_friend_edges(folder))


def test_pagerank_on_built_rows(spark):
    # Made-up follower lists: 2 and 3 follow 1; 1 follows 3; 4 follows 3; 5 is only followed.
    rows = [("1", "2"), ("1", "3"), ("3", "1"), ("3", "4"), ("5", "4"), ("1", "2"), ("2", "x"), ("6", "6")]
    followers = spark.createDataFrame(rows, "profile string, follower string")
    got = {r.user_id: r.rank for r in network.follower_influence_rank(followers).collect()}
    edges = {(2, 1), (3, 1), (1, 3), (4, 3), (4, 5)}
    want = pagerank_dense(sorted(edges))
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-4 * r


def test_pagerank_matches_dense_solution(spark):
    from wallscope import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duck_for(folder)
    edges = con.execute(
        f"SELECT DISTINCT {sql_parse_id('follower')} AS src, {sql_parse_id('profile')} AS dst FROM followers "
        f"WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0 "
        f"AND {sql_parse_id('profile')} <> {sql_parse_id('follower')}"
    ).fetchall()
    want = pagerank_dense(edges, iters=300)
    got = {r.user_id: r.rank for r in jobs.follower_influence_rank(spark, folder).collect()}
    assert set(got) == set(want)
    worst = max(abs(got[v] - r) / r for v, r in want.items())
    assert worst <= 1e-4, worst


def test_communities_finds_planted_groups(spark):
    """Six made-up groups of 12 users, closely linked inside and with few links between them."""
    import random

    rng = random.Random(5)
    edges = set()
    for a in range(72):
        for b in range(a + 1, 72):
            if rng.random() < (0.7 if a // 12 == b // 12 else 0.01):
                edges.add((a + 1, b + 1))
    got = dict(communities(spark.createDataFrame(sorted(edges), "a BIGINT, b BIGINT")).collect())
    assert got == {v: (v - 1) // 12 * 12 + 1 for v in range(1, 73)}


def test_communities_of_no_edges(spark):
    assert communities(spark.createDataFrame([], "a BIGINT, b BIGINT")).collect() == []


def test_only_vertices_that_may_move_choose_a_community(spark):
    """Made-up friendships 2 - 1 - 3: vertex 1 gains as much in either neighbour's community, and takes the smaller id."""
    near = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (1, 3, 1), (3, 1, 1)], "u BIGINT, v BIGINT, w BIGINT")
    alone = spark.createDataFrame([(1, 1, 2, 2), (2, 2, 1, 1), (3, 3, 1, 1)], "u BIGINT, c BIGINT, k BIGINT, size BIGINT")
    got = _choices(near, alone, F.col("u") != 3, parts=2, total=4).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 2, True), (2, 2, 1, 1, True)]
    together = alone.select("u", F.lit(1).cast("bigint").alias("c"), "k", F.lit(4).cast("bigint").alias("size"))
    got = _choices(near, together, F.col("u") > 0, parts=2, total=4).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 1, False), (2, 1, 1, 1, False), (3, 1, 1, 1, False)]
