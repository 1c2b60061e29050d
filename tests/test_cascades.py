"""Repost chains and as-of joins on made-up rows."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from wallscope.operators.asof import last_before
from wallscope.operators.graph import forest_roots
from wallscope.plans.cascades import last_post_before_reaction, repost_cascades
from wallscope.sources.tables import TABLE_SCHEMAS

T0 = datetime(2018, 5, 1, 12)


def crawled(spark, reposts):
    """Posts that repost others, given as (owner, id, source), where a source is (owner, id), None or has a null part."""
    return spark.createDataFrame([(o, i, o, T0, None, True, s, None) for o, i, s in reposts], TABLE_SCHEMAS["wall_posts"])


def fed(spark, reposts, action="repost"):
    return spark.createDataFrame([(n, T0, T0, o, action, o, i, s) for n, (o, i, s) in enumerate(reposts)], TABLE_SCHEMAS["wall_feed"])


def test_chains_branches_and_cycles(spark):
    posts = crawled(spark, [
        (2, 1, (1, 1)), (2, 1, (1, 1)), (2, 2, (1, 1)), (3, 1, (2, 1)),  # repeated row; two reposts on one wall; a repost of a repost
        (4, 1, (5, 1)), (5, 1, (4, 1)), (6, 1, (4, 1)), (7, 1, (7, 1)),  # a cycle, what leads into it, and a post naming itself
        (8, 1, (-9, 3)), (8, 1, (1, 1)), (8, 2, None), (8, 3, (1, None)), (8, 4, (None, 1)),  # the smaller source counts; no source
    ])
    feed = fed(spark, [(9, 1, (3, 1)), (3, 1, (2, 1))]).union(fed(spark, [(9, 2, (1, 1))], "like"))
    got = repost_cascades(posts, feed)
    assert sorted_rows(got.collect()) == sorted_rows([(1, 1, 4, 2, 3, 3), (-9, 3, 1, 1, 1, 1)])
    assert repost_cascades(posts.limit(0), feed.limit(0)).collect() == []


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    from wallscope.operators import graph

    stored = []
    store = graph.store
    monkeypatch.setattr(graph, "store", lambda df, label: stored.append(label) or store(df, label))
    n = 10_000
    chain = spark.range(1, n + 1).select(F.col("id").alias("node"), (F.col("id") - 1).alias("up"))
    got = forest_roots(chain).agg(F.count("node"), F.max("steps"), F.max("root"), F.sum("steps")).first()
    assert tuple(got) == (n, n, 0, n * (n + 1) // 2)
    assert stored.count("jumps") <= 15


def test_forest_equals_walking_up(spark):
    rng = random.Random(2)
    up = {i: rng.randrange(-5, 400) for i in range(400) if i % 9}
    want = []
    for node in up:
        at, steps = node, 0
        while at in up and steps <= 400:
            at, steps = up[at], steps + 1
        if steps <= 400:
            want.append((node, at, steps))
    links = spark.createDataFrame(list(up.items()), "node long, up long").repartition(5)
    assert sorted_rows(forest_roots(links).collect()) == sorted_rows(want)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_last_before_equals_comparing_all(spark, partitions):
    # One author has most rows, so that its times spread over many ranges; many times are equal.
    rng = random.Random(4)
    author = lambda: rng.choice([1, 1, 1, 2, 3, None])
    time = lambda: rng.choice([None, *[T0 + timedelta(seconds=rng.randrange(60)) for _ in range(20)]])
    rows = [(author(), time(), n) for n in range(400)]
    known = [(author(), time(), rng.randrange(5)) for _ in range(150)]
    asked = spark.createDataFrame(rows + rows[:9], "who long, at timestamp, value int").repartition(3)
    given = spark.createDataFrame(known, "who long, at timestamp, n int").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = last_before(asked, given, "who", "at").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    best = lambda who, at: max(((a, n) for w, a, n in known if w == who and w is not None and a is not None and at is not None and a < at), default=None)
    want = [(who, at, v, best(who, at)) for who, at, v in rows + rows[:9]]
    assert sorted_rows((*r[:3], r.last and tuple(r.last)) for r in got) == sorted_rows(want)


def test_reactions_see_only_earlier_posts(spark):
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    posts = spark.createDataFrame([
        (1, 1, 1, at(0), None, False, None, None), (5, 9, 1, at(10), None, None, None, None), (5, 8, 1, at(10), None, False, None, None),
        (1, 2, 1, at(20), None, True, (7, 7), None), (1, 3, 2, at(5), None, True, None, None), (1, 4, None, at(5), None, True, None, None),
    ], TABLE_SCHEMAS["wall_posts"])
    comments = spark.createDataFrame([(30, 1, 2, 2, at(10), None), (None, 1, 2, 2, at(11), None), (31, None, 2, 2, at(11), None)], TABLE_SCHEMAS["wall_comments"])
    got = last_post_before_reaction(posts, comments).collect()
    assert sorted_rows(got) == sorted_rows([
        ("comment", 1, 2, 2, 30, at(10), 1, 1, at(0)),  # the posts of the same minute don't count
        ("comment", 1, 2, 2, None, at(11), 5, 9, at(10)),
        ("repost", 1, 1, 2, None, at(20), 5, 9, at(10)),
        ("repost", 2, 1, 3, None, at(5), None, None, None),
    ])
    assert last_post_before_reaction(posts.limit(0), comments.limit(0)).collect() == []
