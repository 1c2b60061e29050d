"""Friendship circles, audiences and reports on made-up rows, against plain definitions."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

from tests.compare import sorted_rows
from tests.conftest import duck_for
from wallscope import jobs
from wallscope.plans.audience import group_audience_cover, related_groups
from wallscope.plans.circles import EXACT_FOLLOWER_REACH_SQL, follower_reach, friend_clustering, friend_core_numbers
from wallscope.plans.report import activity_report, likes_current
from wallscope.sources.tables import TABLE_SCHEMAS

T0 = datetime(2018, 5, 31, 23)


def links(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["friend_links"]).repartition(3)


def made_up_links(seed):
    """A dense circle, a popular user, chains and loose pairs, listed in either direction or both, with odd rows."""
    rng = random.Random(seed)
    rows = [(a, b) for a, b in combinations(range(1, 12), 2) if rng.random() < 0.8]
    rows += [(50, x) for x in range(100, 160)] + [(x, x + 1) for x in range(100, 140, 3)] + [(x, x + 1) for x in range(200, 215)]
    rows += [(rng.randrange(1, 160), rng.randrange(1, 160)) for _ in range(150)]
    return rows + [(b, a) for a, b in rows[::3]] + rows[:20] + [(7, 7), (7, None), (0, 7), (-3, 7), (999, 999)]


def neighbours(rows):
    near = defaultdict(set)
    for a, b in rows:
        if a and b and a > 0 and b > 0 and a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def test_clustering_equals_trying_all_pairs(spark):
    rows = made_up_links(1)
    near, want = neighbours(rows), []
    for user, friends in near.items():
        pairs = sum(b in near[a] for a, b in combinations(friends, 2))
        n = len(friends)
        want.append((user, n, pairs, pairs / (n * (n - 1) / 2) if n > 1 else None))
    assert sorted_rows(friend_clustering(links(spark, rows)).collect()) == sorted_rows(want)
    assert friend_clustering(links(spark, [(1, 1), (2, None)])).collect() == []


def test_core_numbers_equal_peeling(spark):
    rows = made_up_links(2)
    near, core, k = neighbours(rows), {}, 1
    left = {u: set(f) for u, f in near.items()}
    while left:
        loose = [u for u, f in left.items() if len(f) < k]
        k += not loose
        for u in loose:
            core[u] = k - 1
            for v in left.pop(u):
                left.get(v, set()).discard(u)
    want = [(u, len(f), core[u]) for u, f in near.items()]
    assert sorted_rows(friend_core_numbers(links(spark, rows)).collect()) == sorted_rows(want)
    assert max(core.values()) > 5 and friend_core_numbers(links(spark, [])).collect() == []


def test_core_numbers_send_no_table_through_the_driver(spark):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = friend_core_numbers(links(spark, [(1, 2), (2, 3), (3, 1), (3, 4)])).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted_rows(got) == [(1, 2, 2), (2, 2, 2), (3, 3, 2), (4, 1, 1)]


def test_reach_stays_within_its_error(spark, sf001, odd):
    for folder in (sf001, odd):
        exact = {r[0]: r[1:] for r in duck_for(folder).execute(EXACT_FOLLOWER_REACH_SQL).fetchall()}
        got = {r[0]: r[1:] for r in jobs.follower_reach(spark, folder).collect()}
        assert got.keys() == exact.keys()
        for step in range(3):
            off = [(abs(got[u][step] - x[step]), x[step]) for u, x in exact.items()]
            assert all(d <= max(2, 0.3 * n) for d, n in off)
            assert sum(d <= max(1, 0.1 * n) for d, n in off) >= 0.95 * len(off)


def test_reach_leaves_out_the_user_in_a_circle(spark):
    # 1 is followed by 2, 2 by 3 and 3 by 1; odd ids don't count.
    rows = [("1", "2"), (" 2", "3"), ("3", "1 "), ("1", "2"), ("1", "1"), ("1", "id5"), ("1", None), ("9", "-4")]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["followers"])
    assert sorted_rows(follower_reach(df).collect()) == [(1, 1, 2, 2), (2, 1, 2, 2), (3, 1, 2, 2)]
    assert follower_reach(df.limit(0)).collect() == []


def subscriptions(spark, audiences):
    """Subscriptions from group to users, each listed under the negative group id, some twice, with odd rows."""
    rows = [(None, str(u), str(-g)) for g, users in audiences.items() for u in users]
    odd_rows = [(None, "5", "0"), (None, "x", "-1"), (None, "5", None), (None, "-5", "-1"), (None, "5", str(-(2**63)))]
    return spark.createDataFrame(rows + rows[::4] + odd_rows, TABLE_SCHEMAS["group_subs"]).repartition(3)


def made_up_audiences(seed):
    rng = random.Random(seed)
    return {g: set(rng.sample(range(1, 90), rng.choice([1, 3, 20, 60]))) for g in range(1, 30)}


def test_related_groups_equal_comparing_all(spark):
    audiences = made_up_audiences(3)
    want = []
    for g, users in audiences.items():
        scored = sorted((-len(users & o) / len(users | o), h, len(users & o)) for h, o in audiences.items() if h != g and users & o)
        want += [(g, i + 1, h, n, -s) for i, (s, h, n) in enumerate(scored[:10])]
    assert sorted_rows(related_groups(subscriptions(spark, audiences)).collect()) == sorted_rows(want)
    assert related_groups(subscriptions(spark, {})).collect() == []


def test_cover_picks_what_adds_most(spark):
    for audiences in (made_up_audiences(4), {1: {1, 2}, 2: {2, 3}, 3: {1}}, {}):
        want, reached = [], set()
        while len(want) < 10:
            new, minus = max(((len(users - reached), -g) for g, users in audiences.items()), default=(0, 0))
            if not new:
                break
            reached |= audiences[-minus]
            want.append((len(want) + 1, -minus, new, len(reached), len(reached) / len(set().union(*audiences.values()))))
        assert [tuple(r) for r in group_audience_cover(subscriptions(spark, audiences)).collect()] == want


def test_report_relations_and_subtotals(spark):
    june = datetime(2018, 6, 1)
    post = lambda author, at=T0: (1, 1, author, at, None, None, None, None)
    posts = spark.createDataFrame([post(1), post(1), post(None), post(-5), post(2), post(3), post(4), post(2, june)], TABLE_SCHEMAS["wall_posts"])
    comments = spark.createDataFrame([(1, 2, 1, 1, T0, None), (None, 2, 2, 1, june, None)], TABLE_SCHEMAS["wall_comments"])
    lists = lambda rows, name: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    report = activity_report(posts, comments, lists([("1", "2 "), ("1", "2"), ("1", None)], "friends"), lists([("1", "3"), ("1", "2")], "followers"))
    rows = [(date(2018, 5, 1), "post", r, a) for r, a in (("own", 1), ("own", 1), ("unknown", None), ("group", -5), ("friend", 2), ("follower", 3), ("other", 4))]
    rows += [(date(2018, 6, 1), "post", "friend", 2), (date(2018, 5, 1), "comment", "friend", 2), (date(2018, 6, 1), "comment", "own", 2)]
    actions, authors = Counter(), defaultdict(set)
    for *keys, author in rows:
        for kept in range(8):
            key = tuple(k if kept >> i & 1 else None for i, k in enumerate(keys))
            actions[key] += 1
            authors[key] |= {author} - {None}
    assert sorted_rows(report.collect()) == sorted_rows((*k, n, len(authors[k])) for k, n in actions.items())


def test_latest_word_on_a_like_counts(spark):
    likes = spark.createDataFrame([("k", 1, 9, 1), (None, 1, 9, 1), ("k", 2, 9, 1), ("k", 3, 9, 1)], TABLE_SCHEMAS["wall_likes"])
    hour = lambda h: T0.replace(hour=h)
    told = [(1, hour(1), None, 2, "unlike"), (2, hour(5), hour(3), 3, "unlike"), (3, hour(5), hour(2), 3, "like"), (4, hour(6), hour(6), 4, "like"),
            (5, hour(7), hour(7), 5, "like"), (5, hour(7), hour(7), 5, "unlike"), (6, hour(8), hour(8), 6, "unlike"), (7, hour(8), hour(8), None, "like"), (8, hour(8), hour(8), 1, "comment")]
    feed = spark.createDataFrame([(*x, 9, 1, None) for x in told + told[:3]], TABLE_SCHEMAS["wall_feed"])
    assert sorted_rows(likes_current(likes, feed).collect()) == sorted_rows([(9, 1, 1, None, True), (9, 1, 4, hour(6), False)])
