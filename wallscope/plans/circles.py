"""How closely users are knit together, and how far their posts can travel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.functions.ids import sql_parse_id
from wallscope.operators.contacts import user_edges
from wallscope.operators.graph import core_numbers, triangle_counts
from wallscope.sources.storage import store

#: Each distinct-count sketch has 2 ** 11 registers, which gives a relative standard error of 2.3 %.
REGISTERS = 11


def friendships(links: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b``: distinct pairs of users who are friends."""
    a, b = F.col("user_id"), F.col("friend_id")
    return links.where((a > 0) & (b > 0) & (a != b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


_LINKED = "FROM friend_links WHERE user_id > 0 AND friend_id > 0 AND user_id <> friend_id"
#: Friends in both directions.
FRIENDSHIPS_SQL = f"f AS (SELECT user_id AS a, friend_id AS b {_LINKED} UNION SELECT friend_id, user_id {_LINKED})"


def friend_clustering(links: DataFrame) -> DataFrame:
    """Per user: friends, pairs of these who are friends with each other, and their share of all pairs."""
    pairs = store(friendships(links), "friendships")
    friends = pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))
    triangles = triangle_counts(pairs).withColumnRenamed("vertex", "user_id")
    linked = F.coalesce("triangles", F.lit(0))
    n = F.col("friends").cast("double")
    share = F.when(n > 1, linked / (n * (n - 1) / 2))
    return friends.join(triangles, "user_id", "left").select("user_id", "friends", linked.alias("linked_pairs"), share.alias("clustering"))


FRIEND_CLUSTERING_SQL = f"""
WITH {FRIENDSHIPS_SQL},
     t AS (SELECT x.a, count(*) AS n FROM f x JOIN f y ON y.a = x.a AND y.b > x.b JOIN f z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT f.a AS user_id, count(*) AS friends, coalesce(any_value(t.n), 0) AS linked_pairs,
       CASE WHEN count(*) > 1 THEN coalesce(any_value(t.n), 0) / (count(*) * (count(*) - 1) / 2) END AS clustering
FROM f LEFT JOIN t ON t.a = f.a GROUP BY f.a
"""


def friend_core_numbers(links: DataFrame) -> DataFrame:
    """Per user: friends, and the largest k for which the user belongs to a set where everyone has k friends in it."""
    return core_numbers(friendships(links)).select(F.col("vertex").alias("user_id"), F.col("degree").alias("friends"), "core")


def follower_reach(followers: DataFrame) -> DataFrame:
    """Per followed user: about how many people are one, two and three steps away along their followers.

    Each user has a sketch of the people so near, and takes over those of their
    followers for the next step, so a long list costs no more than a sketch
    for each entry. Users are in their own sketch from the start and are taken
    off the estimate, which leaves them out also where a circle leads back.
    """
    follows = user_edges(followers).select(F.col("a").alias("user_id"), F.col("b").alias("via"))
    follows = store(follows.unionByName(follows.select("user_id", F.col("user_id").alias("via")).distinct()), "follows")
    near = [store(follows.groupBy("user_id").agg(F.hll_sketch_agg("via", REGISTERS).alias("s1")), "reach")]
    for step in (2, 3):
        reached = follows.join(near[-1].select(F.col("user_id").alias("via"), F.col(f"s{step - 1}").alias("s")), "via")
        near.append(store(reached.groupBy("user_id").agg(F.hll_union_agg("s").alias(f"s{step}")), "reach"))
    estimates = [df.select("user_id", (F.hll_sketch_estimate(f"s{i}") - 1).alias(f"reach_{i}")) for i, df in enumerate(near, 1)]
    return estimates[0].join(estimates[1], "user_id").join(estimates[2], "user_id")


EXACT_FOLLOWER_REACH_SQL = f"""
WITH e AS (SELECT DISTINCT {sql_parse_id('profile')} AS p, {sql_parse_id('follower')} AS v FROM followers
           WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0 AND {sql_parse_id('profile')} <> {sql_parse_id('follower')}),
     e2 AS (SELECT p, v FROM e UNION SELECT a.p, b.v FROM e a JOIN e b ON b.p = a.v WHERE b.v <> a.p),
     e3 AS (SELECT p, v FROM e2 UNION SELECT a.p, b.v FROM e2 a JOIN e b ON b.p = a.v WHERE b.v <> a.p)
SELECT p AS user_id, (SELECT count(*) FROM e WHERE e.p = u.p) AS reach_1, (SELECT count(*) FROM e2 WHERE e2.p = u.p) AS reach_2,
       (SELECT count(*) FROM e3 WHERE e3.p = u.p) AS reach_3
FROM (SELECT DISTINCT p FROM e) u
"""
