"""People and groups that a user may want to add, found through the user's friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallscope.functions.ids import sql_parse_id
from wallscope.operators.contacts import USER_EDGES_SQL, user_edges
from wallscope.plans.groups import subscribed_groups
from wallscope.sources.storage import store


def _most_common(lists: DataFrame, has: DataFrame, own: DataFrame, top: int) -> DataFrame:
    """``(a, rank, item, n)``: the items that most users ``b`` listed by ``a`` have and ``a`` does not.

    ``lists`` holds distinct ``(a, b)``, ``has`` distinct ``(b, item)``. The pairs in
    ``own``, ``(a, item)``, are left out: they are stacked onto the found ones and
    fall out in the aggregation that counts, which saves a second join. Counts
    are summed in each task before they are shuffled, and only the best
    ``top`` of each task go to the final ranking.
    """
    found = lists.join(has, "b").select("a", "item", F.lit(False).alias("own"))
    counted = (
        found.unionByName(own.select("a", "item", F.lit(True).alias("own")))
        .groupBy("a", "item")
        .agg(F.count(F.lit(1)).alias("n"), F.bool_or("own").alias("own"))
        .where(~F.col("own"))
    )
    best = Window.partitionBy("a").orderBy(F.desc("n"), F.asc("item"))
    return counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("a", "rank", "item", "n")


def friend_suggestions(friends: DataFrame, top: int = 10) -> DataFrame:
    """Per user, the ``top`` users not yet listed whom most of the listed friends list."""
    # Stored, so that adaptive execution can split the join at a user who is on many lists.
    edges = store(user_edges(friends), "friend-edges")
    listed = edges.select("a", F.col("b").alias("item"))
    has = edges.select(F.col("a").alias("b"), F.col("b").alias("item"))
    itself = edges.select("a", F.col("a").alias("item"))
    return _most_common(edges, has, listed.unionByName(itself), top).select(
        F.col("a").alias("user_id"), "rank", F.col("item").alias("suggested_id"), F.col("n").alias("common_friends")
    )


FRIEND_SUGGESTIONS_SQL = f"""
WITH e AS ({USER_EDGES_SQL}),
     n AS (SELECT x.a, y.b AS c, count(*) AS n FROM e x JOIN e y ON y.a = x.b WHERE y.b <> x.a GROUP BY ALL),
     r AS (SELECT n.*, row_number() OVER (PARTITION BY a ORDER BY n DESC, c) AS rank
           FROM n WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.a = n.a AND e.b = n.c))
SELECT a AS user_id, CAST(rank AS INTEGER) AS rank, c AS suggested_id, n AS common_friends FROM r WHERE rank <= 10
"""


def group_suggestions(friends: DataFrame, subs: DataFrame, top: int = 10) -> DataFrame:
    """Per user, the ``top`` groups not yet subscribed to that most of the listed friends subscribe to."""
    edges = store(user_edges(friends), "friend-edges")
    subscribed = store(subscribed_groups(subs), "subscriptions")
    has = subscribed.select(F.col("user_id").alias("b"), F.col("group_id").alias("item"))
    own = subscribed.select(F.col("user_id").alias("a"), F.col("group_id").alias("item"))
    return _most_common(edges, has, own, top).select(
        F.col("a").alias("user_id"), "rank", F.col("item").alias("group_id"), F.col("n").alias("friends_subscribed")
    )


_GROUP = sql_parse_id('"group"')
GROUP_SUGGESTIONS_SQL = f"""
WITH e AS ({USER_EDGES_SQL}),
     s AS (SELECT DISTINCT u, abs(g) AS g FROM (SELECT {sql_parse_id('"user"')} AS u, {_GROUP} AS g FROM group_subs)
           WHERE u > 0 AND g <> 0 AND g > -9223372036854775808),
     n AS (SELECT e.a, s.g, count(*) AS n FROM e JOIN s ON s.u = e.b GROUP BY ALL),
     r AS (SELECT n.*, row_number() OVER (PARTITION BY a ORDER BY n DESC, g) AS rank
           FROM n WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.u = n.a AND s.g = n.g))
SELECT a AS user_id, CAST(rank AS INTEGER) AS rank, g AS group_id, n AS friends_subscribed FROM r WHERE rank <= 10
"""
