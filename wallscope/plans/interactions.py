"""Who interacts with whom, and how quickly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.functions.ids import parse_id, sql_parse_id
from wallscope.operators.quantiles import exact_medians
from wallscope.sources.storage import store


def user_interaction_graph(
    posts: DataFrame, comments: DataFrame, likes: DataFrame, friends: DataFrame, followers: DataFrame
) -> DataFrame:
    """Posts, comments and likes of each user on each other user's wall, and how the two are connected.

    All five tables are stacked and aggregated once by (actor, owner) instead of
    being joined; pairs that only a contact list knows fall out afterwards.
    """
    kinds = ("posts", "comments", "likes", "friend", "follower")

    def rows(df: DataFrame, actor, owner, kind: str) -> DataFrame:
        return df.select(
            actor.alias("actor_id"), owner.alias("owner_id"),
            *[F.lit(int(k == kind)).cast("bigint").alias(k) for k in kinds],
        ).where((F.col("actor_id") > 0) & (F.col("owner_id") > 0) & (F.col("actor_id") != F.col("owner_id")))

    stacked = [
        rows(posts, F.col("from_id"), F.col("owner_id"), "posts"),
        rows(comments, F.col("from_id"), F.col("post_owner_id"), "comments"),
        rows(likes, F.col("likerId"), F.col("ownerId"), "likes"),
        rows(friends, parse_id("follower"), parse_id("profile"), "friend"),
        rows(followers, parse_id("follower"), parse_id("profile"), "follower"),
    ]
    counts = reduce(DataFrame.unionByName, stacked).groupBy("actor_id", "owner_id").agg(*[F.sum(k).alias(k) for k in kinds])
    return counts.where(F.col("posts") + F.col("comments") + F.col("likes") > 0).select(
        "actor_id", "owner_id", "posts", "comments", "likes",
        (F.col("friend") > 0).alias("is_friend"), (F.col("follower") > 0).alias("is_follower"),
    )


USER_INTERACTION_GRAPH_SQL = f"""
WITH x AS (SELECT from_id AS a, owner_id AS o, 1 AS p, 0 AS c, 0 AS l FROM wall_posts
           UNION ALL SELECT from_id, post_owner_id, 0, 1, 0 FROM wall_comments
           UNION ALL SELECT likerId, ownerId, 0, 0, 1 FROM wall_likes),
     g AS (SELECT a, o, sum(p) AS p, sum(c) AS c, sum(l) AS l FROM x WHERE a > 0 AND o > 0 AND a <> o GROUP BY a, o),
     fr AS (SELECT DISTINCT {sql_parse_id('follower')} AS a, {sql_parse_id('profile')} AS o FROM friends),
     fo AS (SELECT DISTINCT {sql_parse_id('follower')} AS a, {sql_parse_id('profile')} AS o FROM followers)
SELECT g.a AS actor_id, g.o AS owner_id, CAST(p AS BIGINT) AS posts, CAST(c AS BIGINT) AS comments, CAST(l AS BIGINT) AS likes,
       fr.a IS NOT NULL AS is_friend, fo.a IS NOT NULL AS is_follower
FROM g LEFT JOIN fr ON fr.a = g.a AND fr.o = g.o LEFT JOIN fo ON fo.a = g.a AND fo.o = g.o
"""


def comment_response_delay(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per wall owner: posts, posts answered by others, and mean and median time to the first answer.

    A post written more than once counts from its earliest date; comments
    dated before it are no answer.
    """
    # Stored, so that adaptive execution can split the join at a post with very many comments.
    published = store(
        posts.groupBy("owner_id", "id").agg(F.min(F.unix_micros("date")).alias("published")), "published"
    )
    incoming = comments.where(F.col("from_id") != F.col("post_owner_id")).select(
        F.col("post_owner_id").alias("owner_id"), F.col("post_id").alias("id"), F.unix_micros("date").alias("answered")
    )
    delays = store(
        incoming.join(published, ["owner_id", "id"])
        .where(F.col("answered") >= F.col("published"))
        .groupBy("owner_id", "id")
        .agg(F.min(F.col("answered") - F.col("published")).alias("delay"))
        .select("owner_id", "delay"),
        "delays",
    )
    no_delay = F.lit(None).cast("bigint").alias("delay")
    per_owner = (
        published.select("owner_id", no_delay, F.lit(1).alias("post"))
        .unionByName(delays.select("owner_id", "delay", F.lit(0).alias("post")))
        .groupBy("owner_id")
        .agg(F.sum("post").alias("posts"), F.count("delay").alias("answered_posts"), (F.avg("delay") / 1e6).alias("mean_delay_s"))
    )
    return per_owner.join(exact_medians(delays, "owner_id", "delay"), "owner_id", "left").select(
        "owner_id", "posts", "answered_posts", "mean_delay_s", (F.col("median") / 1e6).alias("median_delay_s")
    )


COMMENT_RESPONSE_DELAY_SQL = """
WITH p AS (SELECT owner_id, id, min(date) AS d FROM wall_posts GROUP BY owner_id, id),
     a AS (SELECT p.owner_id, p.id, min(epoch_us(c.date) - epoch_us(p.d)) AS delay
           FROM p JOIN wall_comments c ON c.post_owner_id = p.owner_id AND c.post_id = p.id
           WHERE c.from_id <> p.owner_id AND c.date >= p.d GROUP BY p.owner_id, p.id)
SELECT p.owner_id, count(*) AS posts, count(delay) AS answered_posts,
       avg(delay) / 1e6 AS mean_delay_s, quantile_cont(delay, 0.5) / 1e6 AS median_delay_s
FROM p LEFT JOIN a USING (owner_id, id) GROUP BY p.owner_id
"""
