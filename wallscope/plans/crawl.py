"""What the crawler should fetch next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.functions.ids import parse_id, sql_parse_id

NO_ACCOUNT = -(2**63)  # has no absolute value in 64 bits


def recrawl_backlog(
    posts: DataFrame, comments: DataFrame, likes: DataFrame, friends: DataFrame, followers: DataFrame,
    subs: DataFrame, group_profiles: DataFrame, friend_profiles: DataFrame, follower_profiles: DataFrame,
) -> DataFrame:
    """Users, groups and posts that some table mentions but none holds a row for, with their mentions.

    Mentions and known rows are stacked and aggregated once by entity. Each
    task sums its mentions first, so a celebrity wall is no hot key.
    """
    def accounts(df: DataFrame, *ids: Column) -> DataFrame:
        found = df.select(F.explode(F.array(*ids)).alias("account")).where(
            (F.col("account") != 0) & (F.col("account") != NO_ACCOUNT)
        )
        kind = F.when(F.col("account") > 0, "user").otherwise("group")
        return entity(found, kind, F.lit(None), F.abs("account"), 1)

    def entity(df: DataFrame, kind: Column, owner: Column, id_: Column, mentions: int) -> DataFrame:
        """Rows that mention an entity, or with 0 mentions the entity's own rows."""
        return df.select(
            kind.alias("kind"), owner.cast("bigint").alias("owner_id"), id_.alias("id"),
            F.lit(mentions).cast("bigint").alias("mentions"),
        )

    group = parse_id("group")
    user, a_group, post = F.lit("user"), F.lit("group"), F.lit("post")
    stacked = [
        accounts(posts, F.col("owner_id"), F.col("from_id"), F.col("repost_info.orig_owner_id")),
        accounts(comments, F.col("from_id"), F.col("post_owner_id")),
        accounts(likes, F.col("likerId"), F.col("ownerId")),
        accounts(friends, parse_id("profile"), parse_id("follower")),
        accounts(followers, parse_id("profile"), parse_id("follower")),
        # A subscription names a group with either sign.
        accounts(subs, parse_id("user"), F.when(group > 0, -group).otherwise(group)),
        entity(comments, post, F.col("post_owner_id"), F.col("post_id"), 1),
        entity(likes, post, F.col("ownerId"), F.col("itemId"), 1),
        entity(friend_profiles, user, F.lit(None), F.col("id"), 0),
        entity(follower_profiles, user, F.lit(None), F.col("id"), 0),
        entity(group_profiles, a_group, F.lit(None), F.col("id"), 0),
        entity(posts, post, F.col("owner_id"), F.col("id"), 0),
    ]
    return (
        reduce(DataFrame.unionByName, stacked)
        .groupBy("kind", "owner_id", "id")
        .agg(F.sum("mentions").alias("mentions"), F.min("mentions").alias("fewest"))
        .where(F.col("fewest") > 0)
        .drop("fewest")
    )


RECRAWL_BACKLOG_SQL = f"""
WITH a AS (SELECT unnest([owner_id, from_id, repost_info.orig_owner_id]) AS x FROM wall_posts
           UNION ALL SELECT unnest([from_id, post_owner_id]) FROM wall_comments
           UNION ALL SELECT unnest([likerId, ownerId]) FROM wall_likes
           UNION ALL SELECT unnest([{sql_parse_id('profile')}, {sql_parse_id('follower')}]) FROM friends
           UNION ALL SELECT unnest([{sql_parse_id('profile')}, {sql_parse_id('follower')}]) FROM followers
           UNION ALL SELECT {sql_parse_id('"user"')} FROM group_subs
           UNION ALL SELECT CASE WHEN g > 0 THEN -g ELSE g END FROM (SELECT {sql_parse_id('"group"')} AS g FROM group_subs)),
     p AS (SELECT post_owner_id AS o, post_id AS i FROM wall_comments UNION ALL SELECT ownerId, itemId FROM wall_likes)
SELECT 'user' AS kind, CAST(NULL AS BIGINT) AS owner_id, x AS id, count(*) AS mentions FROM a
WHERE x > 0 AND x NOT IN (SELECT id FROM friend_profiles) AND x NOT IN (SELECT id FROM follower_profiles) GROUP BY x
UNION ALL
SELECT 'group', NULL, -x, count(*) FROM a
WHERE x < 0 AND x > -9223372036854775808 AND -x NOT IN (SELECT id FROM group_profiles) GROUP BY x
UNION ALL
SELECT 'post', o, i, count(*) FROM p
WHERE NOT EXISTS (SELECT 1 FROM wall_posts w WHERE w.owner_id = o AND w.id = i) GROUP BY o, i
"""
