"""The monthly activity report, and likes brought up to date from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.functions.ids import sql_parse_id
from wallscope.operators.contacts import FRIEND, both_relations
from wallscope.streaming.incremental import utc_day


def activity_report(posts: DataFrame, comments: DataFrame, friends: DataFrame, followers: DataFrame) -> DataFrame:
    """Posts and comments by month, kind and the author's relation to the wall owner, with all subtotals.

    Columns that a row sums over are NULL. Authors count once in each row. Actions
    are counted per author and wall before they meet the contact lists, and per
    author before the subtotals are formed. Rows without a date count in the subtotals over all months only.
    """
    actions = posts.select("date", F.lit("post").alias("kind"), F.col("owner_id").alias("owner"), "from_id").unionByName(
        comments.select("date", F.lit("comment").alias("kind"), F.col("post_owner_id").alias("owner"), "from_id"))
    month = F.trunc(utc_day(F.col("date")), "month").alias("month")
    counted = actions.groupBy(month, "kind", "owner", "from_id").agg(F.count(F.lit(1)).alias("n"))
    contacts = both_relations(friends, followers).where("profile_id IS NOT NULL AND contact_id IS NOT NULL").groupBy(
        F.col("profile_id").alias("owner"), F.col("contact_id").alias("from_id")).agg(F.bool_or(F.col("relation") == FRIEND).alias("is_friend"))
    relation = (F.when(F.col("from_id").isNull(), "unknown").when(F.col("from_id") == F.col("owner"), "own").when(F.col("from_id") < 0, "group")
                .when(F.col("is_friend"), "friend").when(F.col("is_friend").isNotNull(), "follower").otherwise("other"))
    related = counted.join(contacts, ["owner", "from_id"], "left").groupBy("month", "kind", relation.alias("relation"), "from_id").agg(F.sum("n").alias("n"))
    report = related.cube("month", "kind", "relation").agg(
        F.sum("n").alias("actions"), F.count_distinct("from_id").alias("authors"), F.grouping("month").alias("all_months"))
    return report.where("month IS NOT NULL OR all_months = 1").select("month", "kind", "relation", "actions", "authors")


ACTIVITY_REPORT_SQL = f"""
WITH a AS (SELECT date, 'post' AS kind, owner_id AS o, from_id AS f FROM wall_posts UNION ALL SELECT date, 'comment', post_owner_id, from_id FROM wall_comments),
     fr AS (SELECT DISTINCT {sql_parse_id('profile')} AS o, {sql_parse_id('follower')} AS f FROM friends),
     fo AS (SELECT DISTINCT {sql_parse_id('profile')} AS o, {sql_parse_id('follower')} AS f FROM followers),
     r AS (SELECT CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month, kind, a.f,
                  CASE WHEN a.f IS NULL THEN 'unknown' WHEN a.f = a.o THEN 'own' WHEN a.f < 0 THEN 'group' WHEN fr.f IS NOT NULL THEN 'friend'
                       WHEN fo.f IS NOT NULL THEN 'follower' ELSE 'other' END AS relation
           FROM a LEFT JOIN fr ON fr.o = a.o AND fr.f = a.f LEFT JOIN fo ON fo.o = a.o AND fo.f = a.f)
SELECT month, kind, relation, count(*) AS actions, count(DISTINCT f) AS authors FROM r GROUP BY CUBE (month, kind, relation)
"""


def likes_current(likes: DataFrame, feed: DataFrame) -> DataFrame:
    """Each like that stands: those crawled, as far as the feed doesn't take them back, and those it gives.

    The latest feed row of a like decides, whatever the crawl says, so applying
    the same feed again changes nothing.
    """
    at = F.coalesce("happened_at", "received_at")
    told = feed.where("action IN ('like', 'unlike') AND actor_id IS NOT NULL").select(
        "owner_id", F.col("post_id").alias("item_id"), F.col("actor_id").alias("liker_id"),
        F.struct(at.alias("at"), "seq", (F.col("action") == "unlike").alias("taken_back")).alias("word"), F.lit(False).alias("in_crawl"))
    crawled = likes.select(F.col("ownerId").alias("owner_id"), F.col("itemId").alias("item_id"), F.col("likerId").alias("liker_id"),
                           F.lit(None).cast(told.schema["word"].dataType).alias("word"), F.lit(True).alias("in_crawl"))
    last = crawled.unionByName(told).groupBy("owner_id", "item_id", "liker_id").agg(F.max("word").alias("word"), F.max("in_crawl").alias("in_crawl"))
    return last.where("NOT coalesce(word.taken_back, false)").select("owner_id", "item_id", "liker_id", F.col("word.at").alias("changed_at"), "in_crawl")


LIKES_CURRENT_SQL = """
WITH f AS (SELECT owner_id, post_id AS item_id, actor_id AS liker_id,
                  max((coalesce(happened_at, received_at), seq, action = 'unlike')) AS word
           FROM wall_feed WHERE action IN ('like', 'unlike') AND actor_id IS NOT NULL GROUP BY ALL),
     c AS (SELECT DISTINCT ownerId AS owner_id, itemId AS item_id, likerId AS liker_id, true AS in_crawl FROM wall_likes)
SELECT owner_id, item_id, liker_id, word[1] AS changed_at, coalesce(in_crawl, false) AS in_crawl
FROM c FULL JOIN f USING (owner_id, item_id, liker_id) WHERE word[3] IS NOT TRUE
"""
