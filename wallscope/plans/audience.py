"""Which groups share their audience, and which together reach most people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallscope.functions.ids import sql_parse_id
from wallscope.plans.groups import subscribed_groups
from wallscope.sources.storage import discard, store

_SUBSCRIBED_SQL = f"""
s AS (SELECT DISTINCT {sql_parse_id('"user"')} AS u, abs({sql_parse_id('"group"')}) AS g FROM group_subs
      WHERE {sql_parse_id('"user"')} > 0 AND {sql_parse_id('"group"')} <> 0 AND {sql_parse_id('"group"')} > -9223372036854775808)
"""


def related_groups(subs: DataFrame, most: int = 10) -> DataFrame:
    """Per group: the ``most`` others whose subscribers overlap most with its own, by shared out of all subscribers.

    Exact: each user adds one to each pair of their groups, so the work follows
    the squares of the users' lists, not of the groups' audiences.
    """
    pairs = store(subscribed_groups(subs), "subscriptions")
    sizes = store(pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")), "sizes")
    both = pairs.join(pairs.withColumnRenamed("group_id", "other"), "user_id").where("group_id < other").groupBy("group_id", "other").agg(F.count(F.lit(1)).alias("common"))
    scored = both.join(sizes, "group_id").join(sizes.select(F.col("group_id").alias("other"), F.col("n").alias("m")), "other").select(
        "group_id", "other", "common", (F.col("common") / (F.col("n") + F.col("m") - F.col("common"))).alias("similarity"))
    listed = scored.select(F.explode(F.array(
        F.struct("group_id", F.col("other").alias("related_group_id")), F.struct(F.col("other").alias("group_id"), F.col("group_id").alias("related_group_id")))).alias("g"), "common", "similarity")
    best = Window.partitionBy("group_id").orderBy(F.desc("similarity"), "related_group_id")
    return listed.select("g.*", "common", "similarity").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "group_id", "rank", "related_group_id", F.col("common").alias("common_subscribers"), "similarity")


RELATED_GROUPS_SQL = f"""
WITH {_SUBSCRIBED_SQL},
     n AS (SELECT g, count(*) AS n FROM s GROUP BY g),
     c AS (SELECT a.g, b.g AS h, count(*) AS c FROM s a JOIN s b ON b.u = a.u AND b.g <> a.g GROUP BY a.g, b.g),
     r AS (SELECT c.g, h, c, c / (n.n + m.n - c) AS j FROM c JOIN n ON n.g = c.g JOIN n m ON m.g = h)
SELECT g AS group_id, CAST(row_number() OVER (PARTITION BY g ORDER BY j DESC, h) AS INTEGER) AS rank, h AS related_group_id, c AS common_subscribers, j AS similarity
FROM r QUALIFY rank <= 10
"""


def group_audience_cover(subs: DataFrame, picks: int = 10) -> DataFrame:
    """``picks`` groups chosen one after another, each for the most subscribers that no group before it has.

    After each pick, its subscribers leave the table that the next one is chosen from.
    """
    spark = subs.sparkSession
    left = store(subscribed_groups(subs), "subscriptions")
    everyone = left.agg(F.count_distinct("user_id")).first()[0]
    rows, reached = [], 0
    while len(rows) < picks:
        best = left.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "group_id").first()
        if best is None:
            break
        reached += best["n"]
        rows.append((len(rows) + 1, best["group_id"], best["n"], reached, reached / everyone))
        gone = left.where(F.col("group_id") == best["group_id"]).select("user_id")
        rest = store(left.join(gone, "user_id", "left_anti"), "subscriptions")
        discard(left)
        left = rest
    return spark.createDataFrame(rows, "pick int, group_id bigint, new_users bigint, reached_users bigint, reached_share double")
