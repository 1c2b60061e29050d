"""How posts spread, and what people post before they react to others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.operators.asof import last_before
from wallscope.operators.graph import forest_roots


def repost_cascades(posts: DataFrame, feed: DataFrame) -> DataFrame:
    """Per original post: reposts it led to, directly or through other reposts, the longest chain and the walls reached.

    Reposts come from the crawled posts and from the live feed. A repost whose
    rows name several sources follows the smallest. Reposts that lead into a
    cycle have no original and count nowhere.
    """
    source = F.struct("repost_info.orig_owner_id", "repost_info.orig_post_id")
    reposts = posts.where("is_reposted").select(F.struct("owner_id", F.col("id").alias("post_id")).alias("node"), source.alias("up")).union(
        feed.where("action = 'repost'").select(F.struct("owner_id", "post_id"), source))
    named = reposts.where("up.orig_owner_id IS NOT NULL AND up.orig_post_id IS NOT NULL AND node.owner_id IS NOT NULL AND node.post_id IS NOT NULL")
    links = named.groupBy("node").agg(F.min("up").alias("up"))
    found = forest_roots(links.withColumn("up", F.col("up").cast(links.schema["node"].dataType)))
    # First per wall, so that an original with very many reposts is counted in many tasks.
    walls = found.groupBy("root", F.col("node.owner_id").alias("wall")).agg(
        F.count(F.lit(1)).alias("reposts"), F.count_if(F.col("steps") == 1).alias("direct"), F.max("steps").alias("depth"))
    return walls.groupBy("root").agg(
        F.sum("reposts").alias("reposts"), F.sum("direct").alias("direct_reposts"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("walls")
    ).select(F.col("root.owner_id").alias("root_owner_id"), F.col("root.post_id").alias("root_post_id"), "reposts", "direct_reposts", "depth", "walls")


REPOST_CASCADES_SQL = """
WITH RECURSIVE named AS (
       SELECT owner_id AS o, id AS p, repost_info.orig_owner_id AS uo, repost_info.orig_post_id AS up FROM wall_posts WHERE is_reposted
       UNION ALL SELECT owner_id, post_id, repost_info.orig_owner_id, repost_info.orig_post_id FROM wall_feed WHERE action = 'repost'),
     links AS (SELECT o, p, min((uo, up)) AS s FROM named WHERE uo IS NOT NULL AND up IS NOT NULL GROUP BY o, p),
     link AS (SELECT o, p, s[1] AS uo, s[2] AS up FROM links),
     roots AS (SELECT DISTINCT a.uo AS ro, a.up AS rp FROM link a LEFT JOIN link b ON b.o = a.uo AND b.p = a.up WHERE b.o IS NULL),
     down AS (SELECT ro, rp, ro AS o, rp AS p, 0 AS steps FROM roots
              UNION ALL SELECT d.ro, d.rp, l.o, l.p, d.steps + 1 FROM down d JOIN link l ON l.uo = d.o AND l.up = d.p)
SELECT ro AS root_owner_id, rp AS root_post_id, count(*) AS reposts, count(*) FILTER (WHERE steps = 1) AS direct_reposts,
       CAST(max(steps) AS BIGINT) AS depth, count(DISTINCT o) AS walls
FROM down WHERE steps > 0 GROUP BY ro, rp
"""


def last_post_before_reaction(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """For each comment and repost, the latest post of its own that its author had written before, on any wall."""
    reactions = comments.select(
        F.lit("comment").alias("kind"), "from_id", F.col("post_owner_id").alias("owner_id"), "post_id", F.col("id").alias("comment_id"), "date"
    ).unionByName(posts.where("is_reposted").select(
        F.lit("repost").alias("kind"), "from_id", "owner_id", F.col("id").alias("post_id"), F.lit(None).cast("bigint").alias("comment_id"), "date"))
    originals = posts.where("NOT coalesce(is_reposted, false)").select("from_id", "date", "owner_id", "id")
    found = last_before(reactions.where("from_id IS NOT NULL"), originals, "from_id", "date")
    return found.select(*reactions.columns, F.col("last.owner_id").alias("last_owner_id"), F.col("last.id").alias("last_post_id"), F.col("last.date").alias("last_date"))


LAST_POST_BEFORE_REACTION_SQL = """
WITH r AS (SELECT 'comment' AS kind, from_id, post_owner_id AS owner_id, post_id, id AS comment_id, date FROM wall_comments
           UNION ALL SELECT 'repost', from_id, owner_id, id, NULL, date FROM wall_posts WHERE is_reposted),
     n AS (SELECT row_number() OVER () AS n, * FROM r WHERE from_id IS NOT NULL),
     o AS (SELECT from_id, owner_id, id, date FROM wall_posts WHERE is_reposted IS NOT TRUE),
     l AS (SELECT n.n, max((o.date, o.owner_id, o.id)) AS last FROM n JOIN o ON o.from_id = n.from_id AND o.date < n.date GROUP BY n.n)
SELECT kind, from_id, owner_id, post_id, comment_id, date, last[2] AS last_owner_id, last[3] AS last_post_id, last[1] AS last_date
FROM n LEFT JOIN l ON l.n = n.n
"""
