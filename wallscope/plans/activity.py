"""What users write and receive: posts, comments and likes per user.

All plans here are single-pass aggregations. Where several counts come from
one table they are computed in one pass with conditional counts; where they
come from several tables the narrow rows are unioned and aggregated once,
so each query needs a single shuffle on the user key (with map-side partial
aggregation, which keeps a very active user from landing in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def user_activity_counts(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Posts authored, posts on one's own wall, comments received, likes given.

    Keeps only ids that have all four counts (as an inner join of the four
    per-id counts would). Comments are counted by wall owner (received, own
    included); likes by liker (given). The three tables are stacked and
    aggregated once by id: one shuffle and no joins.
    """
    def tagged(df: DataFrame, uid: str, p, o, c: int, l_: int) -> DataFrame:
        return df.select(
            F.col(uid).alias("from_id"), p.alias("p"), o.alias("o"), F.lit(c).alias("c"), F.lit(l_).alias("l")
        )

    stacked = (
        tagged(posts, "from_id", F.lit(1), F.when(F.col("from_id") == F.col("owner_id"), 1).otherwise(0), 0, 0)
        .unionByName(tagged(comments, "post_owner_id", F.lit(0), F.lit(0), 1, 0))
        .unionByName(tagged(likes, "likerId", F.lit(0), F.lit(0), 0, 1))
        .where(F.col("from_id").isNotNull())
    )
    counts = stacked.groupBy("from_id").agg(
        F.sum("p").cast("bigint").alias("all_posts_count"),
        F.sum("o").cast("bigint").alias("original_posts_count"),
        F.sum("c").cast("bigint").alias("all_comments_count"),
        F.sum("l").cast("bigint").alias("all_likes_count"),
    )
    return counts.where(
        (F.col("all_posts_count") > 0)
        & (F.col("original_posts_count") > 0)
        & (F.col("all_comments_count") > 0)
        & (F.col("all_likes_count") > 0)
    )


USER_ACTIVITY_COUNTS_SQL = """
WITH p AS (SELECT from_id, count(*) AS all_posts_count FROM wall_posts
           WHERE from_id IS NOT NULL GROUP BY from_id),
     o AS (SELECT from_id, count(*) AS original_posts_count FROM wall_posts
           WHERE from_id = owner_id GROUP BY from_id),
     c AS (SELECT post_owner_id AS from_id, count(*) AS all_comments_count FROM wall_comments
           WHERE post_owner_id IS NOT NULL GROUP BY post_owner_id),
     l AS (SELECT likerId AS from_id, count(*) AS all_likes_count FROM wall_likes
           WHERE likerId IS NOT NULL GROUP BY likerId)
SELECT p.from_id, all_posts_count, original_posts_count, all_comments_count, all_likes_count
FROM p JOIN o USING (from_id) JOIN c USING (from_id) JOIN l USING (from_id)
"""


def profile_media_counters(follower_profiles: DataFrame) -> DataFrame:
    """One row per profile row with a media-counter struct, fields lifted out."""
    return follower_profiles.where(F.col("counters").isNotNull()).select(
        F.col("id").alias("from_id"),
        F.col("counters.videos").alias("videos"),
        F.col("counters.audios").alias("audios"),
        F.col("counters.photos").alias("photos"),
        F.col("counters.gifts").alias("gifts"),
    )


PROFILE_MEDIA_COUNTERS_SQL = """
SELECT id AS from_id, counters.videos AS videos, counters.audios AS audios,
       counters.photos AS photos, counters.gifts AS gifts
FROM follower_profiles WHERE counters IS NOT NULL
"""


def posts_per_author(posts: DataFrame) -> DataFrame:
    """Every post per author (NULL author is one group); no location filter."""
    return posts.groupBy("from_id").agg(F.count(F.lit(1)).alias("all_geo_posts_count"))


POSTS_PER_AUTHOR_SQL = """
SELECT from_id, count(*) AS all_geo_posts_count FROM wall_posts GROUP BY from_id
"""


def user_authored_activity(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Everything a user made, zero-filled: posts (original / repost), comments, likes."""
    made = (
        posts.select(
            F.col("from_id").alias("uid"),
            F.lit(1).alias("p"),
            F.when(F.col("is_reposted"), 1).otherwise(0).alias("r"),
            F.lit(0).alias("c"),
            F.lit(0).alias("l"),
        )
        .unionByName(
            comments.select(
                F.col("from_id").alias("uid"),
                F.lit(0).alias("p"),
                F.lit(0).alias("r"),
                F.lit(1).alias("c"),
                F.lit(0).alias("l"),
            )
        )
        .unionByName(
            likes.select(
                F.col("likerId").alias("uid"),
                F.lit(0).alias("p"),
                F.lit(0).alias("r"),
                F.lit(0).alias("c"),
                F.lit(1).alias("l"),
            )
        )
        .where(F.col("uid") > 0)
    )
    return (
        made.groupBy("uid")
        .agg(
            F.sum("p").cast("bigint").alias("posts"),
            F.sum("r").cast("bigint").alias("reposts"),
            F.sum("c").cast("bigint").alias("comments"),
            F.sum("l").cast("bigint").alias("likes"),
        )
        .select(
            F.col("uid").alias("from_id"),
            "posts",
            (F.col("posts") - F.col("reposts")).alias("original_posts"),
            "reposts",
            "comments",
            "likes",
        )
    )


USER_AUTHORED_ACTIVITY_SQL = """
WITH a AS (
  SELECT from_id AS uid, 1 AS p, CASE WHEN is_reposted THEN 1 ELSE 0 END AS r, 0 AS c, 0 AS l
  FROM wall_posts
  UNION ALL SELECT from_id, 0, 0, 1, 0 FROM wall_comments
  UNION ALL SELECT likerId, 0, 0, 0, 1 FROM wall_likes)
SELECT uid AS from_id, CAST(sum(p) AS BIGINT) AS posts, CAST(sum(p) - sum(r) AS BIGINT) AS original_posts,
       CAST(sum(r) AS BIGINT) AS reposts, CAST(sum(c) AS BIGINT) AS comments, CAST(sum(l) AS BIGINT) AS likes
FROM a WHERE uid > 0 GROUP BY uid
"""


def geo_tagged_posts(posts: DataFrame) -> DataFrame:
    """Posts with a non-blank location per authoring user, zeros kept."""
    return (
        posts.where(F.col("from_id") > 0)
        .groupBy("from_id")
        .agg(F.count_if(F.col("geo").rlike("\\S")).alias("geo_posts"))
    )


GEO_TAGGED_POSTS_SQL = """
SELECT from_id, count(*) FILTER (WHERE regexp_matches(geo, '\\S')) AS geo_posts
FROM wall_posts WHERE from_id > 0 GROUP BY from_id
"""


def incoming_wall_posts(posts: DataFrame) -> DataFrame:
    """Posts written on a wall by others, and how many distinct others wrote them."""
    return (
        posts.where(F.col("from_id") != F.col("owner_id"))
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("incoming_posts"),
            F.count_distinct("from_id").alias("distinct_authors"),
        )
    )


INCOMING_WALL_POSTS_SQL = """
SELECT owner_id, count(*) AS incoming_posts, count(DISTINCT from_id) AS distinct_authors
FROM wall_posts WHERE from_id IS NOT NULL AND from_id <> owner_id GROUP BY owner_id
"""


def _actions_made(df: DataFrame, actor: str, owner: str, item: str, names: tuple[str, str, str, str]) -> DataFrame:
    """Rows, distinct (owner, item) and distinct owners per actor; pairs with a NULL part don't count.

    Three chained aggregations on ever shorter key prefixes instead of two
    distinct aggregates: each step shrinks the data before the next shuffle
    and a prolific actor is pre-aggregated on the map side at every step.
    """
    out_actor, rows, items, owners = names
    per_item = (
        df.where(F.col(actor).isNotNull())
        .groupBy(actor, owner, item)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_owner = per_item.groupBy(actor, owner).agg(
        F.sum("n").alias("n"), F.count(F.when(F.col(owner).isNotNull(), F.col(item))).alias("items")
    )
    return per_owner.groupBy(actor).agg(
        F.sum("n").cast("bigint").alias(rows),
        F.sum("items").cast("bigint").alias(items),
        F.count(owner).alias(owners),
    ).withColumnRenamed(actor, out_actor)


def comments_made_per_user(comments: DataFrame) -> DataFrame:
    """Comments written per author, with distinct posts and walls commented on."""
    return _actions_made(
        comments, "from_id", "post_owner_id", "post_id",
        ("from_id", "comments", "distinct_posts", "distinct_walls"),
    )


COMMENTS_MADE_PER_USER_SQL = """
SELECT from_id, count(*) AS comments,
       count(DISTINCT (post_owner_id, post_id)) FILTER (WHERE post_owner_id IS NOT NULL AND post_id IS NOT NULL) AS distinct_posts,
       count(DISTINCT post_owner_id) AS distinct_walls
FROM wall_comments WHERE from_id IS NOT NULL GROUP BY from_id
"""


def likes_given_per_user(likes: DataFrame) -> DataFrame:
    """Likes given per liker, with distinct items and walls liked."""
    return _actions_made(
        likes, "likerId", "ownerId", "itemId",
        ("likerId", "likes", "distinct_items", "distinct_owners"),
    )


LIKES_GIVEN_PER_USER_SQL = """
SELECT likerId, count(*) AS likes,
       count(DISTINCT (ownerId, itemId)) FILTER (WHERE ownerId IS NOT NULL AND itemId IS NOT NULL) AS distinct_items,
       count(DISTINCT ownerId) AS distinct_owners
FROM wall_likes WHERE likerId IS NOT NULL GROUP BY likerId
"""


def self_engagement_counts(comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Comments and likes users put on their own walls."""
    own = comments.where(F.col("from_id") == F.col("post_owner_id")).select(
        F.col("from_id").alias("uid"), F.lit(1).alias("c"), F.lit(0).alias("l")
    ).unionByName(
        likes.where(F.col("likerId") == F.col("ownerId")).select(
            F.col("likerId").alias("uid"), F.lit(0).alias("c"), F.lit(1).alias("l")
        )
    )
    return own.groupBy("uid").agg(
        F.sum("c").cast("bigint").alias("own_comments"),
        F.sum("l").cast("bigint").alias("own_likes"),
    ).withColumnRenamed("uid", "from_id")


SELF_ENGAGEMENT_COUNTS_SQL = """
WITH o AS (SELECT from_id AS uid, 1 AS c, 0 AS l FROM wall_comments WHERE from_id = post_owner_id
           UNION ALL SELECT likerId, 0, 1 FROM wall_likes WHERE likerId = ownerId)
SELECT uid AS from_id, CAST(sum(c) AS BIGINT) AS own_comments, CAST(sum(l) AS BIGINT) AS own_likes
FROM o GROUP BY uid
"""


def _row_counts(df: DataFrame, name: str) -> DataFrame:
    """Total and distinct rows of one table in a single aggregation pass.

    Grouping by every column treats NULLs as equal, which is the notion of a
    repeated crawl row; the per-group counts are then summed.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(
            F.sum("copies").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows")
    )


def duplicate_activity_rows(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Row and distinct-row counts of the three activity tables."""
    return (
        _row_counts(posts, "wall_posts")
        .unionByName(_row_counts(comments, "wall_comments"))
        .unionByName(_row_counts(likes, "wall_likes"))
    )


DUPLICATE_ACTIVITY_ROWS_SQL = """
SELECT 'wall_posts' AS table_name, (SELECT count(*) FROM wall_posts) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM wall_posts)) AS distinct_rows
UNION ALL
SELECT 'wall_comments', (SELECT count(*) FROM wall_comments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM wall_comments))
UNION ALL
SELECT 'wall_likes', (SELECT count(*) FROM wall_likes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM wall_likes))
"""


def monthly_user_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Of the users first active in a UTC month, how many post or comment again in each later month.

    A user's months are gathered once per user, a few dozen at most. Everyone in a
    cohort is active in its first month, so that month's count is the cohort's size.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("date") / F.lit(86_400_000_000)).cast("int"))
    written = posts.select("from_id", "date").unionByName(comments.select("from_id", "date"))
    users = (
        written.where(F.col("from_id") > 0)
        .groupBy("from_id")
        .agg(F.collect_set(F.trunc(day, "month")).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    offset = F.months_between("month", "cohort_month").cast("int")
    cohort = Window.partitionBy("cohort_month")
    return (
        users.groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .withColumn("cohort_users", F.max(F.when(F.col("month_offset") == 0, F.col("active_users"))).over(cohort))
        .select(
            "cohort_month", "month_offset", "cohort_users", "active_users",
            (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        )
    )


MONTHLY_USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT from_id, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS m
           FROM (SELECT from_id, date FROM wall_posts UNION ALL SELECT from_id, date FROM wall_comments) WHERE from_id > 0),
     f AS (SELECT from_id, min(m) AS cohort_month FROM a GROUP BY from_id),
     s AS (SELECT cohort_month, count(*) AS cohort_users FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS month_offset, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM a JOIN f USING (from_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month_offset
"""
