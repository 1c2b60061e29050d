"""Engagement a wall receives: incoming comments and likes, and the part of
it that comes from the owner's friends and followers.

Scale notes:

* Actions are always pre-aggregated to the finest grain the result needs
  before any join, so repeated crawl rows and hot walls shrink map-side.
* Contact lists are reduced to distinct, typed edges (with a copy count where
  repeated edges must multiply) before they meet the actions, so a join
  never multiplies rows.
* Joins are equi-joins on (owner, actor); adaptive execution picks broadcast
  or sort-merge from measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallscope.functions.ids import parse_id, sql_parse_id
from wallscope.operators.contacts import FOLLOWER, FRIEND, contact_set
from wallscope.operators.relational import max_mean

# --- incoming activity per post / item ------------------------------------


def incoming_comments_per_post(comments: DataFrame) -> DataFrame:
    """Comments by others on each post, counted by non-NULL comment id."""
    return (
        comments.where(F.col("from_id") != F.col("post_owner_id"))
        .groupBy("post_owner_id", "post_id")
        .agg(F.count("id").alias("incoming_comments"))
    )


INCOMING_COMMENTS_PER_POST_SQL = """
SELECT post_owner_id, post_id, count(id) AS incoming_comments FROM wall_comments
WHERE from_id IS NOT NULL AND post_owner_id IS NOT NULL AND from_id <> post_owner_id
GROUP BY post_owner_id, post_id
"""


def incoming_comments_stats(comments: DataFrame) -> DataFrame:
    """Per wall owner, max and mean incoming comments over posts that have any."""
    per_post = incoming_comments_per_post(comments)
    return max_mean(
        per_post.withColumnRenamed("post_owner_id", "from_id"),
        "from_id", "incoming_comments", "incoming_comments_max", "incoming_comments_mean",
    )


INCOMING_COMMENTS_STATS_SQL = f"""
WITH p AS ({INCOMING_COMMENTS_PER_POST_SQL})
SELECT post_owner_id AS from_id, max(incoming_comments) AS incoming_comments_max,
       avg(incoming_comments) AS incoming_comments_mean
FROM p GROUP BY post_owner_id
"""


def incoming_likes_per_item(likes: DataFrame) -> DataFrame:
    """Likes by others on each wall item, counted by non-NULL like key."""
    return (
        likes.where(F.col("likerId") != F.col("ownerId"))
        .groupBy("ownerId", "itemId")
        .agg(F.count("key").alias("incoming_likes"))
    )


INCOMING_LIKES_PER_ITEM_SQL = """
SELECT ownerId, itemId, count(key) AS incoming_likes FROM wall_likes
WHERE likerId <> ownerId GROUP BY ownerId, itemId
"""


def incoming_likes_stats(per_item: DataFrame) -> DataFrame:
    """Per wall owner, max (named ``_num``) and mean of per-item incoming likes.

    Takes the per-item table (normally read back from where
    ``incoming_likes_per_item`` wrote it).
    """
    return max_mean(
        per_item.withColumnRenamed("ownerId", "from_id"),
        "from_id", "incoming_likes", "incoming_likes_num", "incoming_likes_mean",
    )


INCOMING_LIKES_STATS_SQL = f"""
WITH p AS ({INCOMING_LIKES_PER_ITEM_SQL})
SELECT ownerId AS from_id, max(incoming_likes) AS incoming_likes_num,
       avg(incoming_likes) AS incoming_likes_mean
FROM p GROUP BY ownerId
"""

# --- engagement restricted to one contact list ----------------------------

COMMENT_GRAIN = ("id", "post_owner_id", "from_id")
LIKE_GRAIN = ("itemId", "ownerId", "likerId")


def contact_list_stats(
    actions: DataFrame,
    edges: DataFrame,
    grain: tuple[str, str, str],
    owner: str,
    actor: str,
    names: tuple[str, str, str],
) -> DataFrame:
    """Sum, max and mean of per-grain action counts, over actions by listed contacts.

    Actions by user actors (``actor > 0``) are counted per ``grain``; each
    group then pairs with every list row whose profile is the owner and whose
    listed id is the actor. Repeated list rows repeat the group, which is
    computed here as a weight (copies) instead of by duplicating rows.
    """
    total, maximum, mean = names
    counted = (
        actions.where(F.col(actor) > 0)
        .groupBy(*grain)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    typed_edges = (
        edges.select(parse_id("profile").alias("profile_id"), parse_id("follower").alias("contact_id"))
        .where(F.col("profile_id").isNotNull() & F.col("contact_id").isNotNull())
        .groupBy("profile_id", "contact_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = counted.join(
        typed_edges,
        (counted[owner] == typed_edges["profile_id"]) & (counted[actor] == typed_edges["contact_id"]),
    )
    return joined.groupBy(F.col("profile_id").alias("from_id")).agg(
        F.sum(F.col("n") * F.col("copies")).cast("bigint").alias(total),
        F.max("n").cast("bigint").alias(maximum),
        (F.sum(F.col("n") * F.col("copies")) / F.sum("copies")).alias(mean),
    )


def friend_comment_stats(friends: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments by the owner's friends: sum, max, mean of per-comment-id counts."""
    return contact_list_stats(
        comments, friends, COMMENT_GRAIN, "post_owner_id", "from_id",
        ("comments", "comments_max", "comments_mean"),
    )


def friend_like_stats(friends: DataFrame, likes: DataFrame) -> DataFrame:
    """Likes by the owner's friends: sum, max, mean of per-(item, liker) counts."""
    return contact_list_stats(
        likes, friends, LIKE_GRAIN, "ownerId", "likerId",
        ("friends_likes", "friends_likes_max", "friends_likes_mean"),
    )


def follower_comment_stats(followers: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments by the owner's followers: sum, max, mean of per-comment-id counts."""
    return contact_list_stats(
        comments, followers, COMMENT_GRAIN, "post_owner_id", "from_id",
        ("followers_comments", "followers_comments_max", "followers_comments_mean"),
    )


def follower_like_stats(followers: DataFrame, likes: DataFrame) -> DataFrame:
    """Likes by the owner's followers: sum, max, mean of per-(item, liker) counts."""
    return contact_list_stats(
        likes, followers, LIKE_GRAIN, "ownerId", "likerId",
        ("followers_likes", "followers_likes_max", "followers_likes_mean"),
    )


def _contact_stats_sql(edge_table: str, action_sql: str, grain: str, owner: str, actor: str, names: tuple[str, str, str]) -> str:
    return f"""
WITH g AS (SELECT {grain}, count(*) AS n FROM ({action_sql}) a WHERE {actor} > 0 GROUP BY {grain}),
     e AS (SELECT {sql_parse_id('profile')} AS profile_id, {sql_parse_id('follower')} AS contact_id FROM {edge_table})
SELECT e.profile_id AS from_id, CAST(sum(n) AS BIGINT) AS {names[0]}, max(n) AS {names[1]}, avg(n) AS {names[2]}
FROM g JOIN e ON g.{owner} = e.profile_id AND g.{actor} = e.contact_id
GROUP BY e.profile_id
"""


FRIEND_COMMENT_STATS_SQL = _contact_stats_sql(
    "friends", "SELECT * FROM wall_comments", "id, post_owner_id, from_id", "post_owner_id", "from_id",
    ("comments", "comments_max", "comments_mean"))
FRIEND_LIKE_STATS_SQL = _contact_stats_sql(
    "friends", "SELECT * FROM wall_likes", "itemId, ownerId, likerId", "ownerId", "likerId",
    ("friends_likes", "friends_likes_max", "friends_likes_mean"))
FOLLOWER_COMMENT_STATS_SQL = _contact_stats_sql(
    "followers", "SELECT * FROM wall_comments", "id, post_owner_id, from_id", "post_owner_id", "from_id",
    ("followers_comments", "followers_comments_max", "followers_comments_mean"))
FOLLOWER_LIKE_STATS_SQL = _contact_stats_sql(
    "followers", "SELECT * FROM wall_likes", "itemId, ownerId, likerId", "ownerId", "likerId",
    ("followers_likes", "followers_likes_max", "followers_likes_mean"))

# --- engagement by friends and followers, both kinds at once --------------


def wall_actions(comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Comments and likes as ``(owner, actor, post, kind)`` rows."""
    return comments.select(
        F.col("post_owner_id").alias("owner"),
        F.col("from_id").alias("actor"),
        F.col("post_id").alias("post"),
        F.lit("comment").alias("kind"),
    ).unionByName(
        likes.select(
            F.col("ownerId").alias("owner"),
            F.col("likerId").alias("actor"),
            F.col("itemId").alias("post"),
            F.lit("like").alias("kind"),
        )
    )


def contact_actions(friends: DataFrame, followers: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Action counts per ``(owner, relation, kind, post, actor)`` for actors who are contacts.

    Both contact lists and both action kinds go through a single join.
    """
    acts = (
        wall_actions(comments, likes)
        .where((F.col("owner") > 0) & (F.col("actor") > 0))
        .groupBy("owner", "actor", "kind", "post")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    contacts = contact_set(friends, followers)
    return acts.join(
        contacts,
        (acts["owner"] == contacts["owner"]) & (acts["actor"] == contacts["contact"]),
    ).select(acts["owner"], "relation", "kind", "post", "actor", "n")


def _per_unit_stats(joined: DataFrame, unit: str, max_name: str, mean_name: str) -> DataFrame:
    per_unit = joined.groupBy("owner", "relation", "kind", unit).agg(F.sum("n").alias("n"))
    return per_unit.groupBy(F.col("owner").alias("from_id"), "relation", "kind").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.max("n").cast("bigint").alias(max_name),
        F.avg("n").alias(mean_name),
    )


def contact_engagement_per_post(friends: DataFrame, followers: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Friends' and followers' comments and likes: total, max and mean per engaged post."""
    return _per_unit_stats(
        contact_actions(friends, followers, comments, likes), "post", "max_per_post", "mean_per_post"
    )


def contact_engagement_per_user(friends: DataFrame, followers: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Friends' and followers' comments and likes: total, max and mean per acting contact."""
    return _per_unit_stats(
        contact_actions(friends, followers, comments, likes), "actor", "max_per_user", "mean_per_user"
    )


_CONTACTS_SQL = f"""
SELECT DISTINCT {sql_parse_id('profile')} AS owner, {sql_parse_id('follower')} AS contact, 'friend' AS relation FROM friends
WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0
UNION
SELECT DISTINCT {sql_parse_id('profile')}, {sql_parse_id('follower')}, 'follower' FROM followers
WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0
"""

_ACTIONS_SQL = """
SELECT post_owner_id AS owner, from_id AS actor, post_id AS post, 'comment' AS kind FROM wall_comments
UNION ALL
SELECT ownerId, likerId, itemId, 'like' FROM wall_likes
"""


def _contact_engagement_sql(unit: str, max_name: str, mean_name: str) -> str:
    return f"""
WITH c AS ({_CONTACTS_SQL}),
     a AS ({_ACTIONS_SQL}),
     j AS (SELECT a.owner, c.relation, a.kind, a.{unit} AS unit, count(*) AS n
           FROM a JOIN c ON a.owner = c.owner AND a.actor = c.contact
           WHERE a.owner > 0 AND a.actor > 0
           GROUP BY a.owner, c.relation, a.kind, a.{unit})
SELECT owner AS from_id, relation, kind, CAST(sum(n) AS BIGINT) AS total, max(n) AS {max_name}, avg(n) AS {mean_name}
FROM j GROUP BY owner, relation, kind
"""


CONTACT_ENGAGEMENT_PER_POST_SQL = _contact_engagement_sql("post", "max_per_post", "mean_per_post")
CONTACT_ENGAGEMENT_PER_USER_SQL = _contact_engagement_sql("actor", "max_per_user", "mean_per_user")


def contact_engagement_share(friends: DataFrame, followers: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Per wall owner: incoming actions, those by friends and by followers, and the friend share."""
    acts = (
        wall_actions(comments, likes)
        .where((F.col("actor") > 0) & (F.col("actor") != F.col("owner")))
        .groupBy("owner", "actor")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flags = contact_set(friends, followers).groupBy("owner", "contact").agg(
        F.max(F.col("relation") == FRIEND).alias("is_friend"),
        F.max(F.col("relation") == FOLLOWER).alias("is_follower"),
    )
    joined = acts.join(
        flags,
        (acts["owner"] == flags["owner"]) & (acts["actor"] == flags["contact"]),
        "left",
    )
    return (
        joined.groupBy(acts["owner"].alias("owner_id"))
        .agg(
            F.sum("n").cast("bigint").alias("incoming_actions"),
            F.sum(F.when(F.col("is_friend"), F.col("n")).otherwise(0)).cast("bigint").alias("from_friends"),
            F.sum(F.when(F.col("is_follower"), F.col("n")).otherwise(0)).cast("bigint").alias("from_followers"),
        )
        .withColumn("friend_share", F.col("from_friends") / F.col("incoming_actions"))
    )


CONTACT_ENGAGEMENT_SHARE_SQL = f"""
WITH c AS ({_CONTACTS_SQL}),
     a AS (SELECT owner, actor FROM ({_ACTIONS_SQL}) x WHERE actor > 0 AND actor <> owner)
SELECT a.owner AS owner_id, count(*) AS incoming_actions,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM c WHERE c.owner = a.owner AND c.contact = a.actor AND c.relation = 'friend')) AS from_friends,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM c WHERE c.owner = a.owner AND c.contact = a.actor AND c.relation = 'follower')) AS from_followers,
       (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM c WHERE c.owner = a.owner AND c.contact = a.actor AND c.relation = 'friend')))::DOUBLE / count(*) AS friend_share
FROM a GROUP BY a.owner
"""

# --- per-post summaries ---------------------------------------------------


def _posts(posts: DataFrame) -> DataFrame:
    return posts.select("owner_id", "id").distinct()


def _incoming_comment_actors(comments: DataFrame) -> DataFrame:
    return comments.where(
        F.col("id").isNotNull() & (F.col("from_id") != F.col("post_owner_id"))
    )


def _incoming_like_actors(likes: DataFrame) -> DataFrame:
    return likes.where(F.col("key").isNotNull() & (F.col("likerId") != F.col("ownerId")))


def post_engagement_summary(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Per wall post: incoming comments and likes, distinct commenters and likers, zero-filled.

    Incoming comments and likes are stacked and counted per (post, kind,
    actor), then per post: two shuffles for both kinds together, and the
    per-post result is already partitioned for the join with the posts.
    """
    acts = _incoming_comment_actors(comments).select(
        F.col("post_owner_id").alias("owner_id"), F.col("post_id").alias("id"),
        F.lit("c").alias("kind"), F.col("from_id").alias("actor"),
    ).unionByName(
        _incoming_like_actors(likes).select(
            F.col("ownerId").alias("owner_id"), F.col("itemId").alias("id"),
            F.lit("l").alias("kind"), F.col("likerId").alias("actor"),
        )
    )
    per_actor = acts.groupBy("owner_id", "id", "kind", "actor").agg(F.count(F.lit(1)).alias("n"))
    per_post = per_actor.groupBy("owner_id", "id").agg(
        F.sum(F.when(F.col("kind") == "c", F.col("n")).otherwise(0)).cast("bigint").alias("incoming_comments"),
        F.sum(F.when(F.col("kind") == "l", F.col("n")).otherwise(0)).cast("bigint").alias("incoming_likes"),
        F.count_if(F.col("kind") == "c").alias("commenters"),
        F.count_if(F.col("kind") == "l").alias("likers"),
    )
    return (
        _posts(posts)
        .join(per_post, ["owner_id", "id"], "left")
        .select(
            "owner_id", "id",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("incoming_comments", "incoming_likes", "commenters", "likers")],
        )
    )


POST_ENGAGEMENT_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT owner_id, id FROM wall_posts),
     c AS (SELECT post_owner_id, post_id, count(*) AS n, count(DISTINCT from_id) AS d FROM wall_comments
           WHERE id IS NOT NULL AND from_id IS NOT NULL AND from_id <> post_owner_id GROUP BY 1, 2),
     l AS (SELECT ownerId, itemId, count(*) AS n, count(DISTINCT likerId) AS d FROM wall_likes
           WHERE key IS NOT NULL AND likerId <> ownerId GROUP BY 1, 2)
SELECT p.owner_id, p.id, coalesce(c.n, 0) AS incoming_comments, coalesce(l.n, 0) AS incoming_likes,
       coalesce(c.d, 0) AS commenters, coalesce(l.d, 0) AS likers
FROM p LEFT JOIN c ON c.post_owner_id = p.owner_id AND c.post_id = p.id
       LEFT JOIN l ON l.ownerId = p.owner_id AND l.itemId = p.id
"""


def most_liked_posts_per_owner(likes: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` items with most incoming likes on each wall (ties: smaller itemId).

    Spark evaluates ``row_number() <= k`` with a partial per-task limit
    before the shuffle, so even a wall with millions of items sends at most
    ``k`` rows per task to the final ranking.
    """
    per_item = incoming_likes_per_item(likes).where(F.col("incoming_likes") >= 1)
    w = Window.partitionBy("ownerId").orderBy(F.desc("incoming_likes"), F.asc("itemId"))
    return (
        per_item.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("ownerId", "rank", "itemId", "incoming_likes")
    )


MOST_LIKED_POSTS_PER_OWNER_SQL = f"""
WITH p AS ({INCOMING_LIKES_PER_ITEM_SQL}),
     r AS (SELECT ownerId, itemId, incoming_likes,
                  row_number() OVER (PARTITION BY ownerId ORDER BY incoming_likes DESC, itemId ASC) AS rank
           FROM p WHERE incoming_likes >= 1)
SELECT ownerId, CAST(rank AS INTEGER) AS rank, itemId, incoming_likes FROM r WHERE rank <= 3
"""


def _engaging_actors(comments: DataFrame, likes: DataFrame) -> DataFrame:
    return (
        wall_actions(comments, likes)
        .where((F.col("actor") > 0) & (F.col("actor") != F.col("owner")))
        .select("owner", "actor")
    )


def engaged_users_per_owner(comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Distinct other users who commented on or liked each wall."""
    return (
        _engaging_actors(comments, likes)
        .distinct()
        .groupBy(F.col("owner").alias("owner_id"))
        .agg(F.count(F.lit(1)).alias("engaged_users"))
    )


ENGAGED_USERS_PER_OWNER_SQL = f"""
SELECT owner AS owner_id, count(DISTINCT actor) AS engaged_users
FROM ({_ACTIONS_SQL}) a WHERE actor > 0 AND actor <> owner GROUP BY owner
"""


def approx_engaged_users_per_owner(comments: DataFrame, likes: DataFrame, log_registers: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct engaged users per wall.

    Sketches are built per task and merged, so no (owner, actor) pairs are
    shuffled. A small wall's sketch lists its users and grows to a few kilobytes
    only as they become many; 2**12 registers give a relative standard deviation
    under 2%.
    """
    return (
        _engaging_actors(comments, likes)
        .groupBy(F.col("owner").alias("owner_id"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("actor", F.lit(log_registers))).alias("engaged_users_estimate"))
    )


def approx_incoming_likes_quantiles(likes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-item incoming likes per wall."""
    per_item = incoming_likes_per_item(likes)
    q = F.percentile_approx("incoming_likes", [0.5, 0.9], accuracy)
    return (
        per_item.groupBy("ownerId")
        .agg(F.count(F.lit(1)).alias("items"), q.alias("q"))
        .select("ownerId", "items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def incoming_likes_over_all_posts(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per wall owner: posts, mean and max incoming likes with unliked posts as zero."""
    per_item = _incoming_like_actors(likes).groupBy(
        F.col("ownerId").alias("owner_id"), F.col("itemId").alias("id")
    ).agg(F.count(F.lit(1)).alias("n"))
    filled = _posts(posts).join(per_item, ["owner_id", "id"], "left").select(
        "owner_id", F.coalesce("n", F.lit(0)).alias("n")
    )
    return filled.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("n").alias("incoming_likes_mean"),
        F.max("n").cast("bigint").alias("incoming_likes_max"),
    )


INCOMING_LIKES_OVER_ALL_POSTS_SQL = """
WITH p AS (SELECT DISTINCT owner_id, id FROM wall_posts),
     l AS (SELECT ownerId, itemId, count(*) AS n FROM wall_likes
           WHERE key IS NOT NULL AND likerId <> ownerId GROUP BY 1, 2)
SELECT p.owner_id, count(*) AS posts, avg(coalesce(l.n, 0)) AS incoming_likes_mean,
       max(coalesce(l.n, 0)) AS incoming_likes_max
FROM p LEFT JOIN l ON l.ownerId = p.owner_id AND l.itemId = p.id GROUP BY p.owner_id
"""


