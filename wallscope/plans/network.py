"""Contact lists, profiles and the friendship / follower graphs.

Contact ids arrive as strings and are parsed to BIGINT first; every plan
works on typed (and, where the result counts distinct contacts, distinct)
edges so repeated crawl rows never inflate a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.sources.storage import store
from wallscope.functions.ids import parse_id, sql_parse_id
from wallscope.operators.contacts import FOLLOWER, FRIEND, USER_EDGES_SQL, both_relations, contact_set, parsed_edges, user_edges
from wallscope.operators.graph import communities, connected_components, pagerank


def user_network_counts(followers: DataFrame, friends: DataFrame, subs: DataFrame) -> DataFrame:
    """Follower-list rows, friend-list rows and subscriptions per user; users with all three.

    The three tables are stacked and aggregated once by parsed id: one
    shuffle and no joins.
    """
    def tagged(df: DataFrame, column: str, a: int, b: int, c: int) -> DataFrame:
        return df.select(
            parse_id(column).alias("from_id"), F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")
        )

    stacked = (
        tagged(followers, "profile", 1, 0, 0)
        .unionByName(tagged(friends, "profile", 0, 1, 0))
        .unionByName(tagged(subs, "user", 0, 0, 1))
        .where(F.col("from_id").isNotNull())
    )
    counts = stacked.groupBy("from_id").agg(
        F.sum("a").cast("bigint").alias("all_followers_count"),
        F.sum("b").cast("bigint").alias("all_friends_count"),
        F.sum("c").cast("bigint").alias("all_groups_count"),
    )
    return counts.where(
        (F.col("all_followers_count") > 0) & (F.col("all_friends_count") > 0) & (F.col("all_groups_count") > 0)
    )


USER_NETWORK_COUNTS_SQL = f"""
WITH a AS (SELECT {sql_parse_id('profile')} AS id, count(*) AS n FROM followers GROUP BY 1),
     b AS (SELECT {sql_parse_id('profile')} AS id, count(*) AS n FROM friends GROUP BY 1),
     c AS (SELECT {sql_parse_id('"user"')} AS id, count(*) AS n FROM group_subs GROUP BY 1)
SELECT a.id AS from_id, a.n AS all_followers_count, b.n AS all_friends_count, c.n AS all_groups_count
FROM a JOIN b ON a.id = b.id JOIN c ON a.id = c.id
"""


def friend_edges_by_owner_status(friends: DataFrame, friend_profiles: DataFrame) -> DataFrame:
    """Friend-list rows joined to the list owner's profile rows, split by ``deactivated``.

    The column names are kept for existing consumers although they read the
    other way round: ``act_friends`` counts pairs whose profile row has a
    non-NULL ``deactivated``; ``deact_friends`` the others.
    Both sides are reduced to per-id counts first, so the join multiplies
    counts rather than rows.
    """
    edges = (
        friends.select(parse_id("profile").alias("from_id"))
        .where(F.col("from_id").isNotNull())
        .groupBy("from_id")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    profiles = friend_profiles.groupBy(F.col("id").alias("from_id")).agg(
        F.count_if(F.col("deactivated").isNotNull()).alias("flagged"),
        F.count_if(F.col("deactivated").isNull()).alias("unflagged"),
    )
    return (
        edges.join(profiles, "from_id")
        .select(
            "from_id",
            (F.col("edges") * F.col("flagged")).alias("act_friends"),
            (F.col("edges") * F.col("unflagged")).alias("deact_friends"),
        )
        .where((F.col("act_friends") > 0) & (F.col("deact_friends") > 0))
    )


FRIEND_EDGES_BY_OWNER_STATUS_SQL = f"""
WITH j AS (SELECT {sql_parse_id('f.profile')} AS from_id, p.deactivated
           FROM friends f JOIN friend_profiles p ON p.id = {sql_parse_id('f.profile')})
SELECT from_id, count(*) FILTER (WHERE deactivated IS NOT NULL) AS act_friends,
       count(*) FILTER (WHERE deactivated IS NULL) AS deact_friends
FROM j GROUP BY from_id
HAVING count(*) FILTER (WHERE deactivated IS NOT NULL) > 0 AND count(*) FILTER (WHERE deactivated IS NULL) > 0
"""


def profile_rows(friend_profiles: DataFrame, follower_profiles: DataFrame) -> DataFrame:
    """``(id, deactivated)`` rows of both profile tables."""
    return friend_profiles.select("id", "deactivated").unionByName(
        follower_profiles.select("id", "deactivated")
    )


def profile_status_resolved(friend_profiles: DataFrame, follower_profiles: DataFrame) -> DataFrame:
    """One status per profiled user, flagging users whose rows disagree."""
    return (
        profile_rows(friend_profiles, follower_profiles)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.col("deactivated").isNotNull()).alias("is_deactivated"),
            (
                F.count_distinct("deactivated")
                + F.max(F.col("deactivated").isNull().cast("int"))
            ).alias("values"),
        )
        .select("id", "rows", "is_deactivated", (F.col("values") > 1).alias("conflicting"))
    )


PROFILE_STATUS_RESOLVED_SQL = """
WITH p AS (SELECT id, deactivated FROM friend_profiles UNION ALL SELECT id, deactivated FROM follower_profiles)
SELECT id, count(*) AS rows, bool_or(deactivated IS NOT NULL) AS is_deactivated,
       (count(DISTINCT deactivated) + max(CASE WHEN deactivated IS NULL THEN 1 ELSE 0 END)) > 1 AS conflicting
FROM p GROUP BY id
"""


def deactivated_contacts(
    friends: DataFrame, followers: DataFrame, friend_profiles: DataFrame, follower_profiles: DataFrame
) -> DataFrame:
    """Distinct friends / followers per user that are active, deactivated or unknown."""
    status = profile_rows(friend_profiles, follower_profiles).groupBy(
        F.col("id").alias("contact")
    ).agg(F.max(F.col("deactivated").isNotNull()).alias("flagged"))
    # Stored first, so that both sides of the join come straight from a shuffle and
    # adaptive execution splits the partition of a contact that is on many lists.
    status = store(status, "contact-status")
    edges = contact_set(friends, followers)
    return (
        edges.join(status, "contact", "left")
        .groupBy(F.col("owner").alias("from_id"), "relation")
        .agg(
            F.count_if(~F.col("flagged")).alias("active"),
            F.count_if(F.col("flagged")).alias("deactivated"),
            F.count_if(F.col("flagged").isNull()).alias("unknown"),
        )
    )


_CONTACTS_SQL = f"""
SELECT DISTINCT {sql_parse_id('profile')} AS owner, {sql_parse_id('follower')} AS contact, 'friend' AS relation FROM friends
WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0
UNION
SELECT DISTINCT {sql_parse_id('profile')}, {sql_parse_id('follower')}, 'follower' FROM followers
WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0
"""

DEACTIVATED_CONTACTS_SQL = f"""
WITH c AS ({_CONTACTS_SQL}),
     s AS (SELECT id, bool_or(deactivated IS NOT NULL) AS flagged FROM
           (SELECT id, deactivated FROM friend_profiles UNION ALL SELECT id, deactivated FROM follower_profiles) GROUP BY id)
SELECT c.owner AS from_id, c.relation, count(*) FILTER (WHERE s.flagged = false) AS active,
       count(*) FILTER (WHERE s.flagged) AS deactivated, count(*) FILTER (WHERE s.flagged IS NULL) AS unknown
FROM c LEFT JOIN s ON s.id = c.contact GROUP BY c.owner, c.relation
"""


def normalize_contact_edges(friends: DataFrame, followers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, collapsed contact edges and a quarantine of rows whose ids do not parse.

    Returns ``(typed, quarantine)``. ``typed`` has one row per distinct valid
    ``(profile_id, contact_id, relation)`` with the number of raw copies.
    ``quarantine`` keeps the raw strings and relation of every invalid row.
    """
    def raw(df: DataFrame, relation: str) -> DataFrame:
        return df.select(
            "profile", "follower",
            parse_id("profile").alias("profile_id"),
            parse_id("follower").alias("contact_id"),
            F.lit(relation).alias("relation"),
        )

    rows = raw(friends, FRIEND).unionByName(raw(followers, FOLLOWER))
    valid = F.coalesce((F.col("profile_id") > 0) & (F.col("contact_id") > 0), F.lit(False))
    typed = rows.where(valid).groupBy("profile_id", "contact_id", "relation").agg(
        F.count(F.lit(1)).alias("copies")
    )
    quarantine = rows.where(~valid).select("profile", "follower", "relation")
    return typed, quarantine


CONTACT_EDGES_NORMALIZED_SQL = f"""
WITH r AS (SELECT {sql_parse_id('profile')} AS profile_id, {sql_parse_id('follower')} AS contact_id, 'friend' AS relation FROM friends
           UNION ALL
           SELECT {sql_parse_id('profile')}, {sql_parse_id('follower')}, 'follower' FROM followers)
SELECT profile_id, contact_id, relation, count(*) AS copies FROM r
WHERE profile_id > 0 AND contact_id > 0 GROUP BY ALL
"""


def _distinct_counts(rows: DataFrame, key: str, other: str, out_key: str) -> DataFrame:
    """Per ``key`` > 0: distinct positive ``other`` ids per relation, zero-filled."""
    kept = (
        rows.where(F.col(key) > 0)
        .select(
            F.col(key).alias(out_key),
            "relation",
            F.when(F.col(other) > 0, F.col(other)).alias("other"),
        )
        .distinct()
    )
    return kept.groupBy(out_key).agg(
        F.count_if((F.col("relation") == FRIEND) & F.col("other").isNotNull()).alias("friends"),
        F.count_if((F.col("relation") == FOLLOWER) & F.col("other").isNotNull()).alias("followers"),
    )


def contact_list_sizes(friends: DataFrame, followers: DataFrame) -> DataFrame:
    """Distinct friends and followers per listed user, zero-filled."""
    return _distinct_counts(both_relations(friends, followers), "profile_id", "contact_id", "user_id")


CONTACT_LIST_SIZES_SQL = f"""
WITH r AS (SELECT {sql_parse_id('profile')} AS p, {sql_parse_id('follower')} AS c, 'friend' AS relation FROM friends
           UNION ALL SELECT {sql_parse_id('profile')}, {sql_parse_id('follower')}, 'follower' FROM followers)
SELECT p AS user_id, count(DISTINCT c) FILTER (WHERE relation = 'friend' AND c > 0) AS friends,
       count(DISTINCT c) FILTER (WHERE relation = 'follower' AND c > 0) AS followers
FROM r WHERE p > 0 GROUP BY p
"""


def contact_in_degrees(friends: DataFrame, followers: DataFrame) -> DataFrame:
    """In how many distinct users' friend and follower lists each user appears."""
    return _distinct_counts(
        both_relations(friends, followers), "contact_id", "profile_id", "user_id"
    ).select(
        "user_id",
        F.col("friends").alias("in_friend_lists"),
        F.col("followers").alias("in_follower_lists"),
    )


CONTACT_IN_DEGREES_SQL = f"""
WITH r AS (SELECT {sql_parse_id('profile')} AS p, {sql_parse_id('follower')} AS c, 'friend' AS relation FROM friends
           UNION ALL SELECT {sql_parse_id('profile')}, {sql_parse_id('follower')}, 'follower' FROM followers)
SELECT c AS user_id, count(DISTINCT p) FILTER (WHERE relation = 'friend' AND p > 0) AS in_friend_lists,
       count(DISTINCT p) FILTER (WHERE relation = 'follower' AND p > 0) AS in_follower_lists
FROM r WHERE c > 0 GROUP BY c
"""


def mutual_friend_pairs(friends: DataFrame) -> DataFrame:
    """Pairs of users who list each other as friends (``user_a < user_b``)."""
    e = user_edges(friends)
    forward = e.where(F.col("a") < F.col("b"))
    backward = e.where(F.col("a") > F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"))
    return forward.join(backward, ["a", "b"], "left_semi").select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b")
    )


MUTUAL_FRIEND_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT {sql_parse_id('profile')} AS a, {sql_parse_id('follower')} AS b FROM friends
           WHERE {sql_parse_id('profile')} > 0 AND {sql_parse_id('follower')} > 0
             AND {sql_parse_id('profile')} <> {sql_parse_id('follower')})
SELECT e1.a AS user_a, e1.b AS user_b FROM e e1 JOIN e e2 ON e1.a = e2.b AND e1.b = e2.a WHERE e1.a < e1.b
"""


def friend_graph_components(friends: DataFrame) -> DataFrame:
    """Connected components of the undirected friendship graph, labelled by smallest id."""
    return connected_components(user_edges(friends)).select(
        F.col("vertex").alias("user_id"), F.col("component").alias("component_id")
    )


def follower_influence_rank(followers: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of users in the follower graph (edge follower -> followed)."""
    edges = (
        parsed_edges(followers, FOLLOWER)
        .where((F.col("profile_id") > 0) & (F.col("contact_id") > 0))
        .select(F.col("contact_id").alias("src"), F.col("profile_id").alias("dst"))
    )
    return pagerank(edges, damping=damping).select(
        F.col("vertex").alias("user_id"), "rank"
    )


def friend_communities(friends: DataFrame) -> DataFrame:
    """Communities of the undirected friendship graph, labelled by smallest id.

    Users in a community are friends with each other more often than their
    numbers of friends would suggest. Users without friends are in none.
    """
    return communities(user_edges(friends)).select(
        F.col("vertex").alias("user_id"), F.col("community").alias("community_id")
    )


def contact_reciprocity(friends: DataFrame) -> DataFrame:
    """Per user, how many listed friends list the user back.

    Both directions of a pair meet in one aggregation by (smaller id, larger id),
    so nothing is joined and a user on many lists is no hot key.
    """
    pairs = (
        user_edges(friends)
        .groupBy(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
        .agg(F.bool_or(F.col("a") < F.col("b")).alias("lo_lists"), F.bool_or(F.col("a") > F.col("b")).alias("hi_lists"))
    )
    listing = F.array(F.when(F.col("lo_lists"), F.col("lo")), F.when(F.col("hi_lists"), F.col("hi")))
    return (
        pairs.select(F.explode(listing).alias("user_id"), (F.col("lo_lists") & F.col("hi_lists")).alias("mutual"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("listed_friends"), F.count_if("mutual").alias("mutual_friends"))
        .withColumn("reciprocity", F.col("mutual_friends") / F.col("listed_friends"))
    )


CONTACT_RECIPROCITY_SQL = f"""
WITH e AS ({USER_EDGES_SQL})
SELECT e.a AS user_id, count(*) AS listed_friends, count(r.a) AS mutual_friends, count(r.a) / count(*) AS reciprocity
FROM e LEFT JOIN e r ON r.a = e.b AND r.b = e.a GROUP BY e.a
"""
