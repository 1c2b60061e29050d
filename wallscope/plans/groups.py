"""Group subscriptions, group privacy and reposts of group posts.

Subscriptions are heavily skewed (a few popular groups hold a large share
of them), so both sides of every subscription-to-profile join are first
reduced: subscriptions to one row per (user, group) with a row count, and
profiles to one row per group with counts per privacy code. The join then
multiplies counts instead of rows, and adaptive execution broadcasts the
profile side when its measured size allows or splits hot partitions when not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.functions.ids import parse_id, sql_parse_id, subscription_key

# --- typed subscriptions ---------------------------------------------------


def parsed_subscriptions(subs: DataFrame) -> DataFrame:
    """Subscriptions with ``user_id`` and signed ``group_ref`` parsed; raw columns kept."""
    return subs.select(
        "key", "user", "group",
        parse_id("user").alias("user_id"),
        parse_id("group").alias("group_ref"),
    )


def _is_valid() -> Column:
    """Whether both ids of a parsed subscription are in range; never NULL."""
    return F.coalesce((F.col("user_id") > 0) & (_group_id("group_ref") > 0), F.lit(False))


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(_is_valid()).withColumn("group_id", _group_id("group_ref"))


def subscribed_groups(subs: DataFrame) -> DataFrame:
    """Distinct ``(user_id, group_id)`` of the subscriptions whose ids parse; group ids are positive."""
    return _valid(parsed_subscriptions(subs)).select("user_id", "group_id").distinct()


def _group_id(ref: str) -> Column:
    """The positive id of a group; NULL for the one number whose positive counterpart is out of range."""
    return F.when(F.col(ref) > F.lit(-(2**63)), F.abs(F.col(ref)))


def normalize_group_subs(subs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split subscriptions into a typed table and a quarantine of bad rows.

    Returns ``(typed, quarantine)``. ``typed`` has one row per valid
    ``(user_id, group_id)`` with the number of raw rows behind it and how
    many of those carry a composite key that is missing or disagrees with
    the raw user and group. ``quarantine`` keeps the raw values of rows whose
    ids do not parse (or are out of range), with a reason.
    """
    parsed = parsed_subscriptions(subs)
    expected_key = F.concat(F.col("user"), F.lit("_"), F.col("group"))
    typed = (
        _valid(parsed)
        .groupBy("user_id", "group_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("key").isNull() | (F.col("key") != expected_key)).alias("bad_keys"),
        )
    )
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("user does not parse"))
        .when(F.col("user_id") <= 0, F.lit("user is not positive"))
        .when(F.col("group_ref").isNull(), F.lit("group does not parse"))
        .when(F.col("group_ref") == 0, F.lit("group is zero"))
        .otherwise(F.lit("group is out of range"))
    )
    quarantine = parsed.where(~_is_valid()).select("key", "user", "group", reason.alias("reason"))
    return typed, quarantine


def group_subs_normalized(subs: DataFrame) -> DataFrame:
    """The typed subscription table of :func:`normalize_group_subs`."""
    return normalize_group_subs(subs)[0]


_VALID_SUBS_SQL = f"""
SELECT "key", "user", "group", {sql_parse_id('"user"')} AS user_id,
       abs({sql_parse_id('"group"')}) AS group_id
FROM group_subs
WHERE {sql_parse_id('"user"')} > 0 AND {sql_parse_id('"group"')} IS NOT NULL AND {sql_parse_id('"group"')} <> 0
"""

GROUP_SUBS_NORMALIZED_SQL = f"""
SELECT user_id, group_id, count(*) AS rows,
       count(*) FILTER (WHERE "key" IS NULL OR "key" <> ("user" || '_' || "group")) AS bad_keys
FROM ({_VALID_SUBS_SQL}) v GROUP BY user_id, group_id
"""


def group_subscriber_counts(subs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per group: distinct subscribers, subscription rows, and whether it has a profile."""
    per_pair = group_subs_normalized(subs)
    per_group = per_pair.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("rows").cast("bigint").alias("rows")
    )
    known = profiles.select(F.col("id").alias("group_id")).distinct().withColumn("has_profile", F.lit(True))
    return per_group.join(known, "group_id", "left").select(
        "group_id", "subscribers", "rows", F.coalesce("has_profile", F.lit(False)).alias("has_profile")
    )


GROUP_SUBSCRIBER_COUNTS_SQL = f"""
SELECT group_id, count(DISTINCT user_id) AS subscribers, count(*) AS rows,
       group_id IN (SELECT id FROM group_profiles WHERE id IS NOT NULL) AS has_profile
FROM ({_VALID_SUBS_SQL}) v GROUP BY group_id
"""


def unknown_group_subscriptions(subs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Subscribed groups without a profile row, with their subscription volume."""
    per_pair = group_subs_normalized(subs)
    per_group = per_pair.groupBy("group_id").agg(
        F.sum("rows").cast("bigint").alias("subscription_rows"),
        F.count(F.lit(1)).alias("subscribers"),
    )
    known = profiles.select(F.col("id").alias("group_id"))
    return per_group.join(known, "group_id", "left_anti")


UNKNOWN_GROUP_SUBSCRIPTIONS_SQL = f"""
SELECT group_id, count(*) AS subscription_rows, count(DISTINCT user_id) AS subscribers
FROM ({_VALID_SUBS_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM group_profiles g WHERE g.id = v.group_id)
GROUP BY group_id
"""

# --- privacy of subscribed groups ------------------------------------------


def _subscription_privacy(subs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per (user, group) joined pair counts by privacy code.

    ``pairs`` counts all joined (subscription row, profile row) pairs,
    ``open`` those with code 0, ``closed1`` code 1 and ``nonzero`` any
    non-NULL code other than 0.
    """
    per_sub = (
        parsed_subscriptions(subs)
        .where(F.col("user_id").isNotNull() & _group_id("group_ref").isNotNull())
        .groupBy("user_id", _group_id("group_ref").alias("group_id"))
        .agg(F.count(F.lit(1)).alias("subs"))
    )
    # Profile rows are joined as they are: both sides then come straight from a
    # shuffle, and adaptive execution splits the partition of a popular group.
    code = F.col("is_closed")
    subs_if = lambda condition: F.when(condition, F.col("subs")).otherwise(F.lit(0))
    return per_sub.join(profiles.select(F.col("id").alias("group_id"), "is_closed"), "group_id").select(
        "user_id", F.col("subs").alias("pairs"), subs_if(code == 0).alias("open"),
        subs_if(code == 1).alias("closed1"), subs_if(code != 0).alias("nonzero"),
    )


def group_openness_counts(subs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Subscriptions to open (code 0) and closed (code 1) groups; users with both only."""
    return (
        _subscription_privacy(subs, profiles)
        .groupBy(F.col("user_id").alias("from_id"))
        .agg(
            F.sum("open").cast("bigint").alias("open_groups_count"),
            F.sum("closed1").cast("bigint").alias("closed_groups_count"),
        )
        .where((F.col("open_groups_count") > 0) & (F.col("closed_groups_count") > 0))
    )


_SUB_PROFILE_PAIRS_SQL = f"""
SELECT {sql_parse_id('"user"')} AS user_id, g.is_closed
FROM group_subs s JOIN group_profiles g ON g.id = abs({sql_parse_id('s."group"')})
"""

GROUP_OPENNESS_COUNTS_SQL = f"""
WITH j AS ({_SUB_PROFILE_PAIRS_SQL}),
     o AS (SELECT user_id, count(*) AS n FROM j WHERE is_closed = 0 GROUP BY user_id),
     c AS (SELECT user_id, count(*) AS n FROM j WHERE is_closed = 1 GROUP BY user_id)
SELECT o.user_id AS from_id, o.n AS open_groups_count, c.n AS closed_groups_count
FROM o JOIN c USING (user_id) WHERE o.user_id IS NOT NULL
"""


def group_privacy_counts(subs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Subscriptions to open and to non-open groups per user, zero-filled."""
    return (
        _subscription_privacy(subs, profiles)
        .where(F.col("user_id") > 0)
        .groupBy(F.col("user_id").alias("from_id"))
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("open").cast("bigint").alias("open_groups"),
            F.sum("nonzero").cast("bigint").alias("closed_groups"),
        )
        .where(F.col("pairs") > 0)
        .drop("pairs")
    )


GROUP_PRIVACY_COUNTS_SQL = f"""
SELECT user_id AS from_id, count(*) FILTER (WHERE is_closed = 0) AS open_groups,
       count(*) FILTER (WHERE is_closed <> 0) AS closed_groups
FROM ({_SUB_PROFILE_PAIRS_SQL}) j WHERE user_id > 0 GROUP BY user_id
"""

# --- reposts of group posts -------------------------------------------------


def group_reposts(posts: DataFrame) -> DataFrame:
    """Reposts of group posts with their ``<author>_<group>`` key."""
    return posts.where(
        F.col("is_reposted") & (F.col("repost_info.orig_owner_id") < 0)
    ).select(
        "from_id",
        F.col("repost_info.orig_owner_id").alias("orig_owner_id"),
        subscription_key("from_id", "repost_info.orig_owner_id").alias("key"),
    )


def _key_matches(posts: DataFrame, subs: DataFrame) -> DataFrame:
    """Each group repost with the number of subscription rows carrying its key.

    Reposts without a key (their author is NULL) match nothing. They stay out of
    the join, where they would all meet in one task.
    """
    keys = subs.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("matches"))
    reposts = group_reposts(posts)
    keyed = reposts.where(F.col("key").isNotNull()).join(keys, "key", "left")
    others = reposts.where(F.col("key").isNull()).withColumn("matches", F.lit(0).cast("bigint"))
    return keyed.unionByName(others).select(
        "from_id", "orig_owner_id", F.coalesce("matches", F.lit(0)).alias("matches")
    )


def repost_split(posts: DataFrame, subs: DataFrame) -> DataFrame:
    """Per author of group reposts (NULL included): matched pairs and unmatched reposts.

    ``subscribed`` counts (repost, subscription row) pairs with equal keys;
    ``unsubscribed`` counts reposts without any such row and a non-NULL
    author; ``unmatched`` counts those reposts including NULL authors.
    One read of each table gives both repost results.
    """
    return _key_matches(posts, subs).groupBy("from_id").agg(
        F.sum("matches").cast("bigint").alias("subscribed"),
        F.count_if((F.col("matches") == 0) & F.col("from_id").isNotNull()).alias("unsubscribed"),
        F.count_if(F.col("matches") == 0).alias("unmatched"),
    )


def reposts_subscribed_from_split(split: DataFrame) -> DataFrame:
    return split.where(F.col("subscribed") > 0).select(
        "from_id", F.col("subscribed").alias("reposts_sub_num")
    )


def reposts_unsubscribed_from_split(split: DataFrame) -> DataFrame:
    return split.where(F.col("unmatched") > 0).select(
        "from_id", F.col("unsubscribed").alias("reposts_sub_num")
    )


def reposts_subscribed(posts: DataFrame, subs: DataFrame) -> DataFrame:
    """Per author, (group repost, subscription row) pairs whose keys are equal."""
    return reposts_subscribed_from_split(repost_split(posts, subs))


def reposts_unsubscribed(posts: DataFrame, subs: DataFrame) -> DataFrame:
    """Per author (NULL included), group reposts whose key matches no subscription."""
    return reposts_unsubscribed_from_split(repost_split(posts, subs))


def repost_subscription_split(posts: DataFrame, subs: DataFrame) -> DataFrame:
    """Combined view: subscribed and unsubscribed repost counts per author."""
    return repost_split(posts, subs).select("from_id", "subscribed", "unsubscribed")


_GROUP_REPOSTS_SQL = """
SELECT from_id, repost_info.orig_owner_id AS orig_owner_id,
       CAST(from_id AS VARCHAR) || '_' || CAST(repost_info.orig_owner_id AS VARCHAR) AS k
FROM wall_posts WHERE is_reposted AND repost_info.orig_owner_id < 0
"""

REPOSTS_SUBSCRIBED_SQL = f"""
SELECT r.from_id, count(*) AS reposts_sub_num
FROM ({_GROUP_REPOSTS_SQL}) r JOIN group_subs s ON s."key" = r.k GROUP BY r.from_id
"""

REPOSTS_UNSUBSCRIBED_SQL = f"""
SELECT r.from_id, count(r.from_id) AS reposts_sub_num
FROM ({_GROUP_REPOSTS_SQL}) r ANTI JOIN group_subs s ON s."key" = r.k GROUP BY r.from_id
"""

REPOST_SUBSCRIPTION_SPLIT_SQL = f"""
WITH r AS ({_GROUP_REPOSTS_SQL}),
     s AS ({REPOSTS_SUBSCRIBED_SQL}),
     u AS ({REPOSTS_UNSUBSCRIBED_SQL}),
     a AS (SELECT DISTINCT from_id FROM r)
SELECT a.from_id, coalesce(s.reposts_sub_num, 0) AS subscribed, coalesce(u.reposts_sub_num, 0) AS unsubscribed
FROM a LEFT JOIN s ON s.from_id IS NOT DISTINCT FROM a.from_id
       LEFT JOIN u ON u.from_id IS NOT DISTINCT FROM a.from_id
"""


def group_repost_counts(posts: DataFrame, subs: DataFrame) -> DataFrame:
    """Per source group: reposts, distinct reposting authors, reposts by subscribed authors."""
    flagged = _key_matches(posts, subs).withColumn("group_id", _group_id("orig_owner_id")).where("group_id is not null")
    per_author = flagged.groupBy("group_id", "from_id").agg(
        F.count(F.lit(1)).alias("reposts"),
        F.count_if(F.col("matches") > 0).alias("subscribed_reposts"),
    )
    return per_author.groupBy("group_id").agg(
        F.sum("reposts").cast("bigint").alias("reposts"),
        F.count("from_id").alias("reposters"),
        F.sum("subscribed_reposts").cast("bigint").alias("subscribed_reposts"),
    )


GROUP_REPOST_COUNTS_SQL = f"""
SELECT -orig_owner_id AS group_id, count(*) AS reposts, count(DISTINCT from_id) AS reposters,
       count(*) FILTER (WHERE k IN (SELECT "key" FROM group_subs WHERE "key" IS NOT NULL)) AS subscribed_reposts
FROM ({_GROUP_REPOSTS_SQL}) r GROUP BY orig_owner_id
"""


def repost_sources_per_user(posts: DataFrame, subs: DataFrame) -> DataFrame:
    """Per reposting user: reposts, distinct source walls and groups, and subscribed-group reposts.

    Reposts are posts with ``is_reposted`` true and a known source owner.
    ``sources`` counts distinct source owners (users or groups),
    ``group_sources`` distinct source groups, and ``subscribed_group_reposts``
    the reposts of a group whose ``<author>_<group>`` key appears in the
    subscriptions. Shows how much of a user's reposting follows their groups.
    """
    keys = subs.where(F.col("key").isNotNull()).select("key").distinct().withColumn("subscribed", F.lit(True))
    reposts = posts.where(
        F.col("is_reposted") & (F.col("from_id") > 0) & F.col("repost_info.orig_owner_id").isNotNull()
    ).select(
        "from_id",
        F.col("repost_info.orig_owner_id").alias("source"),
        subscription_key("from_id", "repost_info.orig_owner_id").alias("key"),
    )
    flagged = reposts.join(keys, "key", "left")
    per_source = flagged.groupBy("from_id", "source").agg(
        F.count(F.lit(1)).alias("reposts"),
        F.count_if(F.col("subscribed").isNotNull() & (F.col("source") < 0)).alias("subscribed"),
    )
    return per_source.groupBy("from_id").agg(
        F.sum("reposts").cast("bigint").alias("reposts"),
        F.count(F.lit(1)).alias("sources"),
        F.count_if(F.col("source") < 0).alias("group_sources"),
        F.sum("subscribed").cast("bigint").alias("subscribed_group_reposts"),
    )


REPOST_SOURCES_PER_USER_SQL = """
WITH r AS (SELECT from_id, repost_info.orig_owner_id AS source,
                  CAST(from_id AS VARCHAR) || '_' || CAST(repost_info.orig_owner_id AS VARCHAR) AS k
           FROM wall_posts WHERE is_reposted AND from_id > 0 AND repost_info.orig_owner_id IS NOT NULL)
SELECT from_id, count(*) AS reposts, count(DISTINCT source) AS sources,
       count(DISTINCT source) FILTER (WHERE source < 0) AS group_sources,
       count(*) FILTER (WHERE source < 0 AND k IN (SELECT "key" FROM group_subs WHERE "key" IS NOT NULL)) AS subscribed_group_reposts
FROM r GROUP BY from_id
"""
