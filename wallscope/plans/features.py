"""The wide per-user feature table that combines the other results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.functions.emoji import emoji_tokens
from wallscope.operators.lexicon import Lexicon
from wallscope.plans import activity, emoji, engagement, groups, network

FEATURE_COLUMNS = [
    "posts", "original_posts", "reposts", "comments", "likes", "geo_posts",
    "friends", "followers", "open_groups", "closed_groups", "engaged_users",
    "emoji_all", "emoji_pos", "emoji_neg", "emoji_other",
]


def authored_features(posts: DataFrame, comments: DataFrame, likes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per user id > 0: what they wrote, their geo-tagged posts and their emoji, in one pass.

    Posts, comments and likes are each read once; texts are tokenised once;
    one aggregation by user produces the columns of user_authored_activity,
    geo_tagged_posts and emoji_totals_by_user together.
    """
    lex = Lexicon(lexicon)
    texts = posts.select(
        F.col("from_id").alias("uid"),
        F.lit(1).alias("p"),
        F.when(F.col("is_reposted"), 1).otherwise(0).alias("r"),
        F.lit(0).alias("c"),
        F.when(F.col("geo").rlike("\\S"), 1).otherwise(0).alias("g"),
        "text",
    ).unionByName(
        comments.select(
            F.col("from_id").alias("uid"),
            F.lit(0).alias("p"),
            F.lit(0).alias("r"),
            F.lit(1).alias("c"),
            F.lit(0).alias("g"),
            "text",
        )
    ).where(F.col("uid") > 0)
    tokens = F.col("tokens")
    scored = (
        texts
        .select("uid", "p", "r", "c", "g", emoji_tokens("text").alias("tokens"))
        .select(
            "uid", "p", "r", "c", "g", F.lit(0).alias("l"),
            F.size(tokens).alias("e_all"), *lex.counts(tokens, prefix="e_"),
        )
    )
    liked = likes.where(F.col("likerId") > 0).select(
        F.col("likerId").alias("uid"),
        *[F.lit(0).alias(c) for c in ("p", "r", "c", "g")],
        F.lit(1).alias("l"),
        *[F.lit(0).alias(c) for c in ("e_all", "e_pos", "e_neu", "e_neg")],
    )
    sums = scored.unionByName(liked).groupBy(F.col("uid").alias("user_id")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("p", "r", "c", "l", "g", "e_all", "e_pos", "e_neg")]
    )
    return sums.select(
        "user_id",
        F.col("p").alias("posts"),
        (F.col("p") - F.col("r")).alias("original_posts"),
        F.col("r").alias("reposts"),
        F.col("c").alias("comments"),
        F.col("l").alias("likes"),
        F.col("g").alias("geo_posts"),
        F.col("e_all").alias("emoji_all"),
        F.col("e_pos").alias("emoji_pos"),
        F.col("e_neg").alias("emoji_neg"),
        (F.col("e_all") - F.col("e_pos") - F.col("e_neg")).alias("emoji_other"),
    )


def user_feature_table(
    posts: DataFrame,
    comments: DataFrame,
    likes: DataFrame,
    friends: DataFrame,
    followers: DataFrame,
    subs: DataFrame,
    group_profiles: DataFrame,
    lexicon: DataFrame,
) -> DataFrame:
    """One zero-filled feature row per user found in any of the component results.

    The components are user_authored_activity, geo_tagged_posts,
    contact_list_sizes, group_privacy_counts, engaged_users_per_owner and
    emoji_totals_by_user. The three that aggregate a user's own writing share
    one pass (:func:`authored_features`). Instead of a chain of full outer
    joins, the per-user results are stacked (each filling only its own
    columns) and summed per user: one shuffle on the user id, with map-side
    partial aggregation.
    """
    parts = [
        authored_features(posts, comments, likes, lexicon),
        network.contact_list_sizes(friends, followers),
        groups.group_privacy_counts(subs, group_profiles).withColumnRenamed("from_id", "user_id"),
        engagement.engaged_users_per_owner(comments, likes).withColumnRenamed("owner_id", "user_id"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (
        stacked.where(F.col("user_id") > 0)
        .groupBy("user_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in FEATURE_COLUMNS])
    )


def _feature_sql() -> str:
    parts = [
        ("user_authored_activity", activity.USER_AUTHORED_ACTIVITY_SQL, "from_id",
         ["posts", "original_posts", "reposts", "comments", "likes"]),
        ("geo_tagged_posts", activity.GEO_TAGGED_POSTS_SQL, "from_id", ["geo_posts"]),
        ("contact_list_sizes", network.CONTACT_LIST_SIZES_SQL, "user_id", ["friends", "followers"]),
        ("group_privacy_counts", groups.GROUP_PRIVACY_COUNTS_SQL, "from_id", ["open_groups", "closed_groups"]),
        ("engaged_users_per_owner", engagement.ENGAGED_USERS_PER_OWNER_SQL, "owner_id", ["engaged_users"]),
        ("emoji_totals_by_user", emoji.EMOJI_TOTALS_BY_USER_SQL, "from_id",
         ["emoji_all", "emoji_pos", "emoji_neg", "emoji_other"]),
    ]
    selects = []
    for _, sql, key, cols in parts:
        values = ", ".join(f"{c} AS {c}" if c in cols else f"0 AS {c}" for c in FEATURE_COLUMNS)
        selects.append(f"SELECT {key} AS user_id, {values} FROM ({sql}) x")
    stacked = "\nUNION ALL\n".join(selects)
    sums = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in FEATURE_COLUMNS)
    return f"SELECT user_id, {sums} FROM ({stacked}) s WHERE user_id > 0 GROUP BY user_id"


# DuckDB statement for the combined table, built from the component statements.
USER_FEATURE_TABLE_SQL = _feature_sql()
