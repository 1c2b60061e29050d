"""Runnable queries: each takes a session and the folder holding the input
tables, and returns the result as a DataFrame.

These are thin adapters from table locations to the pure plans in
``wallscope.plans``. The few queries whose definition involves a written
intermediate (a per-item table read back by the next step, or a job that
writes several tables) write it under the session's shared checkpoint
folder in a fresh sub-folder per run. Jobs whose written tables are their
purpose put them in the folder that ``spark.wallscope.output.dir`` names, if set.
"""

from __future__ import annotations

import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wallscope.plans import (activity, audience, cascades, circles, crawl, emoji, engagement, features, groups,
                             interactions, network, report, suggestions)
from wallscope.sources.storage import discard, fresh_dir, output_dir, reload_table, store, write_new_table
from wallscope.sources.tables import Tables

def write_checked(checked: tuple[DataFrame, DataFrame], out: str) -> DataFrame:
    """Write accepted and rejected rows to ``out/typed`` and ``out/quarantine``; return the accepted ones as written."""
    typed, rejected = checked
    write_new_table(typed, f"{out}/typed")
    write_new_table(rejected, f"{out}/quarantine")
    return reload_table(typed.sparkSession, f"{out}/typed")


# --- activity ----------------------------------------------------------------


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.plans import arrival

    t = Tables(spark, root)
    return arrival.late_row_report(t.posts, t.comments)


def user_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.user_activity_counts(t.posts, t.comments, t.likes)


def profile_media_counters(spark: SparkSession, root: str) -> DataFrame:
    return activity.profile_media_counters(Tables(spark, root).follower_profiles)


def posts_per_author(spark: SparkSession, root: str) -> DataFrame:
    return activity.posts_per_author(Tables(spark, root).posts)


def user_authored_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.user_authored_activity(t.posts, t.comments, t.likes)


def geo_tagged_posts(spark: SparkSession, root: str) -> DataFrame:
    return activity.geo_tagged_posts(Tables(spark, root).posts)


def incoming_wall_posts(spark: SparkSession, root: str) -> DataFrame:
    return activity.incoming_wall_posts(Tables(spark, root).posts)


def comments_made_per_user(spark: SparkSession, root: str) -> DataFrame:
    return activity.comments_made_per_user(Tables(spark, root).comments)


def likes_given_per_user(spark: SparkSession, root: str) -> DataFrame:
    return activity.likes_given_per_user(Tables(spark, root).likes)


def self_engagement_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.self_engagement_counts(t.comments, t.likes)


def duplicate_activity_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.duplicate_activity_rows(t.posts, t.comments, t.likes)


# --- emoji -------------------------------------------------------------------


def emoji_occurrences(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.emoji_occurrences(t.posts, t.comments)


def emoji_occurrence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.emoji_occurrence_sentiment(t.posts, t.comments, t.lexicon)


def emoji_scores_per_text(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.emoji_scores_per_text(t.posts, t.comments, t.lexicon)


def emoji_sentiment_by_user(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.emoji_sentiment_by_user(t.posts, t.comments, t.lexicon)


def emoji_totals_by_user(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.emoji_totals_by_user(t.posts, t.comments, t.lexicon)


def emoji_lexicon_checked(spark: SparkSession, root: str) -> DataFrame:
    checked = emoji.check_lexicon(Tables(spark, root).lexicon)
    return write_checked(checked, output_dir(spark, "emoji_lexicon_checked"))


def emoji_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.emoji_usage_counts(t.posts, t.comments, t.lexicon)


def incoming_comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.incoming_comment_sentiment(t.comments, t.lexicon)


def unlisted_emoji_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.unlisted_emoji_counts(t.posts, t.comments, t.lexicon)


def user_emoji_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.user_emoji_trend(t.posts, t.comments, t.lexicon)


def approx_top_emoji(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emoji.approx_top_emoji(t.posts, t.comments)


# --- engagement --------------------------------------------------------------


def incoming_comments_per_post(spark: SparkSession, root: str) -> DataFrame:
    return engagement.incoming_comments_per_post(Tables(spark, root).comments)


def incoming_comments_stats(spark: SparkSession, root: str) -> DataFrame:
    return engagement.incoming_comments_stats(Tables(spark, root).comments)


def incoming_likes_per_item(spark: SparkSession, root: str) -> DataFrame:
    return engagement.incoming_likes_per_item(Tables(spark, root).likes)


def incoming_likes_stats_from(spark: SparkSession, root: str, per_item_path: str) -> DataFrame:
    """Write the per-item table to ``per_item_path``, then summarise what was written."""
    write_new_table(incoming_likes_per_item(spark, root), per_item_path)
    return engagement.incoming_likes_stats(reload_table(spark, per_item_path))


def incoming_likes_stats(spark: SparkSession, root: str) -> DataFrame:
    return incoming_likes_stats_from(spark, root, fresh_dir(spark, "incoming_likes_per_item"))


def friend_comment_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.friend_comment_stats(t.friends, t.comments)


def friend_like_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.friend_like_stats(t.friends, t.likes)


def follower_comment_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.follower_comment_stats(t.followers, t.comments)


def follower_like_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.follower_like_stats(t.followers, t.likes)


def contact_engagement_per_post(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.contact_engagement_per_post(t.friends, t.followers, t.comments, t.likes)


def contact_engagement_per_user(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.contact_engagement_per_user(t.friends, t.followers, t.comments, t.likes)


def contact_engagement_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.contact_engagement_share(t.friends, t.followers, t.comments, t.likes)


def post_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.post_engagement_summary(t.posts, t.comments, t.likes)


def most_liked_posts_per_owner(spark: SparkSession, root: str) -> DataFrame:
    return engagement.most_liked_posts_per_owner(Tables(spark, root).likes)


def engaged_users_per_owner(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.engaged_users_per_owner(t.comments, t.likes)


def approx_engaged_users_per_owner(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.approx_engaged_users_per_owner(t.comments, t.likes)


def approx_incoming_likes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return engagement.approx_incoming_likes_quantiles(Tables(spark, root).likes)


def incoming_likes_over_all_posts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return engagement.incoming_likes_over_all_posts(t.posts, t.likes)


# --- groups ------------------------------------------------------------------


def group_openness_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.group_openness_counts(t.group_subs, t.group_profiles)


def group_privacy_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.group_privacy_counts(t.group_subs, t.group_profiles)


def reposts_subscribed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.reposts_subscribed(t.posts, t.group_subs)


def reposts_unsubscribed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.reposts_unsubscribed(t.posts, t.group_subs)


def repost_subscription_split_into(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the repost job as a whole, writing under ``out``.

    Posts and subscriptions are read once into a per-author table
    (``out/split``); the subscribed and unsubscribed results are derived from
    that written table and written as ``out/reposts_subscribed`` and
    ``out/reposts_unsubscribed``. Returns the combined per-author view.
    """
    t = Tables(spark, root)
    write_new_table(groups.repost_split(t.posts, t.group_subs), f"{out}/split")
    split = reload_table(spark, f"{out}/split")
    write_new_table(groups.reposts_subscribed_from_split(split), f"{out}/reposts_subscribed")
    write_new_table(groups.reposts_unsubscribed_from_split(split), f"{out}/reposts_unsubscribed")
    return split.select("from_id", "subscribed", "unsubscribed")


def repost_subscription_split(spark: SparkSession, root: str) -> DataFrame:
    return repost_subscription_split_into(spark, root, fresh_dir(spark, "repost_subscription_split"))


def repost_sources_per_user(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.repost_sources_per_user(t.posts, t.group_subs)


def group_subs_normalized(spark: SparkSession, root: str) -> DataFrame:
    checked = groups.normalize_group_subs(Tables(spark, root).group_subs)
    return write_checked(checked, output_dir(spark, "group_subs_normalized"))


def group_subscriber_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.group_subscriber_counts(t.group_subs, t.group_profiles)


def group_repost_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.group_repost_counts(t.posts, t.group_subs)


def unknown_group_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.unknown_group_subscriptions(t.group_subs, t.group_profiles)


# --- network -----------------------------------------------------------------


def user_network_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.user_network_counts(t.followers, t.friends, t.group_subs)


def friend_edges_by_owner_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.friend_edges_by_owner_status(t.friends, t.friend_profiles)


def deactivated_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.deactivated_contacts(t.friends, t.followers, t.friend_profiles, t.follower_profiles)


def contact_edges_normalized(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    checked = network.normalize_contact_edges(t.friends, t.followers)
    return write_checked(checked, output_dir(spark, "contact_edges_normalized"))


def profile_status_resolved(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.profile_status_resolved(t.friend_profiles, t.follower_profiles)


def contact_list_sizes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.contact_list_sizes(t.friends, t.followers)


def contact_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return network.contact_in_degrees(t.friends, t.followers)


def mutual_friend_pairs(spark: SparkSession, root: str) -> DataFrame:
    return network.mutual_friend_pairs(Tables(spark, root).friends)


def friend_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return network.friend_graph_components(Tables(spark, root).friends)


def follower_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    return network.follower_influence_rank(Tables(spark, root).followers)


def contact_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    return network.contact_reciprocity(Tables(spark, root).friends)


def friend_communities(spark: SparkSession, root: str) -> DataFrame:
    return network.friend_communities(Tables(spark, root).friends)


def friend_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.friend_suggestions(Tables(spark, root).friends)


def group_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return suggestions.group_suggestions(t.friends, t.group_subs)


# --- interactions and crawling -------------------------------------------------


def user_interaction_graph(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return interactions.user_interaction_graph(t.posts, t.comments, t.likes, t.friends, t.followers)


def comment_response_delay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return interactions.comment_response_delay(t.posts, t.comments)


def monthly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.monthly_user_retention(t.posts, t.comments)


def recrawl_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return crawl.recrawl_backlog(
        t.posts, t.comments, t.likes, t.friends, t.followers,
        t.group_subs, t.group_profiles, t.friend_profiles, t.follower_profiles,
    )


# --- combined ----------------------------------------------------------------


def user_features(t: Tables) -> DataFrame:
    """One row of features per user, not yet written."""
    return features.user_feature_table(
        t.posts, t.comments, t.likes, t.friends, t.followers, t.group_subs, t.group_profiles, t.lexicon
    )


def user_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table and return it as written."""
    out = output_dir(spark, "user_feature_table")
    write_new_table(user_features(Tables(spark, root)), out)
    return reload_table(spark, out)


# --- the core feature tables, written and resumable --------------------------

MANIFEST_SCHEMA = "table_name STRING, path STRING, rows BIGINT"

# The seventeen core feature tables, in the order they are written.
SOURCE_JOBS = [
    "user_activity_counts",
    "user_network_counts",
    "profile_media_counters",
    "incoming_comments_per_post",
    "incoming_comments_stats",
    "incoming_likes_per_item",
    "incoming_likes_stats",
    "posts_per_author",
    "group_openness_counts",
    "reposts_subscribed",
    "reposts_unsubscribed",
    "friend_edges_by_owner_status",
    "friend_comment_stats",
    "friend_like_stats",
    "follower_comment_stats",
    "follower_like_stats",
    "emoji_sentiment_by_user",
]


def _completed(spark: SparkSession, manifest: str) -> dict[str, tuple[str, int]]:
    """Tables recorded as complete: name -> (path, rows). At most one entry per job."""
    from wallscope.sources.storage import try_read

    done: dict[str, tuple[str, int]] = {}
    m = try_read(spark, f"{manifest}/*", MANIFEST_SCHEMA)
    if m is None:
        return done
    for row in m.orderBy("table_name", "path").collect():
        done.setdefault(row["table_name"], (row["path"], row["rows"]))
    return done


def all_feature_tables_into(
    spark: SparkSession, root: str, out: str, only: list[str] | None = None, parallel: int = 4
) -> DataFrame:
    """Write every core feature table as its own Parquet table under ``out``.

    A table counts as complete once its record is in ``out/_manifest``; the
    record is written (as its own small folder) only after the table's files
    are committed. A rerun skips complete tables and writes the others to new
    attempt folders, so an interrupted write is never read, nothing complete
    is overwritten, and no row is lost or duplicated. Independent tables are
    written by ``parallel`` concurrent Spark jobs; ``incoming_likes_stats``
    starts once the ``incoming_likes_per_item`` table it reads is complete.
    ``only`` limits the run to some jobs.

    Returns one row per completed job: ``table_name`` and ``rows`` written.
    """
    import threading
    import uuid
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import functions as F

    manifest = f"{out}/_manifest"
    done = _completed(spark, manifest)
    lock = threading.Lock()

    def write(name: str) -> None:
        if name == "incoming_likes_stats":
            with lock:
                per_item = done.get("incoming_likes_per_item")
            if per_item is None:
                raise RuntimeError("incoming_likes_stats needs the written incoming_likes_per_item table")
            result = engagement.incoming_likes_stats(reload_table(spark, per_item[0]))
        elif name in from_split:
            result = from_split[name](split)
        else:
            result = CORE_TABLE_QUERIES[name](spark, root)
        run = uuid.uuid4().hex
        path = f"{out}/{name}/attempt-{run}"
        write_new_table(result, path)
        # Counting the committed files reads only Parquet footers.
        rows = reload_table(spark, path).count()
        record = spark.createDataFrame([(name, path, rows)], MANIFEST_SCHEMA).coalesce(1)
        write_new_table(record, f"{manifest}/{name}-{run}")
        with lock:
            done[name] = (path, rows)

    todo = [n for n in SOURCE_JOBS if n not in done and (only is None or n in only)]
    first = [n for n in todo if n != "incoming_likes_stats"]
    # Both repost tables come from one join of posts and subscriptions.
    from_split = {
        "reposts_subscribed": groups.reposts_subscribed_from_split,
        "reposts_unsubscribed": groups.reposts_unsubscribed_from_split,
    }
    split = None
    if any(n in from_split for n in todo):
        t = Tables(spark, root)
        split = store(groups.repost_split(t.posts, t.group_subs), "repost_split")
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(write, n) for n in first]:
            future.result()
    if split is not None:
        discard(split)
    if "incoming_likes_stats" in todo:
        write("incoming_likes_stats")
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{manifest}/*")
        .groupBy("table_name")
        .agg(F.min_by("rows", "path").alias("rows"))
    )


# The queries behind the core feature tables. incoming_likes_stats is read from
# the written per-item table instead, and the repost tables share one join.
CORE_TABLE_QUERIES = {
    "user_activity_counts": user_activity_counts,
    "user_network_counts": user_network_counts,
    "profile_media_counters": profile_media_counters,
    "incoming_comments_per_post": incoming_comments_per_post,
    "incoming_comments_stats": incoming_comments_stats,
    "incoming_likes_per_item": incoming_likes_per_item,
    "posts_per_author": posts_per_author,
    "group_openness_counts": group_openness_counts,
    "friend_edges_by_owner_status": friend_edges_by_owner_status,
    "friend_comment_stats": friend_comment_stats,
    "friend_like_stats": friend_like_stats,
    "follower_comment_stats": follower_comment_stats,
    "follower_like_stats": follower_like_stats,
    "emoji_sentiment_by_user": emoji_sentiment_by_user,
}


def all_feature_tables(spark: SparkSession, root: str) -> DataFrame:
    return all_feature_tables_into(spark, root, output_dir(spark, "all_feature_tables"))


# --- streams over the table files --------------------------------------------


def _stream_sources(root: str, tables: list[str]):
    from wallscope.streaming.incremental import StreamSources

    return StreamSources.from_table_files(root, tables)


def incoming_likes_stream(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.streaming import incremental

    return incremental.incoming_likes_stream(
        spark, _stream_sources(root, ["wall_likes"]), output_dir(spark, "incoming_likes_stream")
    )


def incoming_comments_stream(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.streaming import incremental

    return incremental.incoming_comments_stream(
        spark, _stream_sources(root, ["wall_comments"]), output_dir(spark, "incoming_comments_stream")
    )


def emoji_sentiment_stream(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.streaming import incremental

    return incremental.emoji_sentiment_stream(
        spark, _stream_sources(root, ["wall_posts", "wall_comments"]), Tables(spark, root).lexicon,
        output_dir(spark, "emoji_sentiment_stream"),
    )


def user_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.streaming import incremental

    return incremental.user_activity_stream(
        spark, _stream_sources(root, ["wall_posts", "wall_comments", "wall_likes"]),
        output_dir(spark, "user_activity_stream"),
    )


def daily_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.streaming import incremental

    return incremental.daily_activity_stream(
        spark, _stream_sources(root, ["wall_posts", "wall_comments"]), output_dir(spark, "daily_activity_stream")
    )


# --- how posts spread ----------------------------------------------------------


def repost_cascades(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cascades.repost_cascades(t.posts, t.feed)


def last_post_before_reaction(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cascades.last_post_before_reaction(t.posts, t.comments)


# --- circles and audiences -----------------------------------------------------


def friend_clustering(spark: SparkSession, root: str) -> DataFrame:
    return circles.friend_clustering(Tables(spark, root).friend_links)


def friend_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    return circles.friend_core_numbers(Tables(spark, root).friend_links)


def follower_reach(spark: SparkSession, root: str) -> DataFrame:
    return circles.follower_reach(Tables(spark, root).followers)


def related_groups(spark: SparkSession, root: str) -> DataFrame:
    return audience.related_groups(Tables(spark, root).group_subs)


def group_audience_cover(spark: SparkSession, root: str) -> DataFrame:
    return audience.group_audience_cover(Tables(spark, root).group_subs)


def activity_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return report.activity_report(t.posts, t.comments, t.friends, t.followers)


# --- the live feed -------------------------------------------------------------


def user_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.streaming import feed

    return feed.user_sessions_stream(spark, _stream_sources(root, ["wall_feed"]), output_dir(spark, "user_sessions_stream"))


def post_answers_stream(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.streaming import feed

    return feed.post_answers_stream(spark, _stream_sources(root, ["wall_feed"]), output_dir(spark, "post_answers_stream"))


def trending_posts_stream(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.streaming import feed

    return feed.trending_posts_stream(spark, _stream_sources(root, ["wall_feed"]), output_dir(spark, "trending_posts_stream"))


def likes_current(spark: SparkSession, root: str) -> DataFrame:
    """The up-to-date likes, as written to the job's output folder.

    With an output folder set, each run writes a table of its own there.
    """
    t = Tables(spark, root)
    out = f"{output_dir(spark, 'likes_current')}/{uuid.uuid4().hex}"
    write_new_table(report.likes_current(t.likes, t.feed), out)
    return reload_table(spark, out)


def user_keywords(spark: SparkSession, root: str) -> DataFrame:
    from wallscope.plans import keywords

    t = Tables(spark, root)
    return keywords.user_keywords(t.posts, t.comments)


#: Session setting: the secret behind the pseudonyms of research copies. Copies made with one secret can be joined.
PSEUDONYM_SECRET = "spark.wallscope.pseudonym.secret"


def research_copy(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy of every input table that names nobody; return its rows and users by table.

    Without a secret set, each copy gets a new one that is kept nowhere.
    """
    from wallscope.plans import research

    secret = spark.conf.get(PSEUDONYM_SECRET, None) or secrets.token_hex(32)
    t, out = Tables(spark, root), output_dir(spark, "research_copy")
    summaries = []
    for table in research.USER_COLUMNS:
        write_new_table(research.research_copy(table, t.read(table), secret), f"{out}/{table}.parquet")
        summaries.append(research.copy_summary(table, reload_table(spark, f"{out}/{table}.parquet")))
    return reduce(DataFrame.unionByName, summaries)


# --- learning ------------------------------------------------------------------

ACTIVITY_FEATURES = ["posts", "original_posts", "reposts", "comments", "likes", "geo_posts", "engaged_users"]
NETWORK_FEATURES = ["friends", "followers", "in_friend_lists", "in_follower_lists", "groups"]
EMOJI_FEATURES = ["emoji_all", "emoji_texts"]


def deactivation_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predict deactivated profiles from activity, network and emoji features.

    Emoji features are occurrence counts, which need no lexicon. Profiles give
    only the label: what a deactivated profile lacks follows from its deactivation.
    """
    from pyspark.sql import functions as F

    from wallscope.plans import models

    t = Tables(spark, root)
    authored = activity.user_authored_activity(t.posts, t.comments, t.likes).withColumnRenamed("from_id", "user_id")
    geo = activity.geo_tagged_posts(t.posts).withColumnRenamed("from_id", "user_id")
    engaged = engagement.engaged_users_per_owner(t.comments, t.likes).withColumnRenamed("owner_id", "user_id")
    lists = network.contact_list_sizes(t.friends, t.followers)
    in_deg = network.contact_in_degrees(t.friends, t.followers)
    subs = groups.parsed_subscriptions(t.group_subs).where(F.col("user_id") > 0).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("groups")
    )
    texts = emoji.wall_texts(t.posts, t.comments).where(F.col("from_id") > 0)
    emoji_use = (
        emoji.tokenized(texts, ["from_id"])
        .groupBy(F.col("from_id").alias("user_id"))
        .agg(
            F.sum(F.size("tokens")).cast("bigint").alias("emoji_all"),
            F.count_if(F.size("tokens") > 0).alias("emoji_texts"),
        )
    )
    columns = ACTIVITY_FEATURES + NETWORK_FEATURES + EMOJI_FEATURES
    status = network.profile_status_resolved(t.friend_profiles, t.follower_profiles)
    dataset = models.deactivation_dataset(
        [authored, geo, engaged, lists, in_deg, subs, emoji_use], status, columns
    )
    return models.deactivation_classifier(dataset, columns)


def user_segment_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Segment users by their per-user feature vectors."""
    from wallscope.plans import models

    return models.user_segment_clusters(user_features(Tables(spark, root)), features.FEATURE_COLUMNS)
