"""Each query's Spark result equals the DuckDB statement that defines it.

Runs on the sf0.01 tables and on the small tables with nulls, repeated
rows and repeated keys.
"""

import pytest

from tests.compare import assert_same_rows, duck_rows
from tests.conftest import duck_for
from wallscope import jobs
from wallscope.plans import (activity, audience, cascades, circles, crawl, emoji, engagement, features, groups,
                             interactions, keywords, network, report, suggestions)
from wallscope.streaming import feed, incremental

CASES = [
    ("trending_posts_stream", jobs.trending_posts_stream, feed.TRENDING_POSTS_SQL),
    ("user_keywords", jobs.user_keywords, keywords.USER_KEYWORDS_SQL),
    ("friend_clustering", jobs.friend_clustering, circles.FRIEND_CLUSTERING_SQL),
    ("related_groups", jobs.related_groups, audience.RELATED_GROUPS_SQL),
    ("activity_report", jobs.activity_report, report.ACTIVITY_REPORT_SQL),
    ("likes_current", jobs.likes_current, report.LIKES_CURRENT_SQL),
    ("user_sessions_stream", jobs.user_sessions_stream, feed.USER_SESSIONS_SQL),
    ("post_answers_stream", jobs.post_answers_stream, feed.POST_ANSWERS_SQL),
    ("repost_cascades", jobs.repost_cascades, cascades.REPOST_CASCADES_SQL),
    ("last_post_before_reaction", jobs.last_post_before_reaction, cascades.LAST_POST_BEFORE_REACTION_SQL),
    ("user_activity_counts", jobs.user_activity_counts, activity.USER_ACTIVITY_COUNTS_SQL),
    ("profile_media_counters", jobs.profile_media_counters, activity.PROFILE_MEDIA_COUNTERS_SQL),
    ("posts_per_author", jobs.posts_per_author, activity.POSTS_PER_AUTHOR_SQL),
    ("user_authored_activity", jobs.user_authored_activity, activity.USER_AUTHORED_ACTIVITY_SQL),
    ("geo_tagged_posts", jobs.geo_tagged_posts, activity.GEO_TAGGED_POSTS_SQL),
    ("incoming_wall_posts", jobs.incoming_wall_posts, activity.INCOMING_WALL_POSTS_SQL),
    ("comments_made_per_user", jobs.comments_made_per_user, activity.COMMENTS_MADE_PER_USER_SQL),
    ("likes_given_per_user", jobs.likes_given_per_user, activity.LIKES_GIVEN_PER_USER_SQL),
    ("self_engagement_counts", jobs.self_engagement_counts, activity.SELF_ENGAGEMENT_COUNTS_SQL),
    ("duplicate_activity_rows", jobs.duplicate_activity_rows, activity.DUPLICATE_ACTIVITY_ROWS_SQL),
    ("emoji_scores_per_text", jobs.emoji_scores_per_text, emoji.EMOJI_SCORES_PER_TEXT_SQL),
    ("emoji_sentiment_by_user", jobs.emoji_sentiment_by_user, emoji.EMOJI_SENTIMENT_BY_USER_SQL),
    ("emoji_totals_by_user", jobs.emoji_totals_by_user, emoji.EMOJI_TOTALS_BY_USER_SQL),
    ("emoji_usage_counts", jobs.emoji_usage_counts, emoji.EMOJI_USAGE_COUNTS_SQL),
    ("incoming_comment_sentiment", jobs.incoming_comment_sentiment, emoji.INCOMING_COMMENT_SENTIMENT_SQL),
    ("unlisted_emoji_counts", jobs.unlisted_emoji_counts, emoji.UNLISTED_EMOJI_COUNTS_SQL),
    ("incoming_comments_per_post", jobs.incoming_comments_per_post, engagement.INCOMING_COMMENTS_PER_POST_SQL),
    ("incoming_comments_stats", jobs.incoming_comments_stats, engagement.INCOMING_COMMENTS_STATS_SQL),
    ("incoming_likes_per_item", jobs.incoming_likes_per_item, engagement.INCOMING_LIKES_PER_ITEM_SQL),
    ("incoming_likes_stats", jobs.incoming_likes_stats, engagement.INCOMING_LIKES_STATS_SQL),
    ("friend_comment_stats", jobs.friend_comment_stats, engagement.FRIEND_COMMENT_STATS_SQL),
    ("friend_like_stats", jobs.friend_like_stats, engagement.FRIEND_LIKE_STATS_SQL),
    ("follower_comment_stats", jobs.follower_comment_stats, engagement.FOLLOWER_COMMENT_STATS_SQL),
    ("follower_like_stats", jobs.follower_like_stats, engagement.FOLLOWER_LIKE_STATS_SQL),
    ("contact_engagement_per_post", jobs.contact_engagement_per_post, engagement.CONTACT_ENGAGEMENT_PER_POST_SQL),
    ("contact_engagement_per_user", jobs.contact_engagement_per_user, engagement.CONTACT_ENGAGEMENT_PER_USER_SQL),
    ("contact_engagement_share", jobs.contact_engagement_share, engagement.CONTACT_ENGAGEMENT_SHARE_SQL),
    ("post_engagement_summary", jobs.post_engagement_summary, engagement.POST_ENGAGEMENT_SUMMARY_SQL),
    ("most_liked_posts_per_owner", jobs.most_liked_posts_per_owner, engagement.MOST_LIKED_POSTS_PER_OWNER_SQL),
    ("engaged_users_per_owner", jobs.engaged_users_per_owner, engagement.ENGAGED_USERS_PER_OWNER_SQL),
    ("incoming_likes_over_all_posts", jobs.incoming_likes_over_all_posts, engagement.INCOMING_LIKES_OVER_ALL_POSTS_SQL),
    ("group_openness_counts", jobs.group_openness_counts, groups.GROUP_OPENNESS_COUNTS_SQL),
    ("group_privacy_counts", jobs.group_privacy_counts, groups.GROUP_PRIVACY_COUNTS_SQL),
    ("reposts_subscribed", jobs.reposts_subscribed, groups.REPOSTS_SUBSCRIBED_SQL),
    ("reposts_unsubscribed", jobs.reposts_unsubscribed, groups.REPOSTS_UNSUBSCRIBED_SQL),
    ("repost_subscription_split", jobs.repost_subscription_split, groups.REPOST_SUBSCRIPTION_SPLIT_SQL),
    ("group_subs_normalized", jobs.group_subs_normalized, groups.GROUP_SUBS_NORMALIZED_SQL),
    ("group_subscriber_counts", jobs.group_subscriber_counts, groups.GROUP_SUBSCRIBER_COUNTS_SQL),
    ("group_repost_counts", jobs.group_repost_counts, groups.GROUP_REPOST_COUNTS_SQL),
    ("unknown_group_subscriptions", jobs.unknown_group_subscriptions, groups.UNKNOWN_GROUP_SUBSCRIPTIONS_SQL),
    ("user_network_counts", jobs.user_network_counts, network.USER_NETWORK_COUNTS_SQL),
    ("friend_edges_by_owner_status", jobs.friend_edges_by_owner_status, network.FRIEND_EDGES_BY_OWNER_STATUS_SQL),
    ("deactivated_contacts", jobs.deactivated_contacts, network.DEACTIVATED_CONTACTS_SQL),
    ("contact_edges_normalized", jobs.contact_edges_normalized, network.CONTACT_EDGES_NORMALIZED_SQL),
    ("profile_status_resolved", jobs.profile_status_resolved, network.PROFILE_STATUS_RESOLVED_SQL),
    ("contact_list_sizes", jobs.contact_list_sizes, network.CONTACT_LIST_SIZES_SQL),
    ("contact_in_degrees", jobs.contact_in_degrees, network.CONTACT_IN_DEGREES_SQL),
    ("mutual_friend_pairs", jobs.mutual_friend_pairs, network.MUTUAL_FRIEND_PAIRS_SQL),
    ("user_feature_table", jobs.user_feature_table, features.USER_FEATURE_TABLE_SQL),
    ("user_emoji_trend", jobs.user_emoji_trend, emoji.USER_EMOJI_TREND_SQL),
    ("emoji_occurrences", jobs.emoji_occurrences, emoji.EMOJI_OCCURRENCES_SQL),
    ("emoji_occurrence_sentiment", jobs.emoji_occurrence_sentiment, emoji.EMOJI_OCCURRENCE_SENTIMENT_SQL),
    ("emoji_lexicon_checked", jobs.emoji_lexicon_checked, emoji.EMOJI_LEXICON_CHECKED_SQL),
    ("repost_sources_per_user", jobs.repost_sources_per_user, groups.REPOST_SOURCES_PER_USER_SQL),
    ("incoming_likes_stream", jobs.incoming_likes_stream, engagement.INCOMING_LIKES_PER_ITEM_SQL),
    ("incoming_comments_stream", jobs.incoming_comments_stream, engagement.INCOMING_COMMENTS_PER_POST_SQL),
    ("emoji_sentiment_stream", jobs.emoji_sentiment_stream, emoji.EMOJI_SENTIMENT_BY_USER_SQL),
    ("user_activity_stream", jobs.user_activity_stream, activity.USER_AUTHORED_ACTIVITY_SQL),
    ("daily_activity_stream", jobs.daily_activity_stream, incremental.DAILY_ACTIVITY_SQL),
    ("contact_reciprocity", jobs.contact_reciprocity, network.CONTACT_RECIPROCITY_SQL),
    ("friend_suggestions", jobs.friend_suggestions, suggestions.FRIEND_SUGGESTIONS_SQL),
    ("group_suggestions", jobs.group_suggestions, suggestions.GROUP_SUGGESTIONS_SQL),
    ("user_interaction_graph", jobs.user_interaction_graph, interactions.USER_INTERACTION_GRAPH_SQL),
    ("comment_response_delay", jobs.comment_response_delay, interactions.COMMENT_RESPONSE_DELAY_SQL),
    ("monthly_user_retention", jobs.monthly_user_retention, activity.MONTHLY_USER_RETENTION_SQL),
    ("recrawl_backlog", jobs.recrawl_backlog, crawl.RECRAWL_BACKLOG_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, name, job, sql, dataset):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    result = job(spark, folder)
    columns, expected = duck_rows(duck_for(folder), sql)
    assert len(expected) > 0, f"{name}: DuckDB statement is empty on {dataset}"
    assert_same_rows(result, columns, expected)
