"""Hand-checked results on a tiny made-up crawl with the awkward cases.

All rows below are invented for the test. Ids: users are positive, groups
negative; the wall owners are users 1 and 2.
"""

import datetime

import pytest

from wallscope.plans import activity, engagement, groups, network

T0 = datetime.datetime(2018, 5, 1, 12, 0, 0)

POSTS = [
    # owner_id, id, from_id, date, text, is_reposted, repost_info, geo
    (1, 1, 1, T0, "a", False, None, "55.7 37.6"),
    (1, 2, 1, T0, "b", True, (-10, 5), None),
    (1, 2, 1, T0, "b", True, (-10, 5), None),  # repeated crawl row
    (1, 3, 3, T0, "c", True, (-30, 1), "  "),  # blank geo is no location
    (2, 1, 2, T0, "d", True, (7, 1), ""),  # repost of a user post
    (2, 2, None, T0, "e", True, (-10, 2), None),  # NULL author
    (2, 3, -10, T0, "f", None, (-10, 3), None),  # group author, NULL flag
]
COMMENTS = [
    # id, from_id, post_owner_id, post_id, date, text
    (10, 2, 1, 1, T0, "x"),
    (11, 2, 1, 1, T0, "x"),
    (11, 2, 1, 1, T0, "x"),  # repeated row and id
    (12, 1, 1, 1, T0, "own"),
    (13, -10, 1, 2, T0, "group"),
    (None, 3, 2, 1, T0, "no id"),
    (14, None, 2, 1, T0, None),
]
LIKES = [
    # key, likerId, ownerId, itemId
    ("1_1_2", 2, 1, 1),
    ("1_1_2", 2, 1, 1),
    ("1_1_3", 3, 1, 1),
    (None, 3, 1, 2),
    ("1_1_1", 1, 1, 1),
    ("2_1_-5", -5, 2, 1),
]
FRIENDS = [("1", "2"), ("1", "2"), (" 1", "3 "), ("2", "1"), ("2", "DELETED"), ("id3", "1"), ("3", None)]
FOLLOWERS = [("1", "3"), ("1", "3.0"), ("2", "3")]
SUBS = [
    ("1_-10", "1", "-10"),
    ("1_-10", "1", "-10"),
    ("1_-20", "1", "-20"),
    ("1_-40", "1", " -40"),
    ("3_-99", "3", "-99"),  # group without a profile
    ("2_-20", "2", "-20"),
    (None, "x2", "-10"),
]
GROUP_PROFILES = [(10, "g10", "g10", 0, "group"), (20, "g20", "g20", 1, "page"), (40, "g40", "g40", 2, "event")]


@pytest.fixture(scope="module")
def t(spark):
    from wallscope.sources.tables import TABLE_SCHEMAS

    def df(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])

    class T:
        posts = df("wall_posts", POSTS)
        comments = df("wall_comments", COMMENTS)
        likes = df("wall_likes", LIKES)
        friends = df("friends", FRIENDS)
        followers = df("followers", FOLLOWERS)
        subs = df("group_subs", SUBS)
        profiles = df("group_profiles", GROUP_PROFILES)

    return T


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_user_activity_counts(t):
    # User 1: 3 posts authored, all on own wall; 5 comments received on wall 1; 1 like given.
    # User 2: 1 post on own wall, 2 comments received, 2 likes given. User 3 has no own-wall post.
    assert rows(activity.user_activity_counts(t.posts, t.comments, t.likes)) == [(1, 3, 3, 5, 1), (2, 1, 1, 2, 2)]


def test_posts_per_author_keeps_null_and_groups(t):
    assert rows(activity.posts_per_author(t.posts)) == rows_of([(1, 3), (3, 1), (2, 1), (None, 1), (-10, 1)])


def rows_of(values):
    return sorted(values, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_geo_and_authored_activity(t):
    assert rows(activity.geo_tagged_posts(t.posts)) == [(1, 1), (2, 0), (3, 0)]
    # from_id, posts, original_posts, reposts, comments, likes
    assert rows(activity.user_authored_activity(t.posts, t.comments, t.likes)) == [
        (1, 3, 1, 2, 1, 1),
        (2, 1, 0, 1, 3, 2),
        (3, 1, 0, 1, 1, 2),
    ]


def test_incoming_comments(t):
    # NULL comment id counts 0; NULL author is not incoming; own comment excluded.
    assert rows(engagement.incoming_comments_per_post(t.comments)) == [(1, 1, 3), (1, 2, 1), (2, 1, 0)]
    assert rows(engagement.incoming_comments_stats(t.comments)) == [(1, 3, 2.0), (2, 0, 0.0)]


def test_incoming_likes(t):
    assert rows(engagement.incoming_likes_per_item(t.likes)) == [(1, 1, 3), (1, 2, 0), (2, 1, 1)]
    per_item = engagement.incoming_likes_per_item(t.likes)
    assert rows(engagement.incoming_likes_stats(per_item)) == [(1, 3, 1.5), (2, 1, 1.0)]


def test_friend_stats_multiply_repeated_edges(t):
    # Wall 1 friends: 2 (listed twice) and 3. Comments by 2 on wall 1: id 10 (1 row), id 11 (2 rows).
    # Each group pairs with both copies of the edge 1->2: counts 1,1,2,2 -> sum 6, max 2, mean 1.5.
    assert rows(engagement.friend_comment_stats(t.friends, t.comments)) == [(1, 6, 2, 1.5)]
    # Likes on wall 1 by friends: (item 1, liker 2) has 2 rows and pairs with both edge copies;
    # (item 1, liker 3) and (item 2, liker 3, NULL key) have 1 row each. Counts 2,2,1,1.
    # Wall 2's friend list has user 1, who never likes wall 2.
    assert rows(engagement.friend_like_stats(t.friends, t.likes)) == [(1, 6, 2, 1.5)]


def test_contact_engagement_counts_distinct_contacts(t):
    got = rows(engagement.contact_engagement_per_user(t.friends, t.followers, t.comments, t.likes))
    # Repeated edges count once here; every action row counts, NULL ids and keys included.
    assert got == rows_of([
        (1, "friend", "comment", 3, 3, 3.0),
        (1, "friend", "like", 4, 2, 2.0),
        (1, "follower", "like", 2, 2, 2.0),
        (2, "follower", "comment", 1, 1, 1.0),
    ])


def test_group_queries(t):
    # User 1 subscribes to 10 (open) twice, 20 (closed), 40 (code 2). User 2 only to 20.
    assert rows(groups.group_openness_counts(t.subs, t.profiles)) == [(1, 2, 1)]
    assert rows(groups.group_privacy_counts(t.subs, t.profiles)) == [(1, 2, 2), (2, 0, 1)]
    assert rows(groups.unknown_group_subscriptions(t.subs, t.profiles)) == [(99, 1, 1)]
    # group_id, subscribers, rows, has_profile
    assert rows(groups.group_subscriber_counts(t.subs, t.profiles)) == [
        (10, 1, 2, True), (20, 2, 2, True), (40, 1, 1, True), (99, 1, 1, False),
    ]
    # User 1's group 40 row has key "1_-40" but raw group " -40": the key disagrees.
    assert rows(groups.group_subs_normalized(t.subs)) == [
        (1, 10, 2, 0), (1, 20, 1, 0), (1, 40, 1, 1), (2, 20, 1, 0), (3, 99, 1, 0),
    ]


def test_reposts(t):
    # Group reposts: (1, -10) twice, (3, -30), (NULL, -10). The NULL-flag post is not a repost.
    # Key "1_-10" has two subscription rows, so each of user 1's reposts makes two pairs.
    assert rows(groups.reposts_subscribed(t.posts, t.subs)) == [(1, 4)]
    assert rows(groups.reposts_unsubscribed(t.posts, t.subs)) == [(3, 1), (None, 0)]
    assert rows(groups.repost_subscription_split(t.posts, t.subs)) == [(1, 4, 0), (3, 0, 1), (None, 0, 0)]


def test_network_queries(t):
    assert rows(network.user_network_counts(t.followers, t.friends, t.subs)) == [(1, 2, 3, 4), (2, 1, 2, 1)]
    assert rows(network.contact_list_sizes(t.friends, t.followers)) == [(1, 2, 1), (2, 1, 1), (3, 0, 0)]
    assert rows(network.mutual_friend_pairs(t.friends)) == [(1, 2)]
    typed, quarantine = network.normalize_contact_edges(t.friends, t.followers)
    assert rows(typed) == rows_of([
        (1, 2, "friend", 2), (1, 3, "friend", 1), (2, 1, "friend", 1),
        (1, 3, "follower", 1), (2, 3, "follower", 1),
    ])
    assert rows(quarantine) == rows_of([
        ("2", "DELETED", "friend"), ("id3", "1", "friend"), ("3", None, "friend"), ("1", "3.0", "follower"),
    ])
