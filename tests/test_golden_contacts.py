"""Hand-checked results about contacts, profiles and the next crawl; all rows are invented for the tests."""

from datetime import date, datetime, timedelta

import pytest

from tests.compare import sorted_rows
from wallscope.plans import activity, crawl, engagement, groups, interactions, network, suggestions
from wallscope.sources.tables import TABLE_SCHEMAS

T0 = datetime(2018, 1, 31, 23, 30)


@pytest.fixture(scope="module")
def table(spark):
    return lambda name, rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def rows(df):
    return sorted_rows(df.collect())


def friend_profile(user, deactivated=None):
    return (user, None, None, 0, deactivated)


def comment(n, author, owner, post, at=T0):
    return (n, author, owner, post, at, None)


def post(owner, n, author, at=T0, source=None):
    return (owner, n, author, at, None, source is not None, source, None)


def test_media_counters_keep_null_fields_and_repeated_rows(table):
    profiles = table("follower_profiles", [(1, None, None, None, (5, None, 7, 0)), (1, None, None, None, (5, None, 7, 0)), (2, "a", "b", "deleted", None)])
    assert rows(activity.profile_media_counters(profiles)) == [(1, 5, None, 7, 0)] * 2


def test_friend_edges_need_profile_rows_that_disagree(table):
    friends = table("friends", [("1", "2"), ("1", None), (" 1", "x"), ("2", "1"), ("DELETED", "1")])
    twice = table("friend_profiles", [friend_profile(1), friend_profile(1, "banned"), friend_profile(1, "deleted"), friend_profile(2)])
    # User 1 has 3 list rows, each paired with 2 flagged profile rows and 1 other; user 2 has no flagged row.
    assert rows(network.friend_edges_by_owner_status(friends, twice)) == [(1, 6, 3)]
    once = table("friend_profiles", [friend_profile(1, "banned"), friend_profile(2)])
    assert rows(network.friend_edges_by_owner_status(friends, once)) == []


def test_contacts_by_status(table):
    friends = table("friends", [("1", "2"), ("1", "2"), ("1", "3"), ("1", "4"), ("1", "5"), ("1", None), ("1", "-6")])
    followers = table("followers", [("1", "3"), ("2", "4")])
    # 2 is active, 3 deactivated, 4 profiled twice with one row deactivated, 5 without a profile.
    profiles = table("friend_profiles", [friend_profile(2), friend_profile(3, "deleted"), friend_profile(4)])
    others = table("follower_profiles", [(4, None, None, "banned", None)])
    assert rows(network.deactivated_contacts(friends, followers, profiles, others)) == sorted_rows([
        (1, "friend", 1, 2, 1), (1, "follower", 0, 1, 0), (2, "follower", 0, 1, 0)])


def test_two_contacts_on_one_post(table):
    friends = table("friends", [("1", "2"), ("1", "2"), ("1", "3")])
    comments = table("wall_comments", [comment(1, 2, 1, 7), comment(None, 3, 1, 7), comment(3, 3, 1, 8), comment(4, 4, 1, 7), comment(5, None, 1, 7)])
    likes = table("wall_likes", [(None, 2, 1, 7), (None, 2, 1, 7)])
    got = engagement.contact_engagement_per_post(friends, table("followers", [("1", "4")]), comments, likes)
    assert rows(got) == sorted_rows([(1, "friend", "comment", 3, 2, 1.5), (1, "friend", "like", 2, 2, 2.0), (1, "follower", "comment", 1, 1, 1.0)])


def test_follower_stats_repeat_with_the_list(table):
    followers = table("followers", [("1", "2"), ("1", "2"), ("1", "3"), ("1", None), (None, "2")])
    comments = table("wall_comments", [comment(None, 2, 1, 7), comment(None, 2, 1, 8), comment(5, 3, 1, 7), comment(6, 9, 1, 7)])
    # The two comments of 2 share a NULL id, so they are one group of 2, met by both list rows: 2, 2 and 1.
    assert rows(engagement.follower_comment_stats(followers, comments)) == [(1, 5, 2, pytest.approx(5 / 3))]
    likes = table("wall_likes", [("k", 2, 1, 7), (None, 2, 1, 7), (None, 3, 1, 7), (None, -3, 1, 7)])
    assert rows(engagement.follower_like_stats(followers, likes)) == [(1, 5, 2, pytest.approx(5 / 3))]


def test_reciprocity(table):
    friends = table("friends", [("1", "2"), ("1", "2"), ("2", "1"), ("1", "3"), ("4", "4"), ("5", None), ("3", "id1")])
    assert rows(network.contact_reciprocity(friends)) == [(1, 2, 1, 0.5), (2, 1, 1, 1.0)]


def test_suggestions(table):
    # 1 lists 2 and 3. Both list 4; 3 also lists 5, and 1 itself.
    friends = table("friends", [("1", "2"), ("1", "3"), ("2", "4"), ("3", "4"), ("3", "4"), ("3", "5"), ("3", "1"), ("2", "3")])
    assert rows(suggestions.friend_suggestions(friends)) == sorted_rows([
        (1, 1, 4, 2), (1, 2, 5, 1), (2, 1, 1, 1), (2, 2, 5, 1), (3, 1, 2, 1)])
    subs = table("group_subs", [(None, "2", "-10"), (None, "3", "10"), (None, "3", "-20"), (None, "1", "-20"), (None, "3", "x")])
    assert rows(suggestions.group_suggestions(friends, subs)) == [(1, 1, 10, 2), (2, 1, 20, 1)]


def test_interactions(table):
    posts = table("wall_posts", [post(1, 1, 2), post(1, 2, 1), post(1, 3, None), post(1, 4, -5)])
    comments = table("wall_comments", [comment(1, 2, 1, 1), comment(1, 2, 1, 1), comment(2, 1, 2, 1)])
    got = interactions.user_interaction_graph(posts, comments, table("wall_likes", [(None, 3, 1, 1)]), table("friends", [("1", "2"), ("1", "9")]), table("followers", [("1", "3"), ("2", "3")]))
    assert rows(got) == [(1, 2, 0, 1, 0, False, False), (2, 1, 1, 2, 0, True, False), (3, 1, 0, 0, 1, False, True)]


def test_response_delay(table):
    at = lambda s: T0 + timedelta(seconds=s)
    posts = table("wall_posts", [post(1, 1, 1, at(10)), post(1, 1, 1, at(0)), post(1, 2, 1), post(1, 3, 1), post(2, 1, 2)])
    comments = table("wall_comments", [comment(1, 5, 1, 1, at(4)), comment(2, 5, 1, 1, at(9)), comment(3, 5, 1, 2, at(-1)), comment(4, 5, 1, 2, at(10)), comment(5, 1, 1, 3, at(1)), comment(6, 5, 9, 9)])
    assert rows(interactions.comment_response_delay(posts, comments)) == [(1, 3, 2, 7.0, 7.0), (2, 1, 0, None, None)]


def test_retention_by_utc_month(table):
    posts = table("wall_posts", [post(1, 1, 1), post(1, 2, 1), post(2, 1, 2), post(2, 2, None), post(2, 3, -1)])
    comments = table("wall_comments", [comment(1, 1, 2, 1, T0 + timedelta(minutes=30)), comment(2, 3, 2, 1, T0 + timedelta(days=40))])
    january, march = date(2018, 1, 1), date(2018, 3, 1)
    assert rows(activity.monthly_user_retention(posts, comments)) == [(january, 0, 2, 2, 1.0), (january, 1, 2, 1, 0.5), (march, 0, 1, 1, 1.0)]


def test_backlog_lists_what_has_no_row(table):
    posts = table("wall_posts", [post(1, 1, 2, source=(-10, 5))])
    comments = table("wall_comments", [comment(1, 3, 1, 1), comment(2, None, 1, 9)])
    got = crawl.recrawl_backlog(posts, comments, table("wall_likes", []), table("friends", [("1", "3"), ("x", None)]), table("followers", []),
                                table("group_subs", [(None, "1", "20"), (None, "1", "-10")]), table("group_profiles", [(20, None, "g", 0, "page")]),
                                table("friend_profiles", [friend_profile(1)]), table("follower_profiles", [(2, None, None, None, None)]))
    assert rows(got) == sorted_rows([("user", None, 3, 2), ("group", None, 10, 2), ("post", 1, 9, 1)])


def test_no_subscription_is_lost(table):
    # The one group id without a positive counterpart in 64 bits is rejected, not dropped.
    subs = [(None, "1", "-10"), (None, "1", str(-(2**63))), (None, "1", "0"), (None, "0", "1"), (None, "1", "x")]
    typed, rejected = groups.normalize_group_subs(table("group_subs", subs))
    assert rows(typed) == [(1, 10, 1, 1)]
    assert sorted(r.reason for r in rejected.collect()) == ["group does not parse", "group is out of range", "group is zero", "user is not positive"]
