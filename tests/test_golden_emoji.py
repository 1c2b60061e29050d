"""Hand-checked emoji results on a tiny made-up crawl and lexicon."""

import datetime

import pytest

from wallscope.plans import emoji
from wallscope.sources.tables import TABLE_SCHEMAS

T0 = datetime.datetime(2018, 5, 1, 12, 0, 0)
JOY, SOB, FIRE, THUMBS, HEART, ROBOT = "\U0001F602", "\U0001F62D", "\U0001F525", "\U0001F44D", "❤", "\U0001F916"
FAMILY = "\U0001F468‍\U0001F469‍\U0001F467"

# Made-up texts: repeats, a toned thumbs-up, a heart with variation selector,
# an unlisted robot, a joined family, a group author, NULL author and NULL text.
POSTS = [
    (1, 1, 1, T0, f"{JOY}{JOY} {SOB}", False, None, None),
    (1, 2, 1, T0, FIRE, True, (-10, 1), None),
    (2, 1, 2, T0, f"{THUMBS}\U0001F3FD {HEART}️", True, (7, 1), None),
    (1, 3, 3, T0, ROBOT, None, None, None),
    (1, 4, None, T0, "plain", True, (-10, 2), None),
]
COMMENTS = [
    (1, 2, 1, 1, T0, SOB),
    (3, 3, 1, 2, T0, FAMILY),
    (5, -10, 1, 1, T0, FIRE),
    (7, None, 2, 4, T0, None),
]
# Made-up lexicon in the table's shape.
LEXICON = [
    (JOY, "pos"), (HEART, "pos"), (THUMBS, "pos"), ("\U0001F468", "pos"),
    (FIRE, "neu"), ("✨", "neu"), (SOB, "neg"), ("\U0001F494", "neg"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(POSTS, TABLE_SCHEMAS["wall_posts"]),
        spark.createDataFrame(COMMENTS, TABLE_SCHEMAS["wall_comments"]),
        spark.createDataFrame(LEXICON, TABLE_SCHEMAS["emoji_lexicon"]),
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_sentiment_by_author(tables):
    posts, comments, lexicon = tables
    assert _rows(emoji.emoji_sentiment_by_user(posts, comments, lexicon)) == _rows_of([
        (1, 2, 1, 1), (2, 2, 0, 1), (3, 0, 0, 0), (-10, 0, 1, 0), (None, 0, 0, 0),
    ])


def _rows_of(values):
    return sorted(values, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_totals_by_user(tables):
    posts, comments, lexicon = tables
    # from_id, all, pos, neg, other (neutral or unlisted)
    assert _rows(emoji.emoji_totals_by_user(posts, comments, lexicon)) == [
        (1, 4, 2, 1, 1), (2, 3, 2, 1, 0), (3, 2, 0, 0, 2),
    ]


def test_unlisted_and_usage(tables):
    posts, comments, lexicon = tables
    assert _rows(emoji.unlisted_emoji_counts(posts, comments, lexicon)) == _rows_of([(ROBOT, 1, 1), (FAMILY, 1, 1)])
    usage = {r.emoji: (r.occurrences, r.authors, r.sentiment) for r in emoji.emoji_usage_counts(posts, comments, lexicon).collect()}
    assert usage[JOY] == (2, 1, "pos")
    assert usage[SOB] == (2, 2, "neg")
    assert usage[FIRE] == (2, 2, "neu")
    assert usage[THUMBS] == (1, 1, "pos")
    assert usage[HEART] == (1, 1, "pos")


def test_incoming_comment_sentiment(tables):
    _, comments, lexicon = tables
    # Wall 1 receives the sob from user 2, the family from user 3 and fire from group -10.
    assert _rows(emoji.incoming_comment_sentiment(comments, lexicon)) == [(1, 0, 1, 1)]


def test_very_long_joined_sequence_is_one_token(spark, tables):
    # A made-up post of 200,000 emoji joined into one sequence, as no person would write it.
    posts, comments, lexicon = tables
    joined = "‍".join([JOY] * 200_000)
    long = spark.createDataFrame([(9, 9, 9, T0, f"a {joined} {SOB}", False, None, None)], posts.schema)
    found = emoji.emoji_occurrences(posts.union(long), comments).where("from_id = 9").collect()
    assert [r.emoji for r in found] == [joined, SOB]
    totals = emoji.emoji_sentiment_by_user(posts.union(long), comments, lexicon).where("from_id = 9").collect()
    assert [tuple(r) for r in totals] == [(9, 0, 0, 1)]
