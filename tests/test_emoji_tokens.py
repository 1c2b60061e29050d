"""Emoji tokenising, lexicon checks and the occurrence-level queries."""

import os

from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tests.conftest import duck_for
from wallscope import jobs
from wallscope.functions.emoji import emoji_tokens
from wallscope.plans import emoji


def tokens_of(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(emoji_tokens("text").alias("t")).first()
    return [(t["token"], t["emoji"]) for t in row["t"]]


def test_token_rules(spark):
    # Made-up texts covering modifiers, joiners, flags, keycaps and glued emoji.
    thumbs_tone = "\U0001F44D\U0001F3FD"
    heart_vs = "❤️"
    family = "\U0001F468‍\U0001F469‍\U0001F467"
    flag = "\U0001F1F7\U0001F1FA"
    text = f"hi{thumbs_tone}x {heart_vs} {family} {flag}\U0001F1FA 1️⃣ \U0001F3FD alone ©"
    assert tokens_of(spark, text) == [
        (thumbs_tone, "\U0001F44D"),
        (heart_vs, "❤"),
        (family, family),
        (flag, flag),
        ("\U0001F1FA", "\U0001F1FA"),
        ("©", "©"),
    ]
    assert tokens_of(spark, None) == []
    assert tokens_of(spark, "") == []
    assert tokens_of(spark, "\U0001F602\U0001F602\U0001F602") == [("\U0001F602", "\U0001F602")] * 3


def test_occurrences_match_sql(spark):
    for ds in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], ds)
        occ = jobs.emoji_occurrences(spark, folder)
        got = sorted_rows(
            occ.groupBy("source", "owner_id", "post_id", "comment_id", "from_id", "emoji").count().collect()
        )
        want = sorted_rows(duck_for(folder).execute(emoji.EMOJI_OCCURRENCE_COUNTS_SQL).fetchall())
        assert got == want
        assert occ.where(F.col("position") < 1).count() == 0


def test_positions_are_dense_per_text(spark):
    posts = spark.createDataFrame(
        [(1, 1, 1, "a\U0001F602b\U0001F3FD\U0001F525 \U0001F602"), (1, 2, 2, None)],
        "owner_id bigint, id bigint, from_id bigint, text string",
    )
    comments = spark.createDataFrame([], "id bigint, from_id bigint, post_owner_id bigint, post_id bigint, text string")
    rows = emoji.emoji_occurrences(posts, comments).orderBy("position").collect()
    assert [(r.position, r.emoji) for r in rows] == [(1, "\U0001F602"), (2, "\U0001F525"), (3, "\U0001F602")]


def test_occurrence_sentiment_is_lexicon_lookup(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lab = jobs.emoji_occurrence_sentiment(spark, folder)
    lex = spark.read.parquet(f"{folder}/emoji_lexicon.parquet")
    joined = lab.join(lex.withColumnRenamed("sentiment", "expected"), "emoji", "left")
    assert joined.where(~F.col("sentiment").eqNullSafe(F.col("expected"))).count() == 0
    assert lab.count() == jobs.emoji_occurrences(spark, folder).count()


def test_lexicon_check_quarantines_bad_rows(spark):
    # Made-up lexicon rows: valid ones, a two-code-point entry, an unknown class,
    # one emoji in two classes, a repeat, a modifier and a lone regional indicator.
    rows = [
        ("\U0001F602", "pos"), ("\U0001F602", "pos"), ("❤", "pos"),
        ("\U0001F44D\U0001F3FD", "pos"), ("\U0001F525", "hot"),
        ("\U0001F62D", "neg"), ("\U0001F62D", "neu"), ("\U0001F3FD", "neu"),
        ("\U0001F1FA", "neu"), ("─", "neg"), (None, "pos"),
    ]
    lex = spark.createDataFrame(rows, "emoji string, sentiment string")
    checked, quarantine = emoji.check_lexicon(lex)
    got = sorted((r.emoji, r.sentiment, r.code_point, r.matchable) for r in checked.collect())
    assert got == sorted([
        ("\U0001F602", "pos", 0x1F602, True),
        ("❤", "pos", 0x2764, True),
        ("\U0001F3FD", "neu", 0x1F3FD, False),
        ("\U0001F1FA", "neu", 0x1F1FA, True),
        ("─", "neg", 0x2500, False),
    ])
    reasons = sorted((r.emoji or "", r.reason) for r in quarantine.collect())
    assert reasons == sorted([
        ("\U0001F44D\U0001F3FD", "not one code point"),
        ("\U0001F525", "unknown class"),
        ("\U0001F62D", "listed in two classes"),
        ("\U0001F62D", "listed in two classes"),
        ("", "not one code point"),
    ])


def test_top_emoji_within_error(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.emoji: r.occurrences for r in jobs.approx_top_emoji(spark, folder).collect()}
    exact = {
        r[0]: r[1]
        for r in duck_for(folder).execute(
            "SELECT emoji, sum(n) FROM (" + emoji.EMOJI_OCCURRENCE_COUNTS_SQL + ") GROUP BY emoji"
        ).fetchall()
    }
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    for e, n in got.items():
        assert abs(n - exact[e]) <= 0.005 * total
        assert exact[e] >= twentieth - 0.01 * total
    for e, n in exact.items():
        if n > twentieth + 0.01 * total:
            assert e in got


def test_large_lexicon_labels_as_a_small_one(spark):
    """Made-up entries that no token can equal, far more than there are emoji."""
    rows = [(f"x{i}", "neg") for i in range(12_000)] + [("\U0001F600", "pos"), (None, "pos"), ("a", "neu")]
    from wallscope.operators.lexicon import Lexicon

    lexicon = Lexicon(spark.createDataFrame(rows, "emoji string, sentiment string"))
    assert lexicon.by_class == {"pos": ["\U0001F600"], "neu": [], "neg": []}
