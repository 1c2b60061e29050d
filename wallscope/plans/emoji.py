"""Emoji occurrences in wall texts and their lexicon sentiment.

Tokenising is one regular-expression pass per text inside the JVM; the
lexicon (a small, size-checked dimension) is shipped to tasks as a literal
map. Per-text and per-author counts are computed from token arrays without
exploding them, so the only shuffle is the final per-author aggregation,
which aggregates map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.functions.emoji import (
    emoji_tokens,
    is_base_code_point,
    sql_emoji_list,
    sql_is_base_code_point,
    sql_token_structs,
)
from wallscope.operators.lexicon import SENTIMENTS, Lexicon

TEXT_KEYS = ["source", "owner_id", "post_id", "comment_id", "from_id"]


def tokenized(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` plus the ``tokens`` array of each text, tokenised once per row."""
    return texts.select(*keys, emoji_tokens("text").alias("tokens"))


def wall_texts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Post and comment texts with the keys that identify where they were written."""
    return posts.select(
        F.lit("post").alias("source"),
        "owner_id",
        F.col("id").alias("post_id"),
        F.lit(None).cast("bigint").alias("comment_id"),
        "from_id",
        "text",
    ).unionByName(
        comments.select(
            F.lit("comment").alias("source"),
            F.col("post_owner_id").alias("owner_id"),
            "post_id",
            F.col("id").alias("comment_id"),
            "from_id",
            "text",
        )
    )


def occurrences_of(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per kept token: ``keys`` + ``position`` (1-based), ``token``, ``emoji``."""
    return texts.select(*keys, F.posexplode(emoji_tokens("text")).alias("pos", "t")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("t.token").alias("token"),
        F.col("t.emoji").alias("emoji"),
    )


def emoji_occurrences(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Every emoji occurrence in post and comment texts with its position and bare form."""
    return occurrences_of(wall_texts(posts, comments), TEXT_KEYS)


def emoji_occurrence_sentiment(posts: DataFrame, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Occurrences labelled with the lexicon sentiment of their bare form (NULL if unlisted)."""
    lex = Lexicon(lexicon)
    return emoji_occurrences(posts, comments).withColumn("sentiment", lex.sentiment(F.col("emoji")))


def emoji_scores_per_text(posts: DataFrame, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Positive, neutral and negative emoji counts for each post and comment row."""
    lex = Lexicon(lexicon)
    return tokenized(wall_texts(posts, comments), TEXT_KEYS).select(
        *TEXT_KEYS, *lex.counts(F.col("tokens"))
    )


def _class_sums(scored: DataFrame, key: Column, names: dict[str, str]) -> DataFrame:
    return scored.groupBy(key).agg(
        *[F.sum(f"Emoji_{cls}").cast("bigint").alias(names[cls]) for cls in SENTIMENTS if cls in names]
    )


def emoji_sentiment_by_user(posts: DataFrame, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per author (groups and NULL included): positive, neutral, negative emoji occurrences."""
    lex = Lexicon(lexicon)
    scored = tokenized(wall_texts(posts, comments), ["from_id"]).select(
        "from_id", *lex.counts(F.col("tokens"))
    )
    return _class_sums(
        scored, F.col("from_id"), {"pos": "Emoji_pos", "neu": "Emoji_neu", "neg": "Emoji_neg"}
    ).select("from_id", "Emoji_pos", "Emoji_neu", "Emoji_neg")


def emoji_totals_by_user(posts: DataFrame, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per authoring user: all emoji, positive, negative and other (neutral or unlisted)."""
    lex = Lexicon(lexicon)
    tokens = F.col("tokens")
    scored = tokenized(wall_texts(posts, comments).where(F.col("from_id") > 0), ["from_id"]).select(
        "from_id", F.size(tokens).alias("n_all"), *lex.counts(tokens)
    )
    return (
        scored.groupBy("from_id")
        .agg(
            F.sum("n_all").cast("bigint").alias("emoji_all"),
            F.sum("Emoji_pos").cast("bigint").alias("emoji_pos"),
            F.sum("Emoji_neg").cast("bigint").alias("emoji_neg"),
        )
        .withColumn("emoji_other", F.col("emoji_all") - F.col("emoji_pos") - F.col("emoji_neg"))
    )


def incoming_comment_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per wall owner: sentiment of emoji in comments written by others."""
    lex = Lexicon(lexicon)
    kept = comments.where(F.col("from_id") != F.col("post_owner_id"))
    scored = tokenized(kept, ["post_owner_id"]).select("post_owner_id", *lex.counts(F.col("tokens")))
    return _class_sums(scored, F.col("post_owner_id"), {"pos": "pos", "neu": "neu", "neg": "neg"})


def emoji_usage_counts(posts: DataFrame, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct emoji: occurrences, distinct authors and lexicon sentiment."""
    lex = Lexicon(lexicon)
    per_emoji = (
        emoji_occurrences(posts, comments)
        .groupBy("emoji")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("from_id").alias("authors"))
    )
    return per_emoji.withColumn("sentiment", lex.sentiment(F.col("emoji")))


def unlisted_emoji_counts(posts: DataFrame, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Emoji found in texts but missing from the lexicon, with their volume."""
    lex = Lexicon(lexicon)
    return (
        emoji_occurrences(posts, comments)
        .where(lex.sentiment(F.col("emoji")).isNull())
        .groupBy("emoji")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("from_id").alias("authors"))
    )


def approx_top_emoji(posts: DataFrame, comments: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent emoji over all texts with their counts.

    The set of distinct emoji values is small (bounded by the code points
    and sequences in use), so counting them exactly with map-side partial
    aggregation costs no more than a sketch and has no error at all.
    """
    return (
        emoji_occurrences(posts, comments)
        .groupBy("emoji")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc("emoji"))
        .limit(top)
    )


def check_lexicon(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate a sentiment lexicon; returns ``(checked, quarantine)``.

    An entry is valid when its emoji is exactly one code point, its
    sentiment is ``pos``, ``neu`` or ``neg``, and no row gives the same emoji
    another sentiment. ``checked`` holds distinct valid entries with the code
    point and whether a token's bare form can ever equal it; ``quarantine``
    holds every other row with the reason.
    """
    per_emoji = lexicon.groupBy(F.col("emoji").alias("e")).agg(
        (F.count_distinct("sentiment") + F.max(F.col("sentiment").isNull().cast("int"))).alias("classes")
    )
    rows = lexicon.join(per_emoji, F.col("emoji").eqNullSafe(F.col("e"))).select(
        "emoji", "sentiment", "classes"
    )
    reason = (
        F.when(F.col("emoji").isNull() | (F.char_length("emoji") != 1), F.lit("not one code point"))
        .when(~F.coalesce(F.col("sentiment").isin(*SENTIMENTS), F.lit(False)), F.lit("unknown class"))
        .when(F.col("classes") > 1, F.lit("listed in two classes"))
    )
    flagged = rows.withColumn("reason", reason)
    checked = (
        flagged.where(F.col("reason").isNull())
        .select("emoji", "sentiment")
        .distinct()
        .withColumn("code_point", F.ascii("emoji"))
        .withColumn("matchable", is_base_code_point(F.col("code_point")))
    )
    quarantine = flagged.where(F.col("reason").isNotNull()).select("emoji", "sentiment", "reason")
    return checked, quarantine


# --- DuckDB statements used by the tests ------------------------------------

_TEXTS_SQL = """
SELECT 'post' AS source, owner_id, id AS post_id, CAST(NULL AS BIGINT) AS comment_id, from_id, text FROM wall_posts
UNION ALL
SELECT 'comment', post_owner_id, post_id, id, from_id, text FROM wall_comments
"""

_EMOJI_LISTS_SQL = f"""
SELECT source, owner_id, post_id, comment_id, from_id, {sql_emoji_list('text')} AS emojis FROM ({_TEXTS_SQL}) t
"""

_OCCURRENCES_SQL = f"""
SELECT source, owner_id, post_id, comment_id, from_id, unnest(emojis) AS emoji FROM ({_EMOJI_LISTS_SQL}) l
"""

_SCORES_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, * FROM ({_TEXTS_SQL}) x),
     l AS (SELECT rid, {sql_emoji_list('text')} AS emojis FROM t),
     o AS (SELECT rid, unnest(emojis) AS emoji FROM l),
     c AS (SELECT o.rid, count(*) FILTER (WHERE x.sentiment = 'pos') AS p,
                  count(*) FILTER (WHERE x.sentiment = 'neu') AS u,
                  count(*) FILTER (WHERE x.sentiment = 'neg') AS n
           FROM o LEFT JOIN emoji_lexicon x ON x.emoji = o.emoji GROUP BY o.rid)
SELECT t.source, t.owner_id, t.post_id, t.comment_id, t.from_id, len(l.emojis) AS n_all,
       CAST(coalesce(c.p, 0) AS INTEGER) AS Emoji_pos, CAST(coalesce(c.u, 0) AS INTEGER) AS Emoji_neu,
       CAST(coalesce(c.n, 0) AS INTEGER) AS Emoji_neg
FROM t JOIN l USING (rid) LEFT JOIN c USING (rid)
"""

EMOJI_SCORES_PER_TEXT_SQL = f"""
SELECT source, owner_id, post_id, comment_id, from_id, Emoji_pos, Emoji_neu, Emoji_neg FROM ({_SCORES_SQL}) s
"""

EMOJI_SENTIMENT_BY_USER_SQL = f"""
SELECT from_id, CAST(sum(Emoji_pos) AS BIGINT) AS Emoji_pos, CAST(sum(Emoji_neu) AS BIGINT) AS Emoji_neu,
       CAST(sum(Emoji_neg) AS BIGINT) AS Emoji_neg
FROM ({_SCORES_SQL}) s GROUP BY from_id
"""

EMOJI_TOTALS_BY_USER_SQL = f"""
SELECT from_id, CAST(sum(n_all) AS BIGINT) AS emoji_all, CAST(sum(Emoji_pos) AS BIGINT) AS emoji_pos,
       CAST(sum(Emoji_neg) AS BIGINT) AS emoji_neg,
       CAST(sum(n_all) - sum(Emoji_pos) - sum(Emoji_neg) AS BIGINT) AS emoji_other
FROM ({_SCORES_SQL}) s WHERE from_id > 0 GROUP BY from_id
"""

INCOMING_COMMENT_SENTIMENT_SQL = f"""
SELECT owner_id AS post_owner_id, CAST(sum(Emoji_pos) AS BIGINT) AS pos, CAST(sum(Emoji_neu) AS BIGINT) AS neu,
       CAST(sum(Emoji_neg) AS BIGINT) AS neg
FROM ({_SCORES_SQL}) s WHERE source = 'comment' AND from_id IS NOT NULL AND from_id <> owner_id GROUP BY owner_id
"""

EMOJI_USAGE_COUNTS_SQL = f"""
SELECT o.emoji, count(*) AS occurrences, count(DISTINCT from_id) AS authors, any_value(l.sentiment) AS sentiment
FROM ({_OCCURRENCES_SQL}) o LEFT JOIN emoji_lexicon l ON l.emoji = o.emoji GROUP BY o.emoji
"""

UNLISTED_EMOJI_COUNTS_SQL = f"""
SELECT o.emoji, count(*) AS occurrences, count(DISTINCT from_id) AS authors
FROM ({_OCCURRENCES_SQL}) o WHERE o.emoji NOT IN (SELECT emoji FROM emoji_lexicon WHERE emoji IS NOT NULL)
GROUP BY o.emoji
"""

EMOJI_OCCURRENCE_COUNTS_SQL = f"""
SELECT source, owner_id, post_id, comment_id, from_id, emoji, count(*) AS n
FROM ({_OCCURRENCES_SQL}) o GROUP BY ALL
"""


def user_emoji_trend(posts: DataFrame, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per authoring user and UTC calendar month: emoji occurrences by sentiment.

    One row per user id greater than 0 and month in which the user wrote at
    least one post or comment; ``month`` is the first day of that month.
    Follows how a user's tone changes over time.
    """
    lex = Lexicon(lexicon)
    texts = posts.select("from_id", "date", "text").unionByName(comments.select("from_id", "date", "text"))
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("date") / F.lit(86_400_000_000)).cast("int")), "month")
    tokens = F.col("tokens")
    scored = (
        texts.where((F.col("from_id") > 0) & F.col("date").isNotNull())
        .select("from_id", month.alias("month"), emoji_tokens("text").alias("tokens"))
        .select("from_id", "month", F.size(tokens).alias("n_all"), *lex.counts(tokens))
    )
    return scored.groupBy("from_id", "month").agg(
        F.sum("n_all").cast("bigint").alias("emoji_all"),
        *[F.sum(f"Emoji_{c}").cast("bigint").alias(f"emoji_{c}") for c in SENTIMENTS],
    )


USER_EMOJI_TREND_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, from_id, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month, text
           FROM (SELECT from_id, date, text FROM wall_posts UNION ALL SELECT from_id, date, text FROM wall_comments) x
           WHERE from_id > 0 AND date IS NOT NULL),
     l AS (SELECT rid, {sql_emoji_list('text')} AS emojis FROM t),
     o AS (SELECT rid, unnest(emojis) AS emoji FROM l),
     c AS (SELECT o.rid, count(*) FILTER (WHERE x.sentiment = 'pos') AS p,
                  count(*) FILTER (WHERE x.sentiment = 'neu') AS u,
                  count(*) FILTER (WHERE x.sentiment = 'neg') AS n
           FROM o LEFT JOIN emoji_lexicon x ON x.emoji = o.emoji GROUP BY o.rid)
SELECT t.from_id, t.month, CAST(sum(len(l.emojis)) AS BIGINT) AS emoji_all,
       CAST(sum(coalesce(c.p, 0)) AS BIGINT) AS emoji_pos, CAST(sum(coalesce(c.u, 0)) AS BIGINT) AS emoji_neu,
       CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS emoji_neg
FROM t JOIN l USING (rid) LEFT JOIN c USING (rid) GROUP BY t.from_id, t.month
"""


EMOJI_OCCURRENCES_SQL = f"""
WITH l AS (SELECT *, {sql_token_structs('text')} AS toks FROM ({_TEXTS_SQL}) t)
SELECT source, owner_id, post_id, comment_id, from_id, CAST(i AS INTEGER) AS position,
       toks[i].token AS token, toks[i].emoji AS emoji
FROM l, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i) r
"""

EMOJI_OCCURRENCE_SENTIMENT_SQL = f"""
SELECT o.*, x.sentiment FROM ({EMOJI_OCCURRENCES_SQL}) o LEFT JOIN emoji_lexicon x ON x.emoji = o.emoji
"""

EMOJI_LEXICON_CHECKED_SQL = f"""
WITH c AS (SELECT emoji, count(DISTINCT sentiment) + max(CASE WHEN sentiment IS NULL THEN 1 ELSE 0 END) AS classes
           FROM emoji_lexicon GROUP BY emoji)
SELECT DISTINCT l.emoji, l.sentiment, unicode(l.emoji) AS code_point,
       {sql_is_base_code_point('unicode(l.emoji)')} AS matchable
FROM emoji_lexicon l JOIN c ON c.emoji IS NOT DISTINCT FROM l.emoji
WHERE l.emoji IS NOT NULL AND length(l.emoji) = 1 AND l.sentiment IN ('pos', 'neu', 'neg') AND c.classes = 1
"""
