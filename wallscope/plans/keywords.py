"""What users write about."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wallscope.sources.storage import store

#: A run of letters, each with the marks that combine with it. Possessive, so that very long runs need no stack.
WORD = r"\p{L}[\p{L}\p{M}]*+"


@F.pandas_udf(StringType())
def folded(words: pd.Series) -> pd.Series:
    """Words in lower case, accents composed. Spark has no function for composing; give it each distinct word once."""
    compose = lambda w: unicodedata.normalize("NFC", w)
    return words.map(lambda w: w if w is None else compose(compose(w).lower()))


def user_keywords(posts: DataFrame, comments: DataFrame, most: int = 10) -> DataFrame:
    """Per author: the ``most`` words they use more than others do.

    A word's score is how often the author uses it, times the logarithm of how
    many authors there are for each one who uses it. Words are counted as
    written before they are brought to one form, so few reach Python.
    """
    texts = posts.select("from_id", "text").unionByName(comments.select("from_id", "text")).where("from_id > 0")
    written = texts.select("from_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("w")).groupBy("from_id", "w").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that adaptive execution can split the join at words that nearly all use.
    used = store(written.select("from_id", folded("w").alias("word"), "n").groupBy("from_id", "word").agg(F.sum("n").alias("uses")), "words")
    authors = used.select("from_id").distinct().count()
    spread = store(used.groupBy("word").agg(F.count(F.lit(1)).alias("a")), "spread")
    scored = used.join(spread, "word").withColumn("score", F.round(F.col("uses") * F.log(F.lit(float(max(authors, 1))) / F.col("a")), 6))
    best = Window.partitionBy("from_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(F.col("from_id").alias("user_id"), "rank", "word", "uses", "score")


USER_KEYWORDS_SQL = r"""
WITH t AS (SELECT from_id, text FROM wall_posts WHERE from_id > 0 UNION ALL SELECT from_id, text FROM wall_comments WHERE from_id > 0),
     w AS (SELECT from_id, nfc_normalize(lower(unnest(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*')))) AS word FROM t),
     u AS (SELECT from_id, word, count(*) AS uses FROM w GROUP BY ALL),
     a AS (SELECT word, count(*) AS a FROM u GROUP BY word),
     s AS (SELECT u.*, round(uses * ln((SELECT count(DISTINCT from_id) FROM u) / a), 6) AS score FROM u JOIN a USING (word))
SELECT from_id AS user_id, CAST(row_number() OVER (PARTITION BY from_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, uses, score
FROM s QUALIFY rank <= 10
"""
