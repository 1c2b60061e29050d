"""Quality rules whose limits adapt to each language and source.

Fixed limits for symbols, repeated lines or word length suit one kind of text
and reject another. Here the values of all documents of a language and source
go into quantile sketches, which merge across tasks, and the limits follow
from the sketches: a value is odd if it lies far outside the range in which most
documents of its own kind lie. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.sources.storage import store

#: The adaptive measures. Shares are the logarithm of the odds, with half a find added on either side: so a text
#: without finds still says how rare they may be, and a few finds in a short text weigh little.
MEASURES = {
    "symbols": "ln((n_symbols + 0.5) / (word_chars - n_symbols + 0.5))",
    "lines": "ln((n_dup_lines + 0.5) / (n_lines - n_dup_lines + 0.5))",
    "repeats": "ln((n_repeat_words + 0.5) / (n_words - n_repeat_words + 0.5))",
    "length": "word_chars / n_words",
}
#: How many times the distance from the median to the lower or upper quartile is odd. Quartiles hold still even if a quarter of all texts is spoilt.
FAR = 8.0
#: So many documents of a group weigh as much as all groups together.
PRIOR = 20


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that stand in the text twice or more.

    The runs' hashes are sorted together with their places; equal neighbours
    repeat. Each place then adds the words that the one before did not cover.
    """
    runs = F.when(F.size(words) > 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))
    hash_at = lambda s, i: F.get(s, i)["h"]
    places = _let(F.sort_array(runs), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: (x["h"] == F.coalesce(hash_at(s, k + 1), F.bitwise_not(x["h"]))) | (x["h"] == F.coalesce(F.when(k > 0, hash_at(s, k - 1)), F.bitwise_not(x["h"])))),
        lambda x: x["i"])))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(places, start, lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")), lambda a: a["n"])
    return F.coalesce(covered, F.lit(0))


def text_measures(text: Column) -> Column:
    """Struct of a text's counts (long): words, characters in words, symbols, repeated lines and words; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(of_words.alias("w"), of_lines.alias("l"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))


def judge_quality(df: DataFrame, text: str = "text", group: tuple[str, ...] = ("lang", "source"), keep: list[str] | None = None,
                  min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """``df`` with its texts' counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated``
    of them in repeated runs of three. ``kept``: not that, and no measure of
    :data:`MEASURES` is odd for the document's group. A null text counts as empty.
    Null groups are groups of their own. Columns named like an added one are replaced; ``keep`` limits
    the columns of ``df`` that are returned.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    kept = [c for c in (df.columns if keep is None else keep) if c not in added]
    groups = [F.col(f"`{c}`").cast("string").alias(f"g{i}") for i, c in enumerate(group)]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.struct(*groups).alias("kind"), text_measures(F.col(f"`{text}`")).alias("m"))
    rows = store(rows.select("row", "kind", "m.w.*", "m.l.*", "m.n_symbols"), "measures")
    values = {k: F.expr(f"case when n_words > 0 and n_lines > 0 then {v} end") for k, v in MEASURES.items()}

    sketches = store(rows.groupBy("kind").agg(*[F.kll_sketch_agg_double(v).alias(k) for k, v in values.items()]), "sketches")
    overall = sketches.agg(*[F.kll_merge_agg_double(k).alias(k) for k in MEASURES]).select(*[_quartiles(F.col(k)).alias(k) for k in MEASURES]).first()
    limits = store(sketches.select(F.col("kind").alias("limit_kind"), *[_limits(F.col(k), overall[k]).alias(k) for k in MEASURES]), "limits")

    odd = F.lit(False)
    for k, v in values.items():
        odd |= F.coalesce((v < F.col(k)["low"]) | (v > F.col(k)["high"]), F.lit(False))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = rows.join(limits, F.col("kind").eqNullSafe(F.col("limit_kind")), "left")
    return judged.select("row.*", *added[:5], failed.alias("base_failed"), (~failed & ~odd).alias("kept"))


def _quartiles(sketch: Column) -> Column:
    """Lower quartile, median and upper quartile; null if the sketch holds nothing."""
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))


def _limits(own: Column, overall: list[float] | None) -> Column:
    """The lowest and highest usual value of a group; null where not even all groups together show any spread.

    Median and distances to the quartiles are the group's own, drawn towards those of all groups if it has few documents.
    """
    lower, median, upper = overall or (0.0, 0.0, 0.0)
    n = F.kll_sketch_get_n_double(own)
    mean = lambda value, usual: (n * F.coalesce(value, F.lit(0.0)) + PRIOR * usual) / (n + PRIOR)

    def limits(q: Column) -> Column:
        low, middle, high = (F.get(q, F.lit(i)) for i in range(3))
        below, above, centre = mean(middle - low, median - lower), mean(high - middle, upper - median), mean(middle, median)
        return F.struct(F.when(below > 0, centre - FAR * below).alias("low"), F.when(above > 0, centre + FAR * above).alias("high"))

    return _let(_quartiles(own), limits)
