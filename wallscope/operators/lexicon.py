"""Looking emoji up in the sentiment lexicon.

An entry can label a token only if it is a single code point that can start
one, and there are a few thousand of those. Only such entries are read, so the
read is bounded whatever the table holds, and each class goes to the tasks as a
literal set: no join, no shuffle, and per-text counts keep the grain of the text
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.functions.emoji import is_base_code_point

SENTIMENTS = ("pos", "neu", "neg")


class Lexicon:
    """Emoji of each sentiment class, read once from a lexicon table.

    Rows with a NULL emoji, one that no token can equal, or a class other than
    ``pos``, ``neu`` and ``neg`` cannot label anything and are ignored.
    """

    def __init__(self, lexicon: DataFrame):
        single = (F.char_length("emoji") == 1) & is_base_code_point(F.ascii("emoji"))
        rows = lexicon.where(single & F.col("sentiment").isin(*SENTIMENTS)).select("emoji", "sentiment").distinct().collect()
        self.by_class: dict[str, list[str]] = {cls: [] for cls in SENTIMENTS}
        for row in sorted(rows, key=lambda r: (r["sentiment"], r["emoji"])):
            self.by_class[row["sentiment"]].append(row["emoji"])

    def contains(self, cls: str, emoji: Column) -> Column:
        members = self.by_class[cls]
        return emoji.isin(*members) if members else F.lit(False)

    def sentiment(self, emoji: Column) -> Column:
        """Lexicon sentiment of ``emoji``; NULL when unlisted."""
        label = F.lit(None).cast("string")
        for cls in reversed(SENTIMENTS):
            label = F.when(self.contains(cls, emoji), F.lit(cls)).otherwise(label)
        return label

    def counts(self, tokens: Column, prefix: str = "Emoji_") -> list[Column]:
        """``pos``, ``neu`` and ``neg`` occurrence counts of a token array (ints)."""

        def count_of(cls: str) -> Column:
            return F.size(F.filter(tokens, lambda t: self.contains(cls, t["emoji"]))).alias(f"{prefix}{cls}")

        return [count_of(cls) for cls in SENTIMENTS]
