"""Reader for an emoji lexicon kept as one headerless CSV file per class."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lexicon_csv(spark: SparkSession, paths_by_class: dict[str, str]) -> DataFrame:
    """Build an ``(emoji, sentiment)`` table from ``{sentiment: csv_path}``.

    Each file holds one entry per line and no header; the class comes from
    the mapping key. Entries are taken as they stand, without trimming; one with
    a quote, comma or line break is quoted, and quotes in it are doubled. An entry
    repeated in its file counts once. The result has the same shape as the ``emoji_lexicon``
    table and can be validated with ``plans.emoji.check_lexicon``.
    """
    parts = [
        spark.read.schema("emoji STRING")
        .option("header", "false")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
        .select("emoji", F.lit(sentiment).alias("sentiment"))
        for sentiment, path in paths_by_class.items()
    ]
    return reduce(DataFrame.unionByName, parts).where("emoji <> ''").distinct()
