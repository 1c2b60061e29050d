"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, key: str, value: str, low_bits: int = 24) -> DataFrame:
    """``(key, median)`` of the non-negative BIGINT ``value``; the mean of the middle two for an even count.

    Values are counted by all but their lowest bits, which shows where the
    middle lies, and then one by one in that range alone. Tasks count before
    anything is shuffled, so what a hot key brings to one task depends on the range of
    its values and not on its number of rows.
    """
    counted = df.groupBy(key, F.shiftright(value, low_bits).alias("high"), F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    whole = Window.partitionBy(key)
    ranges = (
        df.groupBy(key, F.shiftright(value, low_bits).alias("high")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(whole))
        .withColumn("upto", F.sum("n").over(whole.orderBy("high").rowsBetween(Window.unboundedPreceding, 0)))
        .select(key, "high", (F.col("upto") - F.col("n")).alias("skipped"), "upto",
                F.expr("(total + 1) div 2").alias("lower"), F.expr("(total + 2) div 2").alias("upper"))
    )

    def hits(first: Column, last: Column) -> Column:
        """How many of the two middle ranks lie after ``first`` and up to ``last``."""
        return sum(((F.col(rank) > first) & (F.col(rank) <= last)).cast("int") for rank in ("lower", "upper"))

    middle = ranges.where(hits(F.col("skipped"), F.col("upto")) > 0).drop("upto")
    inside = Window.partitionBy(key, "high").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("skipped") + F.col("within")
    return (
        counted.join(middle, [key, "high"])
        .withColumn("within", F.sum("n").over(inside))
        .withColumn("hits", hits(last - F.col("n"), last))
        .groupBy(key)
        .agg((F.sum(F.col("v") * F.col("hits")) / 2).alias("median"))
    )
