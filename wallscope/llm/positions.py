"""Places of rows in a global order, without bringing all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wallscope.sources.storage import store


def with_positions(df: DataFrame, order: list[str], within: str | None = None) -> DataFrame:
    """``df``, stored, with ``position`` (from 0, in ascending ``order``) and ``size`` (how many rows are counted).

    With ``within``, a column without nulls, each of its values has positions of
    its own. The rows are dealt in ranges and sorted there; only one row for
    each range and value is needed to know how many come before. Nulls come
    first; the places of rows equal in ``order`` are any, but fixed.
    """
    keys = ([within] if within else []) + order
    ranked = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    rows = store(ranked, "ordered").withColumn("part", F.shiftright("at", 33))
    group = [within] if within else []
    runs = rows.groupBy(*group, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    all_parts = W.partitionBy(*group) if group else W.partitionBy(F.lit(0))
    earlier = all_parts.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    runs = runs.select(*group, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(all_parts).alias("size"))
    return rows.join(runs, [*group, "part"]).select(*df.columns, (F.col("at") + F.col("shift")).alias("position"), "size")
