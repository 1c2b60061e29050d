"""As-of joins: for each row, the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallscope.sources.storage import store


def last_before(rows: DataFrame, known: DataFrame, key: str, time: str) -> DataFrame:
    """``rows`` with ``last``, the struct of the latest row of ``known`` with the same ``key`` and an earlier ``time``.

    ``known`` holds the key, the time and columns that can be compared; at equal times the row that is greater in
    these, in their order, is the latest. ``last`` is NULL if there is none, or if
    the key or the time is NULL. No row is compared with another: both tables
    are sorted as one, and the value is carried forward. They are dealt to tasks in
    ranges of key and time, so that a key with very many rows spreads over
    several; what an earlier range ends with is handed on to the next.
    """
    values = [c for c in known.columns if c != key]
    value = F.struct(F.col(time), *[F.col(c) for c in values if c != time])
    asked = rows.select(F.col(key).alias("key"), F.col(time).alias("at"), F.struct(*rows.columns).alias("row"), F.lit(None).cast(known.select(value).schema[0].dataType).alias("value"))
    given = known.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("at"), F.lit(None).cast(asked.schema["row"].dataType).alias("row"), value.alias("value"))
    # At equal times, rows come before what they must not see, since NULL comes first.
    order = ["at", "value"]
    ranged = asked.unionByName(given).repartitionByRange("key", *order).withColumn("part", F.spark_partition_id())
    so_far = Window.partitionBy("part", "key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = store(ranged.withColumn("last", F.last("value", ignorenulls=True).over(so_far)), "ranges")

    # Only keys that go on in a later range leave a row here: one for each range at most.
    ranges = local.groupBy("key", "part").agg(F.max("value").alias("value"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.withColumn("carried", F.last("value", ignorenulls=True).over(before)).where("carried IS NOT NULL").select("key", "part", "carried")
    last = F.when(F.col("at").isNotNull(), F.coalesce("last", "carried"))
    return local.where("row IS NOT NULL").join(carried, ["key", "part"], "left").select("row.*", last.alias("last"))
