"""Small relational building blocks shared by several plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_mean(df: DataFrame, key: str, value: str, maximum: str, mean: str) -> DataFrame:
    """Largest and mean of ``value`` per ``key``."""
    return df.groupBy(key).agg(
        F.max(value).cast("bigint").alias(maximum), F.avg(value).alias(mean)
    )


def shuffle_partitions(spark) -> int:
    """The session's shuffle partition count, or the default parallelism if it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        return int(value)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
