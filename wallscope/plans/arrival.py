"""Late rows: rows that arrived after rows dated later than themselves.

Arrival order is file order: files by path, rows by their position in the
file (Parquet scans expose both as ``_metadata`` fields). A row is late when
some earlier-arriving row carries a later date; how late is the gap to the
latest date seen before it. This sizes the lateness that incremental
consumers (the streaming tables) must tolerate.

The "latest date seen before each row" is an exclusive running maximum over
the whole table, computed as a two-level parallel scan: rows are
range-partitioned by arrival order, each range partition computes its own
running maximum with a window, and the maxima of whole partitions (one row
per partition, so bounded by the partition count, not the data) supply what
came before each partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallscope.operators.relational import shuffle_partitions
from wallscope.sources.storage import work_root
from wallscope.streaming.incremental import utc_day

ORDER = ["file", "row"]


def arrivals(scan: DataFrame) -> DataFrame:
    """``file, row, date`` from a Parquet scan (arrival position and date of each row)."""
    return scan.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        "date",
    )


def latest_before(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Adds ``before``: the latest ``date`` among rows that arrived earlier (NULL for the first)."""
    spark = rows.sparkSession
    work_root(spark)  # reliable checkpoints need the shared folder
    parts = partitions or shuffle_partitions(spark)
    ranged = rows.repartitionByRange(parts, *ORDER).withColumn("part", F.spark_partition_id())
    within = Window.partitionBy("part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("local_before", F.max("date").over(within)).checkpoint()
    # One row per range partition: the latest date of all earlier partitions.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy("part")
        .agg(F.max("date").alias("part_max"))
        .withColumn("earlier_max", F.max("part_max").over(earlier))
        .select("part", "earlier_max")
    )
    return local.join(offsets, "part", "left").select(
        *rows.columns, F.greatest("local_before", "earlier_max").alias("before")
    )


def late_rows_by_day(rows: DataFrame, table_name: str) -> DataFrame:
    """Per UTC day of ``date``: rows, late rows and the largest lateness in hours."""
    scanned = latest_before(rows.where(F.col("date").isNotNull()))
    lateness = (F.unix_micros("before") - F.unix_micros("date")) / F.lit(3_600_000_000.0)
    is_late = F.col("before") > F.col("date")
    return scanned.groupBy(utc_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late).alias("late_rows"),
        F.max(F.when(is_late, lateness)).alias("max_hours_late"),
    ).select(F.lit(table_name).alias("table_name"), "day", "rows", "late_rows", "max_hours_late")


def late_row_report(posts_scan: DataFrame, comments_scan: DataFrame) -> DataFrame:
    """Late rows per table and day for the posts and comments tables (given as Parquet scans)."""
    parts = [
        late_rows_by_day(arrivals(posts_scan), "wall_posts"),
        late_rows_by_day(arrivals(comments_scan), "wall_comments"),
    ]
    return reduce(DataFrame.unionByName, parts)
