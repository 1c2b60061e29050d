"""Session settings for running the queries on large inputs.

``configure`` fills in settings that the deployment did not set itself
(anything in the cluster's Spark configuration wins) and sizes the initial
number of shuffle partitions from the bytes of the input tables, so that
each shuffle partition starts near ``target_partition_bytes`` and adaptive
execution coalesces or splits from there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wallscope.sources.tables import TABLE_SCHEMAS, table_path

MIB = 1024 * 1024

# Settings applied unless the deployment configured them.
DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MIB),
    "spark.sql.files.maxPartitionBytes": str(256 * MIB),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def input_bytes(spark: SparkSession, root: str, tables: list[str] | None = None) -> int:
    """Total size of the input tables that are there, listed by Spark without reading their contents."""
    path = table_path(root, f"{{{','.join(tables or TABLE_SCHEMAS)}}}")
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("length")
    )
    return int(listing.agg(F.sum("length")).first()[0] or 0)


def shuffle_partitions_for(total_bytes: int, target_partition_bytes: int = 128 * MIB,
                           minimum: int = 200) -> int:
    """Initial shuffle partitions so each holds about ``target_partition_bytes`` of input."""
    wanted = -(-total_bytes // target_partition_bytes)
    return max(minimum, wanted)


def configure(spark: SparkSession, root: str | None = None) -> None:
    """Apply :data:`DEFAULTS` and, given the data folder, size shuffle partitions."""
    deployed = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not deployed.contains(key):
            spark.conf.set(key, value)
    if root is not None and not deployed.contains("spark.sql.shuffle.partitions"):
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes(spark, root))))
