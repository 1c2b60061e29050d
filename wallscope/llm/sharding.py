"""Shuffled training shards from a corpus of any size, by a two-pass external shuffle.

The first pass scatters the records uniformly over buckets that fit a task's
memory, by a seeded hash of each record's place in the input, and stores them.
The second pass puts each bucket's records into a Fisher-Yates order. The
buckets one after another form one random order of the corpus, which is cut
into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wallscope.sources.storage import store

MIB = 1 << 20


def shard_documents(df: DataFrame, shards: int = 8, text: str = "text", seed: int = 42, bucket_bytes: int = 16 * MIB) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).

    Every row gets a slot, also one with a null or empty text, a repeated one
    or one without an id. Columns named ``shard`` or ``slot`` are replaced. A
    source, key or text that makes up much of the corpus spreads like the
    rest, since only a row's place decides its bucket.
    """
    total = df.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")).cast("long") + 64)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    placed = df.select(row, F.monotonically_increasing_id().alias("id"))
    scattered = store(placed.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(buckets))), "scattered")

    # Row counts before each bucket, in two steps, so that no task sees all buckets of a large corpus.
    sizes = scattered.groupBy("bucket").agg(F.count(F.lit(1)).cast("int").alias("n")).withColumn("part", F.floor(F.col("bucket") / 4096))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(W.orderBy("part")).alias("start"))
    rows = parts.join(sizes, "part").select(
        "bucket", (F.col("start") + before(W.partitionBy("part").orderBy("bucket"))).alias("start"),
        F.shuffle(F.sequence(F.lit(0), F.col("n") - 1), seed).alias("order"))
    orders = store(rows, "orders")

    n = scattered.count()
    nth = F.row_number().over(W.partitionBy("bucket").orderBy("id")) - 1
    at = F.col("start") + F.get("order", F.col("nth"))
    # Shard s takes the places from floor(s * n / shards) up to where the next one begins.
    shard = F.expr(f"cast(({shards}L * (at + 1) - 1) div {max(n, 1)}L as int)")
    return (scattered.withColumn("nth", nth).join(orders, "bucket").withColumn("at", at)
            .withColumn("shard", shard)
            .select("row.*", "shard", (F.col("at") - F.expr(f"shard * {n}L div {shards}")).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`shard_documents` as one folder a shard, whose files hold its slots in order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
