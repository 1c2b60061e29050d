"""Feature tables maintained continuously over appended wall rows.

Each stream is a stateful Structured Streaming aggregation: Spark keeps the
running counts in its state store, and progress (source offsets) plus state
live in the query's checkpoint folder, so a restarted query resumes exactly
where the last committed micro-batch ended.

The sink writes, per micro-batch, the rows whose counts changed into a new
attempt folder and then appends a commit record. A micro-batch replayed
after a failure writes a new attempt; readers use one committed attempt per
batch and take each key's row from its latest batch, so replays never
double-count and a partly written attempt is never read. Every few batches
the counts are written as a snapshot, and later batches are filed under it,
so reads list and scan only the newest snapshot and what came after.

Counts do not depend on event time, so no watermark is needed and late rows
always count. The one time-keyed stream (per calendar day) holds one state
row per day, which stays small without eviction.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wallscope.functions.emoji import emoji_tokens
from wallscope.operators.lexicon import Lexicon
from wallscope.sources.storage import try_read
from wallscope.sources.tables import TABLE_SCHEMAS

COMMITS_SCHEMA = "batch_id BIGINT, attempt STRING"


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appended Parquet files of ``table`` under ``folder`` as an unbounded stream."""
    reader = (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("pathGlobFilter", glob)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class StreamSources:
    """Where the streamed tables come from.

    ``folders`` maps a table name to the folder its files are appended to.
    With a single data folder holding a ``<table>.parquet`` file or folder each, use
    :meth:`from_table_files`.
    """

    def __init__(self, folders: dict[str, str], globs: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None):
        self.folders = folders
        self.globs = globs or {}
        self.max_files_per_trigger = max_files_per_trigger

    @classmethod
    def from_table_files(cls, root: str, tables: list[str]) -> "StreamSources":
        # The pattern matches the table's own path, be it one file or a folder of files.
        return cls({t: f"{str(root).rstrip('/')}/{t}.parque[t]" for t in tables})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_stream(
            spark, self.folders[table], table, self.globs.get(table, "*.parquet"),
            self.max_files_per_trigger,
        )


# --- the aggregations --------------------------------------------------------


def incoming_likes_counts(likes: DataFrame) -> DataFrame:
    return (
        likes.where(F.col("likerId") != F.col("ownerId"))
        .groupBy("ownerId", "itemId")
        .agg(F.count("key").alias("incoming_likes"))
    )


def incoming_comments_counts(comments: DataFrame) -> DataFrame:
    return (
        comments.where(F.col("from_id") != F.col("post_owner_id"))
        .groupBy("post_owner_id", "post_id")
        .agg(F.count("id").alias("incoming_comments"))
    )


def emoji_sentiment_counts(posts: DataFrame, comments: DataFrame, lex: Lexicon) -> DataFrame:
    texts = posts.select("from_id", "text").unionByName(comments.select("from_id", "text"))
    tokenized = texts.select("from_id", emoji_tokens("text").alias("tokens"))
    scored = tokenized.select("from_id", *lex.counts(F.col("tokens")))
    return scored.groupBy("from_id").agg(
        F.sum("Emoji_pos").cast("bigint").alias("Emoji_pos"),
        F.sum("Emoji_neu").cast("bigint").alias("Emoji_neu"),
        F.sum("Emoji_neg").cast("bigint").alias("Emoji_neg"),
    )


def user_activity_counts(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    def tagged(df: DataFrame, uid: str, p: Column, r: Column, c: int, l_: int) -> DataFrame:
        return df.select(
            F.col(uid).alias("from_id"), p.alias("p"), r.alias("r"), F.lit(c).alias("c"), F.lit(l_).alias("l")
        )

    acts = reduce(
        DataFrame.unionByName,
        [
            tagged(posts, "from_id", F.lit(1), F.when(F.col("is_reposted"), 1).otherwise(0), 0, 0),
            tagged(comments, "from_id", F.lit(0), F.lit(0), 1, 0),
            tagged(likes, "likerId", F.lit(0), F.lit(0), 0, 1),
        ],
    )
    return (
        acts.where(F.col("from_id") > 0)
        .groupBy("from_id")
        .agg(
            F.sum("p").cast("bigint").alias("posts"),
            F.sum("r").cast("bigint").alias("reposts"),
            F.sum("c").cast("bigint").alias("comments"),
            F.sum("l").cast("bigint").alias("likes"),
        )
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# DuckDB statement for the per-day result, used by the tests.
DAILY_ACTIVITY_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', date) AS DATE) AS day, 1 AS p, 0 AS c FROM wall_posts
           UNION ALL SELECT CAST(timezone('UTC', date) AS DATE), 0, 1 FROM wall_comments)
SELECT day, CAST(sum(p) AS BIGINT) AS posts, CAST(sum(c) AS BIGINT) AS comments FROM r GROUP BY day
"""


def daily_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    rows = posts.select(utc_day(F.col("date")).alias("day"), F.lit(1).alias("p"), F.lit(0).alias("c")).unionByName(
        comments.select(utc_day(F.col("date")).alias("day"), F.lit(0).alias("p"), F.lit(1).alias("c"))
    )
    return rows.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("p").cast("bigint").alias("posts"), F.sum("c").cast("bigint").alias("comments")
    )


# --- running, committing and reading -----------------------------------------
#
# Layout under ``out``:
#   updates/after=<S>/batch_id=<B>/attempt=<A>/   changed rows of batch B
#   commits/after=<S>/                            (B, A) once B's rows are complete
#   snapshots/upto=<S>/attempt=<A>/               all counts as of batch S
#   snapshot_commits/<S>-<A>/                     (S, A) once the snapshot is complete
# Batch B is filed under the newest snapshot S < B (-1 before the first), so a
# reader lists only the snapshot it starts from and the batches written since.

SNAPSHOT_COMMITS_SCHEMA = "upto BIGINT, attempt STRING"
NO_SNAPSHOT = -1


def _newest_snapshot(spark: SparkSession, out: str, below: int | None = None) -> tuple[int, str] | None:
    """``(upto, attempt)`` of the newest committed snapshot (optionally with upto < ``below``)."""
    commits = try_read(spark, f"{out}/snapshot_commits/*", SNAPSHOT_COMMITS_SCHEMA)
    if commits is None:
        return None
    if below is not None:
        commits = commits.where(F.col("upto") < below)
    row = (
        commits.groupBy("upto")
        .agg(F.min("attempt").alias("attempt"))
        .orderBy(F.desc("upto"))
        .limit(1)
        .first()
    )
    return None if row is None else (row["upto"], row["attempt"])


def _snapshot_exists(spark: SparkSession, out: str, upto: int) -> bool:
    commits = try_read(spark, f"{out}/snapshot_commits/*", SNAPSHOT_COMMITS_SCHEMA)
    return commits is not None and not commits.where(F.col("upto") == upto).isEmpty()


def _committed_updates(spark: SparkSession, out: str, schema: str, generation: int) -> DataFrame | None:
    commits = try_read(spark, f"{out}/commits/after={generation}", COMMITS_SCHEMA)
    if commits is None:
        return None
    updates = spark.read.schema(f"{schema}, batch_id BIGINT, attempt STRING").parquet(
        f"{out}/updates/after={generation}"
    )
    chosen = (
        commits.where(F.col("batch_id") > generation)
        .groupBy("batch_id")
        .agg(F.min("attempt").alias("attempt"))
    )
    return updates.join(chosen, ["batch_id", "attempt"], "left_semi")


def current_counts(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The latest committed count of every key written under ``out``.

    Reads the newest snapshot (if any) plus the committed batches after it,
    and keeps each key's row from its latest batch.
    """
    newest = _newest_snapshot(spark, out)
    upto = newest[0] if newest else NO_SNAPSHOT
    parts = []
    if newest:
        path = f"{out}/snapshots/upto={upto}/attempt={newest[1]}"
        parts.append(spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(upto)))
    updates = _committed_updates(spark, out, schema, upto)
    if updates is not None:
        parts.append(updates.drop("attempt"))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in spark.createDataFrame([], schema).columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out: str, keys: list[str], schema: str, upto: int) -> None:
    """Write the counts as of batch ``upto`` as a snapshot, then commit it.

    Later reads start from the snapshot, so their cost follows the number of
    keys and the batches since, not the age of the stream.
    """
    attempt = uuid.uuid4().hex
    current = current_counts(spark, out, keys, schema)
    current.write.mode("errorifexists").parquet(f"{out}/snapshots/upto={upto}/attempt={attempt}")
    spark.createDataFrame([(upto, attempt)], SNAPSHOT_COMMITS_SCHEMA).coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{out}/snapshot_commits/{upto}-{attempt}")


def _batch_writer(out: str, keys: list[str], schema: str, compact_every: int):
    # Snapshots this run knows of, newest last: the newest one before the run's
    # first batch, that batch's own snapshot if a previous run took it, and
    # every snapshot taken since. Batch ids only grow within a run.
    known: list[int] | None = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal known
        spark = batch.sparkSession
        if known is None:
            before = _newest_snapshot(spark, out, below=batch_id)
            known = [before[0]] if before else []
            if _snapshot_exists(spark, out, batch_id):
                known.append(batch_id)
        earlier = [u for u in known if u < batch_id]
        generation = max(earlier) if earlier else NO_SNAPSHOT
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(
            f"{out}/updates/after={generation}/batch_id={batch_id}/attempt={attempt}"
        )
        spark.createDataFrame([(batch_id, attempt)], COMMITS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{out}/commits/after={generation}")
        if compact_every > 0 and batch_id > 0 and batch_id % compact_every == 0 and batch_id not in known:
            compact(spark, out, keys, schema, batch_id)
            known = sorted(known + [batch_id])

    return write


def start_counts(counts: DataFrame, out: str, keys: list[str], schema: str, available_now: bool = True,
                 processing_time: str | None = None, compact_every: int = 100, output_mode: str = "update") -> StreamingQuery:
    """Start maintaining ``counts`` (a streaming aggregation on ``keys``) into ``out``.

    ``output_mode`` is "append" for operators that return each changed row by themselves.

    Progress and state are kept in ``out/_checkpoint``; starting again with
    the same ``out`` resumes. ``available_now`` processes what has arrived
    and stops; otherwise the query runs on a ``processing_time`` trigger.
    Every ``compact_every`` micro-batches a snapshot of the counts is
    written so that reads stay proportional to the number of keys. A
    snapshot rewrites every key, so the interval trades snapshot cost
    against how many batches of changes a read has to merge.
    """
    writer = (
        counts.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(_batch_writer(out, keys, schema, compact_every))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- the five streams --------------------------------------------------------

INCOMING_LIKES_SCHEMA = "ownerId BIGINT, itemId BIGINT, incoming_likes BIGINT"
INCOMING_COMMENTS_SCHEMA = "post_owner_id BIGINT, post_id BIGINT, incoming_comments BIGINT"
EMOJI_SENTIMENT_SCHEMA = "from_id BIGINT, Emoji_pos BIGINT, Emoji_neu BIGINT, Emoji_neg BIGINT"
USER_ACTIVITY_SCHEMA = "from_id BIGINT, posts BIGINT, reposts BIGINT, comments BIGINT, likes BIGINT"
DAILY_ACTIVITY_SCHEMA = "day DATE, posts BIGINT, comments BIGINT"


def incoming_likes_stream(spark: SparkSession, sources: StreamSources, out: str, compact_every: int = 100) -> DataFrame:
    """Process all arrived likes into ``out`` and return the current per-item counts."""
    keys = ["ownerId", "itemId"]
    counts = incoming_likes_counts(sources.read(spark, "wall_likes"))
    run_to_end(start_counts(counts, out, keys, INCOMING_LIKES_SCHEMA, compact_every=compact_every))
    return current_counts(spark, out, keys, INCOMING_LIKES_SCHEMA)


def incoming_comments_stream(spark: SparkSession, sources: StreamSources, out: str, compact_every: int = 100) -> DataFrame:
    """Process all arrived comments into ``out`` and return the current per-post counts."""
    keys = ["post_owner_id", "post_id"]
    counts = incoming_comments_counts(sources.read(spark, "wall_comments"))
    run_to_end(start_counts(counts, out, keys, INCOMING_COMMENTS_SCHEMA, compact_every=compact_every))
    return current_counts(spark, out, keys, INCOMING_COMMENTS_SCHEMA)


def emoji_sentiment_stream(spark: SparkSession, sources: StreamSources, lexicon: DataFrame, out: str, compact_every: int = 100) -> DataFrame:
    """Process all arrived posts and comments into ``out``; current per-author sentiment."""
    counts = emoji_sentiment_counts(
        sources.read(spark, "wall_posts"), sources.read(spark, "wall_comments"), Lexicon(lexicon)
    )
    run_to_end(start_counts(counts, out, ["from_id"], EMOJI_SENTIMENT_SCHEMA, compact_every=compact_every))
    return current_counts(spark, out, ["from_id"], EMOJI_SENTIMENT_SCHEMA)


def user_activity_stream(spark: SparkSession, sources: StreamSources, out: str, compact_every: int = 100) -> DataFrame:
    """Process all arrived activity into ``out``; current per-user authored activity."""
    counts = user_activity_counts(
        sources.read(spark, "wall_posts"), sources.read(spark, "wall_comments"), sources.read(spark, "wall_likes")
    )
    run_to_end(start_counts(counts, out, ["from_id"], USER_ACTIVITY_SCHEMA, compact_every=compact_every))
    return current_counts(spark, out, ["from_id"], USER_ACTIVITY_SCHEMA).select(
        "from_id", "posts", (F.col("posts") - F.col("reposts")).alias("original_posts"), "reposts", "comments", "likes"
    )


def daily_activity_stream(spark: SparkSession, sources: StreamSources, out: str, compact_every: int = 100) -> DataFrame:
    """Process all arrived posts and comments into ``out``; current per-day counts."""
    counts = daily_counts(sources.read(spark, "wall_posts"), sources.read(spark, "wall_comments"))
    run_to_end(start_counts(counts, out, ["day"], DAILY_ACTIVITY_SCHEMA, compact_every=compact_every))
    return current_counts(spark, out, ["day"], DAILY_ACTIVITY_SCHEMA)
