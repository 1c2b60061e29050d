"""Visits and answers, kept up to date from the live feed of actions.

The feed delivers most actions at once and some up to a day late. Streams
therefore wait a day (:data:`MOST_LATE`) behind the latest action: until then a
visit can still grow and a post can still be answered; afterwards its state
is dropped. Rows that come later than that go to a table of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wallscope.sources.storage import try_read
from wallscope.streaming.incremental import StreamSources, current_counts, run_to_end, start_counts

HOUR = 3_600_000_000
#: Rows received this long after their time, in microseconds, still count.
MOST_LATE = 24 * HOUR
#: How far event time is held back. A second more, as Spark drops rows that are exactly at the limit.
HELD_BACK = "86401 seconds"
#: Actions this far apart, in microseconds, belong to different visits.
SILENCE = HOUR // 2

SESSION_KEYS = ["user_id", "started_at"]
SESSION_SCHEMA = "user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, actions BIGINT"


def timed(feed: DataFrame) -> DataFrame:
    """``feed`` with ``at``, when an action happened, or was received if that is unknown."""
    return feed.withColumn("at", F.coalesce("happened_at", "received_at"))


def _delay() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("at")


def in_time(feed: DataFrame) -> DataFrame:
    """The rows of a timed feed that count: received no earlier than they happened and a day later at most."""
    return feed.where(_delay().between(0, MOST_LATE))


def too_late(feed: DataFrame) -> DataFrame:
    """The rows of a timed feed that were received too late to count."""
    return feed.where(_delay() > MOST_LATE)


def _start_appending(rows: DataFrame, out: str, name: str) -> StreamingQuery:
    """Start adding ``rows`` to the table ``out/name``, each once; progress is kept beside it."""
    return (rows.writeStream.format("parquet").option("path", f"{out}/{name}").option("checkpointLocation", f"{out}/_{name}_checkpoint")
            .trigger(availableNow=True).start())


# --- visits --------------------------------------------------------------------


def merge_sessions(starts: np.ndarray, ends: np.ndarray, actions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sessions (or single actions) of one user, with those joined that less than :data:`SILENCE` parts."""
    order = np.argsort(starts, kind="stable")
    starts, ends, actions = starts[order], np.maximum.accumulate(ends[order]), actions[order]
    first = np.flatnonzero(np.append(True, starts[1:] - ends[:-1] >= SILENCE))
    return starts[first], np.append(ends[first[1:] - 1], ends[-1]), np.add.reduceat(actions, first)


def _update_sessions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The sessions of one user that new actions changed; a session that became part of another returns with no actions.

    The state holds the sessions that a late action could still reach.
    """
    held = [np.array(x, np.int64) for x in (state.get if state.exists else ([], [], []))]
    times = [b["micros"].to_numpy(np.int64) for b in batches]
    new = np.concatenate(times) if times else np.zeros(0, np.int64)
    if len(new):
        starts, ends, actions = merge_sessions(np.append(held[0], new), np.append(held[1], new), np.append(held[2], np.ones_like(new)))
        before = {s: (e, n) for s, e, n in zip(*(x.tolist() for x in held))}
        now = {s: (e, n) for s, e, n in zip(starts.tolist(), ends.tolist(), actions.tolist())}
        rows = [(key[0], s, *x) for s, x in now.items() if before.get(s) != x] + [(key[0], s, e, 0) for s, (e, _) in before.items() if s not in now]
        yield pd.DataFrame(rows, columns=["user_id", "started", "ended", "actions"])
        held = [starts, ends, actions]
    open_ones = held[1] + SILENCE > state.getCurrentWatermarkMs() * 1000
    if open_ones.any():
        state.update(tuple(x[open_ones].tolist() for x in held))
        state.setTimeoutTimestamp(int(held[1].max() + SILENCE) // 1000 + 1)
    elif state.exists:
        state.remove()


def session_changes(feed: DataFrame) -> DataFrame:
    """New and changed sessions of a streamed feed, each row with the whole session as it then is."""
    actions = in_time(timed(feed)).where("actor_id > 0").withWatermark("at", HELD_BACK).dropDuplicates()
    changed = actions.select(F.col("actor_id").alias("user_id"), "at", F.unix_micros("at").alias("micros")).groupBy("user_id").applyInPandasWithState(
        _update_sessions, "user_id long, started long, ended long, actions long", "starts array<long>, ends array<long>, actions array<long>",
        "append", GroupStateTimeout.EventTimeTimeout)
    return changed.select("user_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "actions")


def user_sessions_stream(spark: SparkSession, sources: StreamSources, out: str, compact_every: int = 100) -> DataFrame:
    """Process all actions received into ``out`` and return every user's visits so far, open ones included.

    Rows received too late are added to the table ``out/late``.
    """
    feed = sources.read(spark, "wall_feed")
    late = _start_appending(too_late(timed(feed)).drop("at"), out, "late")
    run_to_end(start_counts(session_changes(feed), out, SESSION_KEYS, SESSION_SCHEMA, compact_every=compact_every, output_mode="append"))
    run_to_end(late)
    return current_counts(spark, out, SESSION_KEYS, SESSION_SCHEMA).where("actions > 0")


USER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT *, coalesce(happened_at, received_at) AS moment FROM wall_feed WHERE actor_id > 0),
     t AS (SELECT actor_id, moment, moment - lag(moment) OVER (PARTITION BY actor_id ORDER BY moment) < INTERVAL 30 MINUTE AS goes_on
           FROM r WHERE received_at BETWEEN moment AND moment + INTERVAL 24 HOUR),
     s AS (SELECT actor_id, moment, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY actor_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS n FROM t)
SELECT actor_id AS user_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS actions FROM s GROUP BY actor_id, n
"""


# --- answers -------------------------------------------------------------------

POSTED_SCHEMA = "owner_id BIGINT, post_id BIGINT, posted_at TIMESTAMP"
ANSWERED_SCHEMA = f"{POSTED_SCHEMA}, answered_at TIMESTAMP, answer BIGINT"


def new_posts(feed: DataFrame) -> DataFrame:
    """Posts and reposts of a feed, once for each row that reports them."""
    return _only(in_time(timed(feed)), "action IN ('post', 'repost')").select("owner_id", "post_id", F.col("at").alias("posted_at"))


def _only(feed: DataFrame, condition: str) -> DataFrame:
    """The rows of a timed feed that meet ``condition``, while all rows move its watermark.

    Spark would filter first if the condition didn't depend on the time. The
    watermark would then stand still as long as no such row comes.
    """
    return feed.withWatermark("at", HELD_BACK).where(F.when(F.expr(condition), F.col("at")).isNotNull())


def answered_posts(feed: DataFrame) -> DataFrame:
    """Posts of a streamed feed with each comment that others made within a day, joined as two streams.

    A post without one comes once, with NULL, as soon as none can arrive in time any more.
    """
    comments = _only(in_time(timed(feed)), "action = 'comment' AND actor_id <> owner_id").select(
        F.col("owner_id").alias("wall"), F.col("post_id").alias("item"), F.col("at").alias("answered_at"), F.xxhash64(*feed.columns).alias("answer"))
    soon = F.expr("owner_id = wall AND post_id = item AND answered_at >= posted_at AND answered_at < posted_at + INTERVAL 24 HOURS")
    return new_posts(feed).join(comments, soon, "left").select("owner_id", "post_id", "posted_at", "answered_at", "answer")


def post_answers(posts: DataFrame, answered: DataFrame) -> DataFrame:
    """One row per post from the tables that the streams write.

    A post may have been reported at several times; the earliest counts, with
    the answers that were joined to it. All is summed in steps on ever shorter
    keys, so that a post with very many answers is counted in many tasks.
    """
    each = answered.where("answer IS NOT NULL").groupBy("owner_id", "post_id", "posted_at", "answer").agg(F.min("answered_at").alias("at"))
    counted = each.groupBy("owner_id", "post_id", "posted_at").agg(F.count(F.lit(1)).alias("answers"), F.min("at").alias("first_answer_at"))
    silent = posts.select("owner_id", "post_id", "posted_at", F.lit(0).cast("bigint").alias("answers"), F.lit(None).cast("timestamp").alias("first_answer_at"))
    first = F.min(F.struct("posted_at", (-F.col("answers")).alias("minus"), "first_answer_at")).alias("x")
    return counted.unionByName(silent).groupBy("owner_id", "post_id").agg(first).select(
        "owner_id", "post_id", "x.posted_at", (-F.col("x.minus")).alias("answers"), "x.first_answer_at")


def unanswered_posts(spark: SparkSession, out: str) -> DataFrame:
    """``(owner_id, post_id, posted_at)`` of the posts that stay without an answer, as far as that is certain."""
    answered = _written(spark, out, "answers", ANSWERED_SCHEMA)
    first = answered.groupBy("owner_id", "post_id").agg(F.min(F.struct("posted_at", "answer")).alias("x"))
    return first.where("x.answer IS NULL").select("owner_id", "post_id", "x.posted_at")


def post_answers_stream(spark: SparkSession, sources: StreamSources, out: str) -> DataFrame:
    """Process all actions received into ``out`` and return every new post with its answers within a day so far."""
    feed = lambda: sources.read(spark, "wall_feed")
    queries = [_start_appending(new_posts(feed()), out, "posts"), _start_appending(answered_posts(feed()), out, "answers")]
    for query in queries:
        run_to_end(query)
    return post_answers(_written(spark, out, "posts", POSTED_SCHEMA), _written(spark, out, "answers", ANSWERED_SCHEMA))


def _written(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    found = try_read(spark, f"{out}/{name}", schema)
    return spark.createDataFrame([], schema) if found is None else found


POST_ANSWERS_SQL = """
WITH r AS (SELECT DISTINCT *, coalesce(happened_at, received_at) AS moment FROM wall_feed),
     t AS (SELECT * FROM r WHERE received_at BETWEEN moment AND moment + INTERVAL 24 HOUR),
     p AS (SELECT owner_id, post_id, min(moment) AS posted_at FROM t WHERE action IN ('post', 'repost') GROUP BY owner_id, post_id)
SELECT p.owner_id, p.post_id, posted_at, count(c.moment) AS answers, min(c.moment) AS first_answer_at
FROM p LEFT JOIN t c ON c.action = 'comment' AND c.actor_id <> c.owner_id AND c.owner_id = p.owner_id AND c.post_id = p.post_id
     AND c.moment >= posted_at AND c.moment < posted_at + INTERVAL 24 HOUR
GROUP BY p.owner_id, p.post_id, posted_at
"""


# --- trends --------------------------------------------------------------------

REACTION_SCHEMA = "hour TIMESTAMP, owner_id BIGINT, post_id BIGINT, actor_id BIGINT"


def reactions(feed: DataFrame) -> DataFrame:
    """Who reacted to which post in which UTC hour: likes, comments and, for the post copied, reposts by others."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("at") / F.lit(HOUR)) * F.lit(HOUR))
    copied = F.col("action") == "repost"
    of = lambda own, source: F.when(copied, F.col(f"repost_info.{source}")).otherwise(F.col(own)).alias(own)
    rows = timed(feed).where("action IN ('like', 'comment', 'repost')").select(hour.alias("hour"), of("owner_id", "orig_owner_id"), of("post_id", "orig_post_id"), "actor_id")
    return rows.where("actor_id <> owner_id AND post_id IS NOT NULL")


def top_posts(reacted: DataFrame, most: int = 10) -> DataFrame:
    """Per hour, the ``most`` posts with the most users behind distinct ``reacted`` rows."""
    users = reacted.groupBy("hour", "owner_id", "post_id").agg(F.count(F.lit(1)).alias("users"))
    best = Window.partitionBy("hour").orderBy(F.desc("users"), "owner_id", "post_id")
    return users.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("hour", "rank", "owner_id", "post_id", "users")


def trending_posts_stream(spark: SparkSession, sources: StreamSources, out: str) -> DataFrame:
    """Process all actions received into ``out`` and return the ten posts of each hour that most users reacted to.

    Late actions count in their own hour, however late. The stream therefore
    remembers each user's reaction to each post for good.
    """
    new = reactions(sources.read(spark, "wall_feed")).dropDuplicates()
    run_to_end(_start_appending(new, out, "reactions"))
    return top_posts(_written(spark, out, "reactions", REACTION_SCHEMA))


TRENDING_POSTS_SQL = """
WITH r AS (SELECT date_trunc('hour', coalesce(happened_at, received_at)) AS hour, actor_id,
                  CASE action WHEN 'repost' THEN repost_info.orig_owner_id ELSE owner_id END AS owner_id,
                  CASE action WHEN 'repost' THEN repost_info.orig_post_id ELSE post_id END AS post_id
           FROM wall_feed WHERE action IN ('like', 'comment', 'repost')),
     u AS (SELECT hour, owner_id, post_id, count(DISTINCT actor_id) AS users FROM r
           WHERE actor_id <> owner_id AND post_id IS NOT NULL GROUP BY ALL)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY users DESC, owner_id, post_id) AS INTEGER) AS rank, owner_id, post_id, users
FROM u QUALIFY rank <= 10
"""
