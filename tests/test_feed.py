"""Streams over the live feed: batches, restarts, late rows and dropped state, on made-up actions."""

import os
import random
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, duck_rows, sorted_rows
from tests.conftest import duck_for
from wallscope.sources.tables import TABLE_SCHEMAS
from wallscope.streaming import feed
from wallscope.streaming.incremental import StreamSources

T0 = datetime(2019, 1, 1)
MINUTE, HOUR = timedelta(minutes=1), timedelta(hours=1)


@pytest.fixture
def landing():
    return tempfile.mkdtemp(prefix="feed-test-")


def arrive(spark, folder, n, rows):
    """Adds a file with ``rows``: (received, happened, actor, action, owner, post)."""
    made = [(n * 1000 + i, r[0], r[1], *r[2:], None) for i, r in enumerate(rows)]
    df = spark.createDataFrame(made, TABLE_SCHEMAS["wall_feed"])
    pq.write_table(df.toArrow(), os.path.join(folder, f"part-{n:03d}.parquet"))


def sources(folder):
    return StreamSources({"wall_feed": folder}, max_files_per_trigger=1)


def state_rows(spark, checkpoint):
    """Users with visits in the state, and actions remembered to tell repeated ones."""
    return [spark.read.format("statestore").option("operatorId", n).load(checkpoint).count() for n in (0, 1)]


def act(at, received=None, user=1, action="like", owner=5, post=5):
    return (received or at, at, user, action, owner, post)


def test_merging_sessions():
    a = lambda *x: np.array(x, np.int64) * feed.HOUR // 60
    got = feed.merge_sessions(a(100, 0, 29, 200), a(100, 50, 29, 229), np.array([1, 3, 1, 2]))
    assert [x.tolist() for x in got] == [a(0, 100, 200).tolist(), a(50, 100, 229).tolist(), [4, 1, 2]]


def test_late_action_joins_two_visits_and_old_state_goes(spark, landing):
    out = os.path.join(landing, "_out")
    arrive(spark, landing, 0, [act(T0), act(T0 + 30 * MINUTE), act(T0 + 70 * MINUTE), act(T0, user=None), act(T0, user=-4)])
    first = feed.user_sessions_stream(spark, sources(landing), out).collect()
    assert sorted_rows(first) == [(1, T0, T0, 1), (1, T0 + 30 * MINUTE, T0 + 30 * MINUTE, 1), (1, T0 + 70 * MINUTE, T0 + 70 * MINUTE, 1)]
    # After a restart, an action from between is received 23 hours late; another one is too late, one was received before it happened.
    late, lost = act(T0 + 50 * MINUTE, T0 + 23 * HOUR), act(T0 + 10 * MINUTE, T0 + 25 * HOUR)
    arrive(spark, landing, 1, [late, lost, act(T0 + 30 * HOUR, T0 + 29 * HOUR, user=2)])
    second = feed.user_sessions_stream(spark, sources(landing), out).collect()
    joined = [(1, T0, T0, 1), (1, T0 + 30 * MINUTE, T0 + 70 * MINUTE, 3)]
    assert sorted_rows(second) == joined
    assert [r.happened_at for r in spark.read.parquet(f"{out}/late").collect()] == [T0 + 10 * MINUTE]
    assert state_rows(spark, f"{out}/_checkpoint") == [1, 4]
    # Days later, nothing can change user 1's visits any more.
    arrive(spark, landing, 2, [act(T0 + 80 * HOUR, user=3)])
    arrive(spark, landing, 3, [act(T0 + 80 * HOUR, user=3, action="post")])
    third = feed.user_sessions_stream(spark, sources(landing), out).collect()
    assert sorted_rows(third) == joined + [(3, T0 + 80 * HOUR, T0 + 80 * HOUR, 2)]
    assert state_rows(spark, f"{out}/_checkpoint") == [1, 2]


def test_silent_posts_are_reported_after_a_day(spark, landing):
    out = os.path.join(landing, "_out")
    post = lambda at, n, received=None: act(at, received, 1, "post", 1, n)
    comment = lambda at, n, received=None, user=2: act(at, received, user, "comment", 1, n)
    # The answer to post 1 is received before the post itself; post 2 is answered a day later, and by its owner.
    arrive(spark, landing, 0, [comment(T0 + MINUTE, 1), post(T0 + MINUTE, 2), comment(T0 + HOUR, 2, user=1)])
    arrive(spark, landing, 1, [post(T0, 1, T0 + 2 * HOUR), post(T0 + HOUR, 1, T0 + 2 * HOUR), post(T0 + 2 * HOUR, 3)])
    feed.post_answers_stream(spark, sources(landing), out)
    assert feed.unanswered_posts(spark, out).collect() == []
    # Both come from 24 hours after post 1 was first reported, so only what follows counts for post 3.
    arrive(spark, landing, 2, [comment(T0 + 24 * HOUR + MINUTE, n) for n in (1, 2, 3, 3, 9)])
    got = feed.post_answers_stream(spark, sources(landing), out).collect()
    assert sorted_rows(got) == [
        (1, 1, T0, 1, T0 + MINUTE), (1, 2, T0 + MINUTE, 0, None), (1, 3, T0 + 2 * HOUR, 2, T0 + 24 * HOUR + MINUTE)]
    arrive(spark, landing, 3, [post(T0 + 90 * HOUR, 4)])
    arrive(spark, landing, 4, [post(T0 + 91 * HOUR, 5)])
    feed.post_answers_stream(spark, sources(landing), out)
    assert [r.post_id for r in feed.unanswered_posts(spark, out).collect()] == [2]


def test_batches_and_restarts_change_nothing(spark, landing):
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "wall_feed.parquet")).sort_by("received_at")
    visits, answers = os.path.join(landing, "_visits"), os.path.join(landing, "_answers")
    cuts = sorted(random.Random(1).sample(range(table.num_rows), 4))
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, table.num_rows])):
        pq.write_table(table.slice(a, b - a), os.path.join(landing, f"part-{n:03d}.parquet"))
        if n in (1, 4):
            sessions = feed.user_sessions_stream(spark, sources(landing), visits, compact_every=2)
            answered = feed.post_answers_stream(spark, sources(landing), answers)
    con = duck_for(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert_same_rows(sessions, *duck_rows(con, feed.USER_SESSIONS_SQL))
    assert_same_rows(answered, *duck_rows(con, feed.POST_ANSWERS_SQL))


def test_nothing_received(spark, landing):
    pq.write_table(pa.Table.from_batches([], spark.createDataFrame([], TABLE_SCHEMAS["wall_feed"]).toArrow().schema), os.path.join(landing, "part-0.parquet"))
    assert feed.user_sessions_stream(spark, sources(landing), os.path.join(landing, "_a")).collect() == []
    assert feed.post_answers_stream(spark, sources(landing), os.path.join(landing, "_b")).collect() == []
