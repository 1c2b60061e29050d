"""Streams and the feature-table runner survive stops without losing or repeating rows."""

import os
import tempfile

import pyarrow.parquet as pq

from tests.compare import assert_same_rows, duck_rows
from tests.conftest import duck_for
from wallscope import jobs
from wallscope.plans import activity, engagement
from wallscope.sources.tables import table_path
from wallscope.streaming import incremental


def _split_table(src_root, table, dest, parts):
    """Copy a table as ``parts`` files; returns their paths in arrival (file) order."""
    t = pq.read_table(table_path(src_root, table))
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_stream_resumes_after_stop(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging = os.path.join(work, "staging")
    landing = os.path.join(work, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    files = _split_table(folder, "wall_likes", staging, 4)
    out = os.path.join(work, "out")

    # First run sees half the files, one file per micro-batch.
    for p in files[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    sources = incremental.StreamSources({"wall_likes": landing}, max_files_per_trigger=1)
    incremental.incoming_likes_stream(spark, sources, out)

    # The rest arrives; the restarted query must pick up exactly the new files.
    for p in files[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    result = incremental.incoming_likes_stream(spark, sources, out)
    columns, expected = duck_rows(duck_for(folder), engagement.INCOMING_LIKES_PER_ITEM_SQL)
    assert_same_rows(result, columns, expected)

    # A restart with nothing new changes nothing.
    again = incremental.incoming_likes_stream(spark, sources, out)
    assert_same_rows(again, columns, expected)


def test_snapshots_keep_results_exact(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    work = tempfile.mkdtemp(prefix="stream-compact-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staging = os.path.join(work, "staging")
    os.makedirs(staging)
    files = _split_table(folder, "wall_comments", staging, 6)
    out = os.path.join(work, "out")
    sources = incremental.StreamSources({"wall_comments": landing}, max_files_per_trigger=1)
    for p in files[:3]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    incremental.incoming_comments_stream(spark, sources, out, compact_every=2)
    for p in files[3:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    result = incremental.incoming_comments_stream(spark, sources, out, compact_every=2)
    assert sorted(os.listdir(os.path.join(out, "snapshots"))) == ["upto=2", "upto=4"]
    # Batches 0-2 precede the first snapshot, 3-4 follow it, 5 follows the second.
    updates = os.path.join(out, "updates")
    assert sorted(os.listdir(updates)) == ["after=-1", "after=2", "after=4"]
    assert sorted(os.listdir(os.path.join(updates, "after=4"))) == ["batch_id=5"]
    columns, expected = duck_rows(duck_for(folder), engagement.INCOMING_COMMENTS_PER_POST_SQL)
    assert_same_rows(result, columns, expected)


def test_replayed_batch_is_not_double_counted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    work = tempfile.mkdtemp(prefix="stream-replay-")
    landings = {}
    for table in ("wall_posts", "wall_comments", "wall_likes"):
        landings[table] = os.path.join(work, table)
        os.makedirs(landings[table])
        _split_table(folder, table, landings[table], 2)
    out = os.path.join(work, "out")
    sources = incremental.StreamSources(landings, max_files_per_trigger=1)
    incremental.user_activity_stream(spark, sources, out)
    # Simulate a batch whose output was written but whose commit raced a failure:
    # a second, uncommitted attempt of batch 0 must be ignored by readers.
    bogus = os.path.join(out, "updates", "after=-1", "batch_id=0", "attempt=zzzz")
    spark.createDataFrame([(1, 999, 999, 999, 999)], incremental.USER_ACTIVITY_SCHEMA).write.parquet(bogus)
    result = incremental.current_counts(spark, out, ["from_id"], incremental.USER_ACTIVITY_SCHEMA)
    got = result.select("from_id", "posts", (result.posts - result.reposts).alias("original_posts"),
                        "reposts", "comments", "likes")
    columns, expected = duck_rows(duck_for(folder), activity.USER_AUTHORED_ACTIVITY_SQL)
    assert_same_rows(got, columns, expected)


def test_feature_tables_resume(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="tables-"), "features")
    first = jobs.SOURCE_JOBS[:6]
    partial = {r.table_name: r.rows for r in jobs.all_feature_tables_into(spark, folder, out, only=first).collect()}
    assert set(partial) == set(first)
    kept = jobs._completed(spark, f"{out}/_manifest")
    # A write interrupted before its manifest entry leaves an attempt folder behind.
    spark.createDataFrame([(1, 1.0, 1.0)], "from_id bigint, a double, b double").write.parquet(
        f"{out}/incoming_likes_stats/attempt-interrupted"
    )
    full = {r.table_name: r.rows for r in jobs.all_feature_tables_into(spark, folder, out).collect()}
    assert set(full) == set(jobs.SOURCE_JOBS)
    after = jobs._completed(spark, f"{out}/_manifest")
    for name in first:
        assert after[name] == kept[name]
    for name in jobs.SOURCE_JOBS:
        direct = getattr(jobs, name)(spark, folder).count()
        assert full[name] == direct, name
        assert spark.read.parquet(after[name][0]).count() == direct
    # Running again writes nothing new.
    again = {r.table_name: r.rows for r in jobs.all_feature_tables_into(spark, folder, out).collect()}
    assert again == full
    assert jobs._completed(spark, f"{out}/_manifest") == after


def test_daily_stream_counts_late_rows_after_restart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-daily-")
    landings, staged = {}, {}
    for table in ("wall_posts", "wall_comments"):
        landings[table] = os.path.join(work, table)
        os.makedirs(landings[table])
        stage = os.path.join(work, f"{table}-staging")
        os.makedirs(stage)
        staged[table] = _split_table(folder, table, stage, 3)
        # The first file arrives before the run; the rest (with the latest-arriving rows) after it.
        first = staged[table][0]
        os.rename(first, os.path.join(landings[table], os.path.basename(first)))
    out = os.path.join(work, "out")
    sources = incremental.StreamSources(landings, max_files_per_trigger=1)
    incremental.daily_activity_stream(spark, sources, out, compact_every=2)
    for table, files in staged.items():
        for p in files[1:]:
            os.rename(p, os.path.join(landings[table], os.path.basename(p)))
    result = incremental.daily_activity_stream(spark, sources, out, compact_every=2)
    columns, expected = duck_rows(duck_for(folder), incremental.DAILY_ACTIVITY_SQL)
    assert_same_rows(result, columns, expected)
