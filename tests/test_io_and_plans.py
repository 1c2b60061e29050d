"""Readers and writers, and properties of the physical plans."""

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from wallscope import jobs
from wallscope.sources.lexicon_csv import read_lexicon_csv
from wallscope.sources.storage import reload_table, try_read, write_new_table
from wallscope.sources.tables import TABLE_SCHEMAS, read_table


def _plan(df):
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_tables_read_with_declared_schemas(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name, ddl in TABLE_SCHEMAS.items():
        df = read_table(spark, folder, name)
        assert df.schema == spark.createDataFrame([], ddl).schema
        assert df.count() > 0


def test_write_new_table_refuses_existing_path(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    df = spark.createDataFrame([(1, "a"), (None, None)], "x bigint, y string")
    write_new_table(df, path)
    assert sorted(reload_table(spark, path).collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(AnalysisException):
        write_new_table(df, path)
    assert try_read(spark, path + "-missing") is None


def test_lexicon_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="lexicon-")
    # Made-up one-column lexicon files in the headerless per-class format.
    files = {"pos": ["\U0001F602", "❤"], "neg": ["\U0001F62D"], "neu": ["\U0001F525", "✨"]}
    paths = {}
    for cls, entries in files.items():
        paths[cls] = os.path.join(folder, f"{cls}.csv")
        with open(paths[cls], "w", encoding="utf-8") as fh:
            fh.write("\n".join(entries) + "\n")
    got = sorted((r.emoji, r.sentiment) for r in read_lexicon_csv(spark, paths).collect())
    assert got == sorted((e, c) for c, es in files.items() for e in es)


def test_scans_are_pruned_and_filters_pushed(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.reposts_subscribed(spark, folder))
    assert "ReadSchema: struct<from_id:bigint,is_reposted:boolean,repost_info:struct<orig_owner_id:bigint>>" in plan
    assert "IsNotNull(repost_info.orig_owner_id)" in plan
    assert "EqualTo(is_reposted,true)" in plan
    plan = _plan(jobs.incoming_comments_per_post(spark, folder))
    assert "ReadSchema: struct<id:bigint,from_id:bigint,post_owner_id:bigint,post_id:bigint>" in plan


@pytest.mark.parametrize("name", [n for n in dir(jobs) if n in {
    "user_activity_counts", "user_authored_activity", "emoji_sentiment_by_user", "emoji_scores_per_text",
    "friend_comment_stats", "contact_engagement_per_post", "group_openness_counts", "deactivated_contacts",
    "post_engagement_summary", "user_feature_table", "mutual_friend_pairs",
}])
def test_batch_plans_stay_in_the_jvm(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_items_limit_before_the_shuffle(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert "WindowGroupLimit" in _plan(jobs.most_liked_posts_per_owner(spark, folder))


def test_results_do_not_depend_on_partitioning(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.contact_engagement_per_user(spark, folder).collect(), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.contact_engagement_per_user(spark, folder).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_session_sizing(spark):
    from wallscope.session import input_bytes, shuffle_partitions_for

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    total = input_bytes(spark, folder)
    on_disk = sum(os.path.getsize(os.path.join(folder, f"{t}.parquet")) for t in TABLE_SCHEMAS)
    assert total == on_disk
    assert shuffle_partitions_for(10) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 819_200
    assert shuffle_partitions_for(64 * 1024**3) == 512


def test_configure_keeps_deployed_settings(spark):
    from wallscope.session import DEFAULTS, configure

    keys = list(DEFAULTS) + ["spark.sql.shuffle.partitions"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        configure(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
        # The test session was built with 8 shuffle partitions; that setting wins.
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") in (str(256 * 1024 * 1024), "256m")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
