"""Jobs that write tables put them in the session's output folder, and resumable ones go on from there."""

import os

import pytest

from wallscope import jobs
from wallscope.sources.storage import OUTPUT_DIR


@pytest.fixture
def out(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR, str(tmp_path))
    yield tmp_path
    spark.conf.unset(OUTPUT_DIR)


def test_checked_tables_and_their_quarantine(spark, odd, out):
    for job in (jobs.group_subs_normalized, jobs.contact_edges_normalized):
        returned = job(spark, odd)
        folder = out / job.__name__
        assert returned.count() == spark.read.parquet(str(folder / "typed")).count() > 0
        assert spark.read.parquet(str(folder / "quarantine")).count() > 0


def test_feature_table_is_written(spark, odd, out):
    assert jobs.user_feature_table(spark, odd).count() == spark.read.parquet(str(out / "user_feature_table")).count() > 0


def test_second_calls_resume(spark, odd, out):
    first = sorted(map(tuple, jobs.all_feature_tables(spark, odd).collect()))
    again = sorted(map(tuple, jobs.all_feature_tables(spark, odd).collect()))
    assert len(first) == 17 and again == first
    assert all(len(os.listdir(out / "all_feature_tables" / name)) == 1 for name, _ in first)
    for subscribed in ("reposts_subscribed", "reposts_unsubscribed"):
        assert dict(first)[subscribed] == getattr(jobs, subscribed)(spark, odd).count()

    counts = sorted(map(tuple, jobs.incoming_likes_stream(spark, odd).collect()))
    assert counts and sorted(map(tuple, jobs.incoming_likes_stream(spark, odd).collect())) == counts
