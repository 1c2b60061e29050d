"""Results stay exact when one wall and one group hold a third of all rows."""

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, duck_rows
from tests.conftest import TABLES, duck_for
from wallscope import jobs
from wallscope.plans import engagement, groups

HOT_WALL = 10_000_000_001
HOT_GROUP = 777


@pytest.fixture(scope="module")
def skewed_root():
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = tempfile.mkdtemp(prefix="skewed-")
    for t in TABLES:
        shutil.copyfile(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    rng = np.random.default_rng(7)

    # Made-up hot-wall likes: half as many again as the table holds, so the wall has a third.
    likes = pq.read_table(os.path.join(src, "wall_likes.parquet"))
    n = likes.num_rows // 2
    likers = rng.integers(1, 400, n) + 10_000_000_000
    items = rng.integers(1, 30, n)
    extra = pa.table({
        "key": pa.array([None if i % 50 == 0 else f"{HOT_WALL}_{it}_{lk}" for i, (it, lk) in enumerate(zip(items, likers))]),
        "likerId": pa.array(likers, pa.int64()),
        "ownerId": pa.array(np.full(n, HOT_WALL), pa.int64()),
        "itemId": pa.array(items, pa.int64()),
    })
    pq.write_table(pa.concat_tables([likes, extra.cast(likes.schema)]), os.path.join(root, "wall_likes.parquet"))

    # Made-up hot-wall comments.
    comments = pq.read_table(os.path.join(src, "wall_comments.parquet"))
    m = comments.num_rows // 2
    extra_c = pa.table({
        "id": pa.array(np.arange(m) + 5_000_000, pa.int64()),
        "from_id": pa.array(rng.integers(1, 400, m) + 10_000_000_000, pa.int64()),
        "post_owner_id": pa.array(np.full(m, HOT_WALL), pa.int64()),
        "post_id": pa.array(rng.integers(1, 30, m), pa.int64()),
        "date": comments.column("date").slice(0, m),
        "text": pa.array(["\U0001F602 hot"] * m),
    })
    pq.write_table(pa.concat_tables([comments, extra_c.cast(comments.schema)]), os.path.join(root, "wall_comments.parquet"))

    # Made-up friend list of the hot wall, so contact-restricted counts see it.
    friends = pq.read_table(os.path.join(src, "friends.parquet"))
    extra_f = pa.table({
        "profile": pa.array([str(HOT_WALL)] * 200),
        "follower": pa.array([str(10_000_000_000 + i) for i in range(1, 201)]),
    })
    pq.write_table(pa.concat_tables([friends, extra_f.cast(friends.schema)]), os.path.join(root, "friends.parquet"))

    # Made-up subscriptions: one group takes a third of all rows.
    subs = pq.read_table(os.path.join(src, "group_subs.parquet"))
    k = subs.num_rows // 2
    users = rng.integers(1, 3000, k) + 10_000_000_000
    extra_s = pa.table({
        "key": pa.array([f"{u}_-{HOT_GROUP}" for u in users]),
        "user": pa.array([str(u) for u in users]),
        "group": pa.array([f"-{HOT_GROUP}"] * k),
    })
    pq.write_table(pa.concat_tables([subs, extra_s.cast(subs.schema)]), os.path.join(root, "group_subs.parquet"))
    profiles = pq.read_table(os.path.join(src, "group_profiles.parquet"))
    hot = profiles.slice(0, 1).to_pydict()
    hot["id"] = [HOT_GROUP]
    hot["is_closed"] = [1]
    pq.write_table(pa.concat_tables([profiles, pa.table(hot).cast(profiles.schema)]), os.path.join(root, "group_profiles.parquet"))
    return root


SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

CASES = [
    ("most_liked_posts_per_owner", jobs.most_liked_posts_per_owner, engagement.MOST_LIKED_POSTS_PER_OWNER_SQL),
    ("engaged_users_per_owner", jobs.engaged_users_per_owner, engagement.ENGAGED_USERS_PER_OWNER_SQL),
    ("friend_like_stats", jobs.friend_like_stats, engagement.FRIEND_LIKE_STATS_SQL),
    ("friend_comment_stats", jobs.friend_comment_stats, engagement.FRIEND_COMMENT_STATS_SQL),
    ("contact_engagement_per_post", jobs.contact_engagement_per_post, engagement.CONTACT_ENGAGEMENT_PER_POST_SQL),
    ("post_engagement_summary", jobs.post_engagement_summary, engagement.POST_ENGAGEMENT_SUMMARY_SQL),
    ("incoming_likes_stats", jobs.incoming_likes_stats, engagement.INCOMING_LIKES_STATS_SQL),
    ("group_openness_counts", jobs.group_openness_counts, groups.GROUP_OPENNESS_COUNTS_SQL),
    ("group_subscriber_counts", jobs.group_subscriber_counts, groups.GROUP_SUBSCRIBER_COUNTS_SQL),
    ("reposts_unsubscribed", jobs.reposts_unsubscribed, groups.REPOSTS_UNSUBSCRIBED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_exact_under_skew(spark, skewed_root, name, job, sql):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        result = job(spark, skewed_root)
        columns, expected = duck_rows(duck_for(skewed_root), sql)
        assert_same_rows(result, columns, expected)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
