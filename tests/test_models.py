"""The learning queries: held-out quality and well-formed segments."""

import os
import random

from pyspark.sql import functions as F

from wallscope import jobs
from wallscope.plans import models


def test_classifier_scores_every_profiled_user(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.deactivation_classifier(spark, folder).cache()
    assert scored.count() == jobs.profile_status_resolved(spark, folder).count()
    assert scored.where("not deactivated_probability between 0 and 1").count() == 0


def test_classifier_finds_a_planted_signal(spark):
    """Made-up users: deactivated ones post little, and some of each kind behave like the other."""
    rng = random.Random(5)
    users = [(i, i % 5 < 2) for i in range(1, 2001)]
    quiet = {i: gone != (rng.random() < 0.1) for i, gone in users}
    activity = [(i, rng.randint(0, 2) if quiet[i] else rng.randint(5, 60)) for i, _ in users if i % 50]
    noise = [(i, rng.randint(0, 9)) for i, _ in users]
    dataset = models.deactivation_dataset(
        [spark.createDataFrame(activity, "user_id long, posts long"), spark.createDataFrame(noise, "user_id long, friends long")],
        spark.createDataFrame(users, "id long, is_deactivated boolean"), ["posts", "friends"],
    )
    test = models.deactivation_classifier(dataset, ["posts", "friends"]).where("split = 'test'").collect()
    right = sum(r.predicted_deactivated == r.is_deactivated for r in test) / len(test)
    majority = sum(not r.is_deactivated for r in test) / len(test)
    assert len(test) > 200 and right > 0.8 > majority + 0.1


def test_every_user_gets_one_segment(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    seg = jobs.user_segment_clusters(spark, folder).cache()
    users = jobs.user_feature_table(spark, folder).select("user_id")
    assert seg.count() == users.count()
    assert seg.select("user_id").distinct().count() == seg.count()
    assert seg.join(users, "user_id", "left_anti").count() == 0
    assert set(r.segment for r in seg.select("segment").distinct().collect()) <= set(range(6))
    assert seg.where(F.col("distance") < 0).count() == 0
