"""Exact medians equal those of Python's statistics module."""

import random
import statistics

from wallscope.operators.quantiles import exact_medians


def test_exact_medians(spark):
    rng = random.Random(3)
    groups = {
        1: [5], 2: [5, 8], 3: [0, 0, 0, 2**40], 4: [2**30] * 7 + [1] * 7,
        5: [rng.randrange(2**45) for _ in range(999)], 6: [rng.randrange(100) for _ in range(1000)],
    }
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k BIGINT, v BIGINT")
    for low_bits in (2, 24):
        got = dict(exact_medians(df, "k", "v", low_bits).collect())
        assert got == {k: statistics.median(vs) for k, vs in groups.items()}
