"""Approximate aggregates stay within their stated error bounds."""

import math
import os

from tests.conftest import duck_for
from wallscope import jobs
from wallscope.plans import engagement


def test_engaged_users_estimate(spark):
    for ds in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], ds)
        exact = dict(duck_for(folder).execute(engagement.ENGAGED_USERS_PER_OWNER_SQL).fetchall())
        got = {r.owner_id: r.engaged_users_estimate for r in jobs.approx_engaged_users_per_owner(spark, folder).collect()}
        assert set(got) == set(exact)
        errors = [abs(got[k] - v) / v for k, v in exact.items()]
        assert all(e <= 0.15 for e in errors)
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
        assert all(v >= 1 for v in got.values())


def test_quantile_ranks(spark):
    for ds in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], ds)
        values = {}
        for owner, item, n in duck_for(folder).execute(engagement.INCOMING_LIKES_PER_ITEM_SQL).fetchall():
            values.setdefault(owner, []).append(n)
        rows = jobs.approx_incoming_likes_quantiles(spark, folder).collect()
        assert {r.ownerId for r in rows} == set(values)
        for r in rows:
            vs = sorted(values[r.ownerId])
            n = len(vs)
            assert r.items == n
            slack = math.ceil(0.01 * n)
            for q, got in ((0.5, r.p50), (0.9, r.p90)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(vs) if v == got]
                assert ranks and any(abs(k - target) <= slack for k in ranks), (r, q)
