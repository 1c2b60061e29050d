"""Helpers to compare a Spark result with rows from another engine."""

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        return (1, round(float(v), 6))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (2, v.isoformat())
    return (3, str(v))


def _plain(v):
    """Times with a zone as the same moment in UTC without one, as Spark returns them."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def sorted_rows(rows):
    return sorted((tuple(map(_plain, r)) for r in rows), key=lambda r: tuple(_norm(x) for x in r))


def assert_same_rows(spark_df, columns, rows, rel=1e-9):
    """``spark_df`` holds exactly ``rows`` (any order) under ``columns``."""
    assert list(spark_df.columns) == list(columns), (list(spark_df.columns), list(columns))
    got = sorted_rows(spark_df.collect())
    want = sorted_rows(rows)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)


def duck_rows(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
