"""The late-row report against a direct running maximum in Python."""

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from wallscope import jobs
from wallscope.plans import arrival


def brute_force(dates):
    """Per day: rows, late rows, max hours late, from dates in arrival order."""
    out = {}
    latest = None
    for d in dates:
        day = d.date()
        rows, late, worst = out.get(day, (0, 0, None))
        rows += 1
        if latest is not None and latest > d:
            late += 1
            hours = (latest - d).total_seconds() / 3600
            worst = hours if worst is None else max(worst, hours)
        out[day] = (rows, late, worst)
        latest = d if latest is None else max(latest, d)
    return out


def test_running_maximum_crosses_files_and_partitions(spark):
    # Made-up arrivals in three files; file names give the arrival order of files.
    base = datetime.datetime(2018, 1, 10, 12, 0)
    files = [
        [base, base + datetime.timedelta(days=1), base - datetime.timedelta(hours=5)],
        [base + datetime.timedelta(days=3), base + datetime.timedelta(days=2)],
        [base - datetime.timedelta(days=9), base + datetime.timedelta(days=3), base + datetime.timedelta(days=4)],
    ]
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for i, dates in enumerate(files):
        pq.write_table(pa.table({"date": pa.array(dates, pa.timestamp("us", tz="UTC"))}),
                       os.path.join(folder, f"part-{i:02d}.parquet"), row_group_size=2)
    scan = spark.read.schema("date timestamp").parquet(folder)
    for parts in (1, 2, 5):
        rows = arrival.latest_before(arrival.arrivals(scan), partitions=parts)
        got = {(r.file.rsplit("/", 1)[-1], r.row): r.before for r in rows.collect()}
        assert got[("part-00.parquet", 0)] is None
        assert got[("part-01.parquet", 1)] == base + datetime.timedelta(days=3)
        assert got[("part-02.parquet", 0)] == base + datetime.timedelta(days=3)
    report = {r.day: (r.rows, r.late_rows, r.max_hours_late) for r in arrival.late_rows_by_day(arrival.arrivals(scan), "t").collect()}
    want = brute_force([d for f in files for d in f])
    assert report.keys() == want.keys()
    for day, (rows, late, worst) in want.items():
        assert report[day][:2] == (rows, late)
        assert (report[day][2] is None) == (worst is None)
        if worst is not None:
            assert abs(report[day][2] - worst) < 1e-9


def test_matches_file_order_on_the_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {(r.table_name, r.day): (r.rows, r.late_rows, r.max_hours_late) for r in jobs.late_row_report(spark, folder).collect()}
    for table in ("wall_posts", "wall_comments"):
        dates = pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=["date"]).column("date").to_pylist()
        want = brute_force([d.replace(tzinfo=None) for d in dates if d is not None])
        assert {day for (t, day) in got if t == table} == set(want)
        for day, (rows, late, worst) in want.items():
            g = got[(table, day)]
            assert g[:2] == (rows, late)
            assert (g[2] is None) == (worst is None)
            if worst is not None:
                assert abs(g[2] - worst) < 1e-6
