"""Streams read tables stored as folders of part files, as large tables are."""

import pyarrow.parquet as pq

from wallscope import jobs


def test_streams_read_folder_tables(spark, odd, tmp_path):
    for name in ("wall_likes", "wall_comments"):
        table = pq.read_table(f"{odd}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        half = table.num_rows // 2
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, tmp_path / f"{name}.parquet" / f"part-{i}.parquet")
    for stream, batch in ((jobs.incoming_likes_stream, jobs.incoming_likes_per_item), (jobs.incoming_comments_stream, jobs.incoming_comments_per_post)):
        expected = sorted(map(tuple, batch(spark, odd).collect()))
        got = stream(spark, str(tmp_path))
        assert expected and sorted(map(tuple, got.select(*batch(spark, odd).columns).collect())) == expected
