"""Command line: run a query and write its result as a new Parquet table.

    python -m wallscope list
    python -m wallscope run NAME --data DIR --out PATH [--preview N]
    python -m wallscope all --data DIR --out DIR [--only NAME ...] [--parallel N]
    python -m wallscope lexicon pos=FILE neu=FILE neg=FILE --out DIR/emoji_lexicon.parquet
    python -m wallscope stream NAME --source TABLE=DIR [...] --lexicon-data DIR --out DIR [--every 1 minute]

``run`` fails if PATH exists. For the validating queries it writes the typed
table to PATH/typed and the rejected rows to PATH/quarantine. ``all`` writes
the seventeen core feature tables under DIR and can be rerun after a
stop. ``lexicon`` turns CSV files, one for each sentiment class, into the table
that the emoji queries read. ``stream`` keeps a streaming feature table up to date in DIR.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from wallscope import jobs
from wallscope.plans import emoji, groups, network
from wallscope.session import configure
from wallscope.sources.lexicon_csv import read_lexicon_csv
from wallscope.sources.storage import write_new_table
from wallscope.sources.tables import Tables

STREAMS = {
    "incoming_likes_stream": ["wall_likes"],
    "incoming_comments_stream": ["wall_comments"],
    "emoji_sentiment_stream": ["wall_posts", "wall_comments"],
    "user_activity_stream": ["wall_posts", "wall_comments", "wall_likes"],
    "daily_activity_stream": ["wall_posts", "wall_comments"],
}


def batch_queries() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "root"] and fn.__module__ == jobs.__name__ and name not in STREAMS:
            names.append(name)
    return sorted(names)


def run_query(spark: SparkSession, name: str, data: str, out: str) -> None:
    t = Tables(spark, data)
    if name == "group_subs_normalized":
        jobs.write_checked(groups.normalize_group_subs(t.group_subs), out)
    elif name == "contact_edges_normalized":
        jobs.write_checked(network.normalize_contact_edges(t.friends, t.followers), out)
    elif name == "emoji_lexicon_checked":
        jobs.write_checked(emoji.check_lexicon(t.lexicon), out)
    elif name == "user_feature_table":
        write_new_table(jobs.user_features(t), out)
    elif name == "incoming_likes_stats":
        stats = jobs.incoming_likes_stats_from(spark, data, f"{out}/incoming_likes_per_item")
        write_new_table(stats, f"{out}/incoming_likes_stats")
    elif name == "repost_subscription_split":
        write_new_table(jobs.repost_subscription_split_into(spark, data, out), f"{out}/combined")
    elif name == "all_feature_tables":
        jobs.all_feature_tables_into(spark, data, out).show(truncate=False)
    else:
        write_new_table(getattr(jobs, name)(spark, data), out)


def preview(spark: SparkSession, out: str, rows: int) -> None:
    """Print some rows of what was written (read back, not recomputed)."""
    from wallscope.sources.storage import try_read

    for path in (out, f"{out}/typed", f"{out}/combined", f"{out}/incoming_likes_stats"):
        df = try_read(spark, path)
        if df is not None and df.columns:
            df.show(rows, truncate=False)
            return


def run_stream(spark: SparkSession, name: str, sources: dict[str, str], lexicon_data: str | None,
               out: str, every: str | None) -> None:
    from wallscope.streaming import incremental

    src = incremental.StreamSources(sources)
    if name == "incoming_likes_stream":
        counts = incremental.incoming_likes_counts(src.read(spark, "wall_likes"))
        keys, schema = ["ownerId", "itemId"], incremental.INCOMING_LIKES_SCHEMA
    elif name == "incoming_comments_stream":
        counts = incremental.incoming_comments_counts(src.read(spark, "wall_comments"))
        keys, schema = ["post_owner_id", "post_id"], incremental.INCOMING_COMMENTS_SCHEMA
    elif name == "emoji_sentiment_stream":
        lex = incremental.Lexicon(Tables(spark, lexicon_data).lexicon)
        counts = incremental.emoji_sentiment_counts(src.read(spark, "wall_posts"), src.read(spark, "wall_comments"), lex)
        keys, schema = ["from_id"], incremental.EMOJI_SENTIMENT_SCHEMA
    elif name == "user_activity_stream":
        counts = incremental.user_activity_counts(
            src.read(spark, "wall_posts"), src.read(spark, "wall_comments"), src.read(spark, "wall_likes")
        )
        keys, schema = ["from_id"], incremental.USER_ACTIVITY_SCHEMA
    else:
        counts = incremental.daily_counts(src.read(spark, "wall_posts"), src.read(spark, "wall_comments"))
        keys, schema = ["day"], incremental.DAILY_ACTIVITY_SCHEMA
    query = incremental.start_counts(counts, out, keys, schema, available_now=every is None, processing_time=every)
    incremental.run_to_end(query)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wallscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--preview", type=int, default=0, help="show this many rows of the written table")
    everything = sub.add_parser("all")
    everything.add_argument("--data", required=True)
    everything.add_argument("--out", required=True)
    everything.add_argument("--only", nargs="+", choices=jobs.SOURCE_JOBS, help="write only these tables")
    everything.add_argument("--parallel", type=int, default=4, help="tables written at the same time")
    lexicon = sub.add_parser("lexicon")
    lexicon.add_argument("classes", nargs="+", help="CLASS=FILE, a CSV file without header, one emoji per line")
    lexicon.add_argument("--out", required=True)
    stream = sub.add_parser("stream")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--source", action="append", default=[], help="TABLE=FOLDER of appended files")
    stream.add_argument("--lexicon-data")
    stream.add_argument("--out", required=True)
    stream.add_argument("--every", help="processing-time trigger; default: process what arrived and stop")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(batch_queries() + sorted(STREAMS)))
        return 0
    spark = SparkSession.builder.appName(f"wallscope-{args.cmd}").getOrCreate()
    configure(spark, getattr(args, "data", None))
    if args.cmd == "run":
        run_query(spark, args.name, args.data, args.out)
        if args.preview > 0:
            preview(spark, args.out, args.preview)
    elif args.cmd == "lexicon":
        write_new_table(read_lexicon_csv(spark, dict(c.split("=", 1) for c in args.classes)), args.out)
    elif args.cmd == "all":
        jobs.all_feature_tables_into(
            spark, args.data, args.out, only=args.only, parallel=args.parallel
        ).show(truncate=False)
    else:
        sources = dict(s.split("=", 1) for s in args.source)
        missing = [t for t in STREAMS[args.name] if t not in sources]
        if missing:
            parser.error(f"--source needed for {', '.join(missing)}")
        run_stream(spark, args.name, sources, args.lexicon_data, args.out, args.every)
    return 0


if __name__ == "__main__":
    sys.exit(main())
