"""Pseudonymous copies and keywords on made-up rows."""

from pyspark.sql import functions as F

from tests.compare import sorted_rows
from wallscope import jobs
from wallscope.plans import activity
from wallscope.plans.keywords import user_keywords
from wallscope.plans.research import USER_COLUMNS, pseudonym, research_copy, without_names
from wallscope.sources.tables import TABLE_SCHEMAS, Tables


def test_pseudonyms_are_one_to_one_and_need_the_secret(spark):
    ids = spark.range(1, 20_001).union(spark.range(2**63 - 100, 2**63 - 1)).union(spark.range(-3, 1))
    rows = ids.select("id", pseudonym(F.col("id"), "a").alias("a"), pseudonym(F.col("id"), "a").alias("again"), pseudonym(F.col("id"), "b").alias("b")).collect()
    users = [r for r in rows if r.id > 0]
    assert all(r.a == r.again and r.a > 0 and r.b > 0 for r in users) and all(r.id == r.a == r.b for r in rows if r.id <= 0)
    assert len({r.a for r in users}) == len(users) and sum(r.a == r.b or r.a == r.id for r in users) == 0


def test_mentions_lose_names(spark):
    # Made-up texts with mentions as a crawl holds them.
    texts = ["hi [id5|Ann] and [id7|Bob]", "[id5|Ann]", "[id5|] [club5|Group] [id|x] [id5 x", "no one", "", None, "[id99999999999999999999|Z]!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    got = [r[0] for r in df.select(without_names(F.col("text"), "s").alias("t"), "n").orderBy("n").collect()]
    five, seven = [r[0] for r in spark.createDataFrame([(5,), (7,)], "x long").select(pseudonym(F.col("x"), "s")).collect()]
    assert got == [f"hi [id{five}|] and [id{seven}|]", f"[id{five}|]", f"[id{five}|] [club5|Group] [id|x] [id5 x", "no one", "", None, "[id|]!"]


def test_string_ids_and_keys(spark):
    new = {r.x: r.y for r in spark.createDataFrame([(5,), (7,)], "x long").select("x", pseudonym(F.col("x"), "s").alias("y")).collect()}
    copy = lambda name, rows: research_copy(name, spark.createDataFrame(rows, TABLE_SCHEMAS[name]), "s").collect()
    subs = [("5_-9", " 5", "-9"), ("id5_-9", "id5", "x"), (" 5_-9", "-5", None), (None, None, "9"), ("_-9", "", "")]
    assert [tuple(r) for r in copy("group_subs", subs)] == [(f"{new[5]}_-9", str(new[5]), "-9"), (None, None, "x"), (None, "-5", None), (None, None, "9"), (None, None, "")]
    likes = [("5_3_7", 7, 5, 3), ("5_3_-7", -7, 5, 3), ("5_3_x", 7, 5, 3), (None, 7, 5, 3)]
    assert [tuple(r) for r in copy("wall_likes", likes)] == [
        (f"{new[5]}_3_{new[7]}", new[7], new[5], 3), (f"{new[5]}_3_-7", -7, new[5], 3), (None, new[7], new[5], 3), (None, new[7], new[5], 3)]
    assert [tuple(r) for r in copy("friend_profiles", [(5, "Ann", "X", 1, None)])] == [(new[5], None, None, 1, None)]


def test_table_ids_are_encrypted_in_compiled_code(spark):
    links = spark.createDataFrame([(5, 7), (7, None), (-3, 0)], TABLE_SCHEMAS["friend_links"])
    copy = research_copy("friend_links", links, "s")
    plan = copy._jdf.queryExecution().optimizedPlan().toString()
    # One hash a round and id column; the only lambdas left are for the id that would become zero.
    assert "aggregate(" not in plan and plan.count("Project [") >= 5
    want = links.select(pseudonym(F.col("user_id"), "s"), pseudonym(F.col("friend_id"), "s")).collect()
    assert [tuple(r) for r in copy.collect()] == [tuple(r) for r in want]


def test_copy_keeps_rows_and_counts(spark, odd, tmp_path):
    spark.conf.set("spark.wallscope.output.dir", str(tmp_path))
    spark.conf.set(jobs.PSEUDONYM_SECRET, "made up for this test")
    try:
        summary = {r.table_name: r for r in jobs.research_copy(spark, odd).collect()}
    finally:
        spark.conf.unset("spark.wallscope.output.dir")
        spark.conf.unset(jobs.PSEUDONYM_SECRET)
    t, copy = Tables(spark, odd), Tables(spark, f"{tmp_path}/research_copy")
    assert {n: r.rows for n, r in summary.items()} == {n: t.read(n).count() for n in USER_COLUMNS}
    assert summary["group_profiles"].users == 0 and summary["friend_links"].users > 100
    counts = lambda x: sorted_rows(r[1:] for r in activity.user_activity_counts(x.posts, x.comments, x.likes).collect())
    assert counts(t) == counts(copy)
    known = t.friend_profiles.select("id").join(copy.friend_profiles.select("id"), "id").count()
    assert known == 0 and copy.posts.where(F.col("text").rlike(r"\|[^\]]+\]")).isEmpty()


def test_keywords(spark):
    post = lambda author, text: (1, 1, author, None, text, None, None, None)
    # "é" is written composed, decomposed and in capitals; digits and signs part words.
    posts = spark.createDataFrame([post(1, "Café café CAFÉ the"), post(1, None), post(2, "the a1b"), post(3, "12 !"), post(None, "x"), post(-1, "x")], TABLE_SCHEMAS["wall_posts"])
    comments = spark.createDataFrame([(1, 2, 1, 1, None, "The z" + "o" * 100_000)], TABLE_SCHEMAS["wall_comments"])
    got = [tuple(r) for r in user_keywords(posts, comments).orderBy("user_id", "rank").collect()]
    ln2 = 0.693147
    assert got == [(1, 1, "café", 3, 2.079442), (1, 2, "the", 1, 0.0), (2, 1, "a", 1, ln2), (2, 2, "b", 1, ln2), (2, 3, "z" + "o" * 100_000, 1, ln2), (2, 4, "the", 2, 0.0)]
    assert user_keywords(posts.limit(0), comments.limit(0)).collect() == []
