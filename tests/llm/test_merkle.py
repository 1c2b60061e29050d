import random
from hashlib import sha256

from pyspark.sql import functions as F

from wallscope.llm.merkle import fold, prove, record_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def slow_tree(nodes):
    """The root of a tree of pairs and, for each leaf, the other nodes of its runs from below."""
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([digest("".join(rows[-1][i:i + 2])) for i in range(0, len(rows[-1]), 2)])
    proofs = []
    for i in range(len(nodes)):
        proof = []
        for row in rows[:-1]:
            proof += [x for j, x in enumerate(row) if j // 2 == i // 2 and j != i]
            i //= 2
        proofs.append(proof)
    return rows[-1][0], proofs


def made_up_records(rng, sizes):
    return [(rng.getrandbits(60), part, f"{part}-{i}") for part, n in sizes.items() for i in range(n)]


def proven(spark, rows, levels=2, **columns):
    df = spark.createDataFrame(rows, "id long, part string, text string").repartition(3)
    df = df.select("*", record_digest(F.col("id"), F.col("text")).alias("leaf"), F.lit("clash").alias("tree"), F.lit(1).alias("position"))
    return prove(df.withColumn("found", columns.get("found", F.col("leaf"))), "part", "id", levels=levels)


def test_equals_trees_built_at_once(spark):
    # One part with most records, one with one, one without a name; superblocks of four need several tiers.
    rows = made_up_records(random.Random(3), {"en": 150, "de": 21, None: 9, "": 1, "é": 2})
    got = {r.id: r for r in proven(spark, rows).collect()}
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for part in parts:
        records = sorted(r for r in rows if r[1] == part)
        leaves = [digest(f"{len(str(i))}:{i}{len(t.encode())}:{t}") for i, _, t in records]
        trees[part] = (records, leaves, *slow_tree(leaves))
    root, above = slow_tree([trees[p][2] for p in parts])
    for part, over in zip(parts, above):
        for (record, _, _), leaf, proof in zip(trees[part][0], trees[part][1], trees[part][3]):
            r = got.pop(record)
            assert (r.leaf, r.subroot, r.root) == (leaf, trees[part][2], root)
            assert [s[1:] for s in r.proof if s != "="] == proof + over
            assert r.verified and fold(leaf, r.proof) == r.folded_root == root
    assert not got


def test_changed_records_fail(spark):
    rows = made_up_records(random.Random(4), {"en": 20})
    changed = F.when(F.col("text").endswith("7"), F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    got = proven(spark, rows, levels=10, found=changed).collect()
    texts = {i: t for i, _, t in rows}
    assert {texts[r.id] for r in got if not r.verified} == {"en-7", "en-17"}


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "en", "a"), (None, "en", None), (2**60 + 1, "en", "x"), (2**60 + 1, "en", "x"), (2**60 + 1, "en", "y" * 10**6)]
    got = proven(spark, rows).collect()
    assert len(got) == 5 and all(r.verified for r in got)
    assert sorted(str(r.id) for r in got) == sorted(str(i) for i, _, _ in rows)
    assert proven(spark, []).collect() == []


def test_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(None, "x"), ("-", "x"), ("1:x", None), ("é", "")], "a string, b string")
    got = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("-1:x"), digest("1:-1:x"), digest("3:1:x-"), digest("2:é0:")]
