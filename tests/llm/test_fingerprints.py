import random

import pytest
from pyspark.sql import functions as F

from wallscope.llm.fingerprints import block_masks, find_near, fingerprint_texts, likeness


def fingerprints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    return {r.id: r.fingerprint for r in fingerprint_texts(df, ["id"]).collect()}


def test_equals_votes_counted_one_by_one(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["ab", "Cd", "é", "x1", "the"], k=n)) for n in (1, 2, 3, 50, 400)]
    pairs = {(a, b) for t in texts for w in [t.lower().split()] for a, b in zip(w, w[1:] + [None])}
    df = spark.createDataFrame(list(pairs), "a string, b string")
    h = {(r.a, r.b): r.h for r in df.select("a", "b", F.xxhash64("a", "b").alias("h")).collect()}
    for i, got in fingerprints(spark, texts).items():
        words = texts[i].lower().split()
        hashes = [h[p] for p in zip(words, words[1:] + [None])]
        want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in hashes) > len(hashes))
        assert got % 2**64 == want


def test_odd_texts(spark):
    long = "word other " * 300_000
    got = fingerprints(spark, [None, "", " \n", "A b", "a  B ", long, long])
    assert len(got) == 7
    assert got[0] == got[1] == got[2] and got[3] == got[4] and got[5] == got[6]
    assert fingerprints(spark, []) == {}


def test_repeated_rows_change_nothing(spark):
    once = spark.createDataFrame([(1, "one two three four five")], "id long, text string")
    rows = fingerprint_texts(once.union(once).union(once), ["id"]).collect()
    assert rows == fingerprint_texts(once, ["id"]).collect()


@pytest.mark.parametrize("radius, blocks", [(3, 5), (3, 4), (1, 6)])
def test_search_finds_all_pairs_once(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    fps = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(8))) for c in centres for _ in range(60)}
    signed = [f - 2**64 if f >= 2**63 else f for f in fps]
    index = spark.createDataFrame([(f, i) for i, f in enumerate(signed)] + [(None, -1)], "fingerprint long, n int")
    queries = spark.createDataFrame([(f,) for f in signed[::7]] + [(None,)], "query long")
    got = [(r.query, r.fingerprint) for r in find_near(queries, index, radius, blocks).collect()]
    want = {(q, f) for q in signed[::7] for f in signed if ((q ^ f) % 2**64).bit_count() <= radius}
    assert len(got) == len(set(got)) and set(got) == want


def test_masks_leave_out_every_choice_of_touched_blocks():
    masks = [m % 2**64 for m in block_masks(2, 4)]
    assert len(masks) == 6 and all(m.bit_count() == 32 for m in masks)


def test_likeness_falls_with_differing_bits(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (0, 2**16 - 1), (0, 2**40 - 1), (0, -1)], "a long, b long")
    got = [r[0] for r in df.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 1 and got == sorted(got, reverse=True) and got[3:] == [0, 0]
