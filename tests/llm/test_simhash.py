import random

import numpy as np
import pytest
import xxhash

from wallscope.llm import simhash
from wallscope.llm.simhash import (covering_masks, drop_near_duplicates, finer_masks, fingerprint_links, near_duplicates,
                                   spanning_links)

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def slow_fingerprint(text, k=4):
    """The definition, one shingle and one bit at a time."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(fps, radius=4):
    """Flood fill over all pairs."""
    out, seen = {}, set()
    for start in sorted(fps):
        if start in seen:
            continue
        todo = [start]
        seen.add(start)
        while todo:
            at = todo.pop()
            out[at] = start
            near = [d for d in fps if d not in seen and (fps[d] ^ fps[at]).bit_count() <= radius]
            seen.update(near)
            todo += near
    return out


def made_up_rows():
    rng = random.Random(5)
    rows = []
    for base in range(25):
        words = [f"w{rng.randint(0, 10**5)}é" for _ in range(rng.choice([3, 30, 400]))]
        for copy in range(rng.choice([1, 2, 8])):
            w = list(words)
            if copy % 3 == 2:
                w[rng.randrange(len(w))] = "Changed"
            rows.append((len(rows) * 7, rng.choice([" ", "\n"]).join(w), "x", 0))
    return rows + [(5001, None, None, None), (5002, "", "", 1), (5003, " \t", "", 1), (5004, "ONE", "", 1), (5005, "one", "", 1)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    fps = {r[0]: slow_fingerprint(r[1]) for r in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == fps
    assert {r.doc_id: r.component_id for r in got} == slow_components(fps)


def test_masks_hide_any_four_positions():
    rng = random.Random(1)
    masks = [m % 2**64 for m in covering_masks(4)]
    for _ in range(5000):
        differing = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(m & differing == 0 for m in masks)


def test_finer_masks_hide_what_a_mask_hides():
    rng = random.Random(3)
    for mask in rng.sample(covering_masks(4), 8):
        free = [i for i in range(64) if not mask >> i & 1]
        finer = finer_masks(mask, 4)
        assert all(f & mask == mask and f != mask for f in finer)
        for _ in range(300):
            differing = sum(1 << i for i in rng.sample(free, 4))
            assert any(f % 2**64 & differing == 0 for f in finer)


@pytest.mark.parametrize("direct", [8, 4096])
def test_large_bucket_keeps_all_connections(spark, monkeypatch, direct):
    """Many fingerprints around one centre, compared directly or after further masks have parted them."""
    monkeypatch.setattr(simhash, "DIRECT", direct)
    rng = random.Random(2)
    fps = {0} | {sum(1 << i for i in rng.sample(range(62), rng.choice([2, 3, 5]))) for _ in range(1500)}
    links = fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    assert all((x.a ^ x.b).bit_count() <= 4 for x in links)
    expected = slow_components({f: f for f in fps})
    parent = {f: f for f in fps}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x in links:
        a, b = sorted((root(x.a), root(x.b)))
        parent[b] = a
    assert {f: root(f) for f in fps} == expected


def test_spanning_links_are_few():
    fps = np.arange(64, dtype=np.int64)
    a, _ = spanning_links(fps, 6)
    assert len(a) == 63


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e", "", 0), (1, "A b c  d e", "", 0), (1, "a b c d e", "", 0), (9, "something else stands here", "", 0),
            (None, "q r s t", "", 0), (None, "q r s t", "", 0)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "component_id"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 9]
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
