import random
import re

from wallscope.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, extra int"


def brute_force(rows, window=20):
    """Kept words of each row: windows are looked up in a table of first places."""
    first, words = {}, {}
    key = lambda r: (r[0] is None, r[0] or 0)
    for r in sorted(rows, key=key):
        w = words[r[0]] = re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), (key(r), i))
    out = {}
    for d, _, *_ in rows:
        w, gone = words[d], set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] != ((d is None, d or 0), i):
                gone.update(range(i, i + window))
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def made_up_rows(seed, docs=120):
    """Texts stitched from shared passages of many lengths, with odd rows among them."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab") * rng.randint(1, 3) if rng.random() < 0.3 else f"w{rng.randint(0, 10**6)}é"
    shared = [[word() for _ in range(n)] for n in (5, 19, 20, 21, 25, 40, 90, 300)]
    rows = []
    for d in range(docs):
        w = []
        for _ in range(rng.randint(0, 6)):
            p = rng.choice(shared)
            cut = rng.randint(0, 4)
            w += p[cut:] if rng.random() < 0.5 else [word() for _ in range(rng.randint(0, 30))]
        rows.append((d * 3, rng.choice([" ", "\n", " \t"]).join(w), "x", d))
    rows += [(9001, None, None, None), (9002, "", "", 1), (9003, " \n ", "", 1), (None, " ".join(shared[6]), "", 2),
             (9004, "same " * 500, "", 3), (9005, " ".join(shared[7]), "", 3), (9006, "  　" * 30, "", 3)]
    return rows


def test_equals_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        expected = brute_force(rows)
        got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.n_words, r.n_removed, r.text) == expected[r.doc_id], r.doc_id


def test_repeated_rows_share_their_result(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, "", 1), (1, text, "", 1), (2, text, "", 1), (2, "other " + text, "", 1)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [(1, 50, 0), (1, 50, 0), (2, 50, 50), (2, 51, 50)]


def test_empty_table(spark):
    got = remove_repeated_passages(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["doc_id", "text", "n_words", "extra", "n_removed"] and got.count() == 0
