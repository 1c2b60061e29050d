import random
import re

import numpy as np

from wallscope.llm import decontamination
from wallscope.llm.decontamination import FMIndex, find_contamination, remove_contamination

DOCS, ITEMS = "doc_id long, text string, items string", "item_id long, text string"


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, window=10):
    out = {}
    for d, text, *_ in docs:
        w, hit, found = words_of(text), set(), set()
        for item, t in items:
            v = words_of(t)
            n = min(window, len(v))
            phrases = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if v else set()
            for i in range(len(w) - n + 1 if n else 0):
                if tuple(w[i:i + n]) in phrases:
                    hit.update(range(i, i + n))
                    found.add(item)
        out[d] = (len(w), len(hit), sorted(found))
    return out


def made_up_tables(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "A", "b2", "é", "ça", f"x{rng.randint(0, 40)}"])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 4, 9, 10, 11, 25])))) for i in range(12)]
    docs = []
    for d in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            t = rng.choice(items)[1].split(" ")
            a = rng.randint(0, max(0, len(t) - 9))
            parts += t[a:] if rng.random() < 0.6 else [word() for _ in range(15)]
        docs.append((d, rng.choice([" ", "-", ".\n"]).join(parts), "x"))
    return docs + [(900, None, None), (901, "", ""), (902, "...", "")], items + [(77, None), (78, "?!")]


def test_equals_brute_force(spark, monkeypatch):
    for seed, block in ((1, 500_000), (2, 15)):  # in one block, and in several
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        docs, items = made_up_tables(seed)
        got = find_contamination(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)).collect()
        expected = brute_force(docs, [i for i in items if i[1]])
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
        assert all(sum(s.end - s.start for s in r.hit_spans) == r.n_hit for r in got)


def test_passages_are_cut_out(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    docs = [(1, f"Before, {passage}! After.", "x"), (2, "Clean  text.", None), (3, passage.upper(), "x"), (4, None, "x"), (5, "", "x")]
    out = remove_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, passage)], ITEMS))
    assert out.columns == ["doc_id", "text", "items"]
    assert {r.doc_id: r.text for r in out.collect()} == {1: "Before, ! After.", 2: "Clean  text.", 4: None, 5: ""}


def test_no_benchmark_and_no_documents(spark):
    none, docs = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "a b", "x")], DOCS)
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, none).collect()] == [(2, 0, [])]
    assert find_contamination(docs.where("false"), none).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 3000)
    text[-1] = 0
    index = FMIndex(text)
    phrases = rng.integers(1, 5, (200, 4))
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        expected = [i for i in range(len(text) - 3) if (text[i:i + 4] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high))) == expected
