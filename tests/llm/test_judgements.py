"""Toxicity, quality, licences, URLs, mixing and shards on small made-up rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wallscope.llm.license_rules import license_finds, scan_licenses
from wallscope.llm.mixing import draw_mix, mix_sources
from wallscope.llm.quality import judge_quality
from wallscope.llm.sharding import shard_documents
from wallscope.llm.toxicity import drop_toxic, score_toxicity, train
from wallscope.llm.url_templates import judge_urls

DOCS = "doc_id long, text string, lang string, source string, score string"
ODD = [(None, "a b c", None, None, None), (7, None, "en", "s1", "x"), (8, "", "en", "s1", "x"), (8, "", "en", "s1", "x"), (9, " \n\t", None, "s2", "x")]


def made_up_docs(n=300, seed=1):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioutrnsl") for _ in range(rng.randint(2, 9)))
    return [(i, " ".join(word() for _ in range(rng.choice([5, 60, 200]))), "en", f"s{min(rng.randint(0, 5), 3)}", "x") for i in range(n)] + ODD


def test_toxicity_on_held_out_documents(spark):
    """Made-up insults: words that begin with "grumf"."""
    rng, rows = random.Random(4), [r for r in made_up_docs(600) if r[1]]
    marked = [(f"{t} grumf{rng.choice(['a', 'ol', 'ine'])} {t[:20]}" if i % 4 == 0 else t, i % 4 == 0) for i, (_, t, *_) in enumerate(rows)]
    model = train([t for t, _ in marked[:400]], [y for _, y in marked[:400]])
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, (t, _) in enumerate(marked[400:])] + ODD, DOCS)
    got = {r.doc_id: r for r in score_toxicity(docs.where("source = 's'"), model).collect()}
    right = sum((got[i].score >= 0.5) == y for i, (_, y) in enumerate(marked[400:]))
    assert right >= 0.95 * len(got)
    text = marked[400][0]
    assert [text[s.start:s.end][:5] for s in got[0].toxic_spans] == ["grumf"]
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("source is null or source != 's'").count() == len(ODD)


def test_quality_counts_match_definitions(spark):
    texts = ["a b c a b c", "x\nx\n\n \nx # $", "one two", " lead a a a a", "é ü é ü é ü é", ""] + [t for _, t, *_ in made_up_docs(20)]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], DOCS)
    for r in judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text))), text
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_quality_limits_follow_the_group(spark):
    """Made-up tables with many "|" are usual in one source and odd in the other; the same text is judged in both."""
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choice("aeioutrnsl") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 400)))
    table = lambda bars: "".join(w + (" | " if rng.random() < bars else " ") for w in prose().split(" "))
    rows = [(i, table(rng.uniform(0.1, 0.6)) if i % 2 else prose(), "en", "tables" if i % 2 else "prose", "x") for i in range(800)]
    same = table(0.5)
    rows += [(9001, same, "en", "tables", "x"), (9002, same, "en", "prose", "x"), (9003, None, "en", "prose", "x"), (9004, "", None, None, None)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not got[9001].base_failed and got[9001].kept and not got[9002].kept
    assert sum(not got[i].kept for i in range(800)) <= 4
    assert (got[9003].n_words, got[9003].kept, got[9004].kept) == (0, False, False)


def test_quality_without_spread_or_rows(spark):
    """Where all texts measure the same, none is odd."""
    text = " ".join(f"w{i:03}" for i in range(80))
    assert [r.kept for r in judge_quality(spark.createDataFrame([(1, text, "en", "s", "x")] * 5, DOCS)).collect()] == [True] * 5
    assert judge_quality(spark.createDataFrame([], DOCS)).count() == 0
    assert [r.kept for r in judge_quality(spark.createDataFrame([(1, None, None, None, None)], DOCS)).collect()] == [False]


def test_licenses(spark):
    rows = [(1, "Licensed under the Apache-License, version 2.0 or CC-BY; see MIT license.", "en", "s", "x"), *ODD]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    r = got[1]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (14, 3, 3, 12, ["apache", "cc-by", "mit"])
    assert r.licenses[0].license == "apache-2.0" and (r.licenses[0].start, r.licenses[0].end) == (0, 8) and r.score == 0.9
    assert (got[7].n_words, got[7].n_base, got[7].first_word, got[7].labels) == (0, 0, None, [])


def test_license_tags_names_addresses_and_sentences(spark):
    wanted = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "License: MIT": "mit", "released under the GPL": "gpl", "BSD license": "bsd", "Expat License": "mit", "PSF license": "python-2.0",
        "General Public License, version 3": "gpl-3.0", "zero-clause BSD": "0bsd", "https://opensource.org/licenses/MIT": "mit",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0", "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0", "Permission is hereby granted, free of charge, to any person": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Lesser General Public License": "lgpl", "a talk published by MIT": None, "we permit the apache helicopter": None,
    }
    rows = scan_licenses(spark.createDataFrame([(t,) for t in wanted], "text string")).collect()
    assert {r.text: [f.license for f in r.licenses] for r in rows} == {t: [w] if w else [] for t, w in wanted.items()}


def test_software_without_a_licence(spark):
    """Sentences that name software or institutions but state no licence."""
    texts = ["available under postgresql", "The view is available under PostgreSQL 16.", "It runs on python 2.0 and later.", "released under python 2.0",
             "provided under OpenSSL 3", "Compression is provided under zlib.", "the port is available under BSD", "an Apache helicopter", "served by Apache 2",
             "published by MIT", "covered by MIT students", "distributed by PSF staff", "the boost library", "an artistic portrait", "Mozilla and Eclipse",
             "We commit to Python.", "OpenSSL was updated.", "the ISC conference", "zlib is small", "distributed under Apache by our server"]
    found = scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).where("size(licenses) > 0 or score > 0").collect()
    assert [(r.text, r.labels) for r in found] == []


def test_overlapping_licences_both_stand():
    """The second find begins inside the first but goes on behind it."""
    assert [r.label for _, _, r in license_finds(b"apache license mit")] == ["apache", "mit"]


def test_base_phrases_match_definitions(spark):
    """Places of the four phrases in random texts, against a plain search."""
    rng = random.Random(6)
    phrases = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by", ("mit", "license"): "mit"}
    parts = ["GNU", "general", "Public", "license", "apache", "mit", "cc", "by", "é", "x1"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n", ""]) for _ in range(rng.choice([0, 3, 40]))) for _ in range(400)] + [None, "mit license " * 50_000]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], DOCS)).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        at = [(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k:k + len(p)]) == p]
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), sorted({x for _, x in at}))
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))


def test_license_finds_do_not_overlap():
    """A long made-up text with a statement in each sentence: the grant stands, not the name inside it."""
    finds = license_finds(b"released under the mit license see cc by sa 4 0 " * 5_000 + b"end")
    assert [(r.label, r.strength) for _, _, r in finds] == [("mit", 0.9), ("cc-by-sa", 0.6)] * 5_000
    assert all(a[1] <= b[0] for a, b in zip(finds, finds[1:]))


def test_urls(spark):
    urls = ["https://A.Example.org/es/1?x", "http://x.com/de/9", "http://x.com", "ftp-no-scheme", None, "http://casino.net/a1", "http://casino.net/a1", "http://n.net#/b"]
    urls += [f"http://casino.net/p{i}" for i in range(40)]
    got = judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")).collect()
    by = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(urls)
    assert by[0] == ("a.example.org", "/es/1", "example.org/es/", "block") and by[1] == ("x.com", "/de/9", "com/de/", "block")
    assert by[2][:3] == ("x.com", "", None) and by[3][:3] == by[4][:3] == ("", "", None)
    assert by[5] == ("casino.net", "/a1", None, "block") and by[7][:2] == ("n.net", "")


def test_small_spam_hosts_are_blocked(spark):
    """Hosts of 1, 5 and 20 pages, a third of them allowed by a rule, among many allowed pages."""
    urls = [f"http://pills{n}.com/{'fr' if i % 3 == 2 else 'en'}/{i}" for n in (1, 5, 20) for i in range(n)]
    urls += [f"http://good{i % 9}.com/{'fr' if i % 2 else 'en'}/{i}" for i in range(200)] + ["http://unknown.net/a"]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).where("rule is null").collect()
    assert {(r.host[:4], r.verdict) for r in got} == {("pill", "block"), ("good", "allow"), ("unkn", "allow")}
    assert [r.verdict for r in judge_urls(spark.createDataFrame([("http://unknown.net/a",)], "url string")).collect()] == ["allow"]


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(made_up_docs(400), DOCS)
    mixed = mix_sources(docs).cache()
    assert mixed.count() == docs.count() and mixed.agg(F.max("copies")).first()[0] <= 2
    for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n")).collect():
        assert abs(r.n - r.t) <= 10
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns and drawn.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.where("false")).count() == 0


def test_mix_goes_on_behind_a_huge_document(spark):
    """Made-up sources whose one huge document comes at various places of the ranking."""
    docs = spark.range(12 * 2_001).selectExpr("id as doc_id", "concat('s', id % 12) as source", "repeat('a ', if(id < 12, 400000, 300 + cast(id % 201 as int))) as text")
    mixed = mix_sources(docs, weight_cycle=(1,), share=0.5)
    sums = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n")).collect()
    assert len(sums) == 12 and all(abs(r.n - r.t) <= 300 for r in sums), sums


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame(made_up_docs(500) + ODD * 20, DOCS)
    rows = shard_documents(docs, 8, bucket_bytes=20_000).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert shard_documents(docs.where("false")).count() == 0
