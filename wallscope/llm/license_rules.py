"""Licence statements in texts, by ordered signature rules.

Each licence has hand-written patterns for its name and its identifier, and each
way of stating a licence (a tag, a grant, a heading, an address, a bare name) has a
frame; together with the characteristic sentences of licence texts they make
the rules, in the order of how much they prove. A rule is tried only on texts
with its keyword, which all its matches contain. Where one find contains another, the stronger rule's stands, and of
equally strong ones the longer: a name inside a grant is not reported again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wallscope.llm.words import LOWER, PLAIN, find_words, map_text

#: Label, keyword, and the licence's name as a pattern over lower-case words parted by single blanks.
LICENSES = (
    ("gpl", "gpl", r"(gnu )?gpl"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl( version| v)? ?2( 0)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl( version| v)? ?3( 0)?"),
    ("gpl", "general public", r"(gnu )?general public license"),
    ("gpl-2.0", "general public", r"(gnu )?general public license( as published by the free software foundation)?( either)?( version| v)? ?2( 0)?"),
    ("gpl-3.0", "general public", r"(gnu )?general public license( as published by the free software foundation)?( either)?( version| v)? ?3( 0)?"),
    ("lgpl", "lgpl", r"(gnu )?lgpl( v| version)?( ?[23]( [01])?)?"),
    ("lgpl", "lesser general", r"(gnu )?lesser general public license( (version|v) ?[23]( [01])?)?"),
    ("lgpl", "library general", r"(gnu )?library general public license( (version|v) ?2( 0)?)?"),
    ("agpl", "agpl", r"(gnu )?agpl( v| version)?( ?3( 0)?)?"),
    ("agpl", "affero", r"(gnu )?affero general public license( (version|v) ?[13]( 0)?)?"),
    ("gfdl", "free documentation", r"gnu free documentation license( (version|v) ?1 [123])?"),
    ("apache", "apache", r"apache (software )?license"),
    ("apache-2.0", "apache", r"apache (software )?license( version| v)? 2 ?0?"),
    ("apache-1.1", "apache", r"apache (software )?license( version| v)? 1 [01]"),
    ("mit", "mit", r"(the )?mit license"),
    ("mit", "expat", r"(the )?expat license"),
    ("mit-0", "mit no", r"mit no attribution( license)?"),
    ("bsd", "bsd", r"(the )?bsd( style)? license"),
    ("bsd-2-clause", "bsd", r"(2 clause|simplified|freebsd) bsd( license)?|bsd 2 clause( license)?"),
    ("bsd-3-clause", "bsd", r"(3 clause|new|revised|modified) bsd( license)?|bsd 3 clause( license)?"),
    ("bsd-4-clause", "bsd", r"(4 clause|original) bsd( license)?|bsd 4 clause( license)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero clause", r"zero clause bsd( license)?"),
    ("isc", "isc", r"isc license"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("mpl-1.1", "mozilla", r"mozilla public license( version| v)? 1 [01]"),
    ("mpl-2.0", "mozilla", r"mozilla public license( version| v)? 2 0"),
    ("epl", "eclipse", r"eclipse public license( (version|v)? ?[12] 0)?"),
    ("cddl", "common development", r"common development and distribution license( (version )?1 [01])?"),
    ("cc0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("cc0", "creative commons", r"creative commons (cc0|zero)( 1 0)?( universal)?"),
    ("cc-by-sa", "cc by", r"cc by sa( [1234] [05])?"),
    ("cc-by-nc", "cc by", r"cc by nc( [1234] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd( [1234] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa( [1234] [05])?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd( [1234] [05])?"),
    ("cc-by", "cc by", r"cc by( [123] [05])?"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-sa", "share", r"creative commons attribution share ?alike( [1234] [05])?( (international|unported))?( license)?"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial( [1234] [05])?( (international|unported))?( license)?"),
    ("cc-by", "creative commons", r"creative commons attribution( [1234] [05])?( (international|unported))?( license)?"),
    ("artistic", "artistic", r"(the )?artistic license( (version )?[12] 0)?"),
    ("boost", "boost", r"boost software license( (version )?1 0)?"),
    ("zlib", "zlib", r"(the )?zlib( libpng)? license"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"(the )?postgresql license"),
    ("python-2.0", "python", r"python software foundation license( (version|agreement))?( 2)?"),
    ("python-2.0", "psf", r"psf license( (version|agreement))?( 2)?"),
    ("openssl", "openssl", r"openssl license"),
    ("eupl", "european union", r"european union public licen[cs]e( (v )?1 [012])?"),
    ("odbl", "open database", r"open database license( 1 0)?"),
    ("ofl", "sil open", r"sil open font license( (version )?1 1)?"),
    ("public-domain", "public domain", r"public domain( dedication)?"),
    ("all-rights-reserved", "all rights", r"all rights reserved"),
    ("proprietary", "proprietary", r"proprietary (and confidential|license|software)"),
)
#: How a licence is stated around its name (``{}``), and how much that proves.
FRAMES = (
    (r"spdx license identifier {}", 1.0),
    (r"(is |are |be )?(licensed|released|distributed|published|available|redistributed|provided|covered) (under|by) (the )?(terms (and conditions )?of )?(the |an? )?{}", 0.9),
    (r"(subject to|governed by|in accordance with|compliance with) (the )?(terms (and conditions )?of )?(the )?{}", 0.85),
    (r"licen[cs]e (is )?(the )?{}", 0.8),
    (r"(see|read) (the )?{}( for (more )?details)?", 0.6),
    (r"{}", 0.5),
)
#: Identifiers and short names, which mean a licence only where one is being stated.
SHORT_NAMES = (
    ("mit", "mit", r"mit"),
    ("mit-0", "mit 0", r"mit 0"),
    ("apache", "apache", r"apache"),
    ("apache-1.1", "apache", r"apache ?1 [01]"),
    ("apache-2.0", "apache", r"apache( version| v)? ?2( 0)?"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("mpl", "mpl", r"mpl"),
    ("mpl-1.1", "mpl", r"mpl( version| v)? ?1 [01]"),
    ("mpl-2.0", "mpl", r"mpl( version| v)? ?2( 0)?"),
    ("epl", "epl", r"epl( v)?( ?[12] 0)?"),
    ("cddl", "cddl", r"cddl( 1 [01])?"),
    ("gfdl", "gfdl", r"gfdl( 1 [123])?"),
    ("artistic", "artistic", r"artistic( [12] 0)?"),
    ("boost", "bsl", r"bsl 1 0"),
    ("zlib", "zlib", r"zlib"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2.0", "python", r"python 2 0"),
    ("python-2.0", "psf", r"psf( 2 0)?"),
    ("openssl", "openssl", r"openssl"),
    ("eupl", "eupl", r"eupl( 1 [012])?"),
    ("odbl", "odbl", r"odbl( 1 0)?"),
    ("ofl", "ofl", r"ofl( 1 [01])?"),
    ("creative-commons", "creative commons", r"creative commons"),
)
#: Short names that are names of software too: a thing may be "available under" it without being licensed so.
SOFTWARE = ("apache", "bsd", "postgresql", "python 2 0", "openssl", "zlib")
#: How a licence is stated around a short name; "by" and "with" are left out, as some are names of organisations too.
SHORT_FRAMES = (
    (r"spdx license identifier {}", 1.0),
    (r"licensed under (the )?(terms (and conditions )?of )?(the |an? )?{}( licen[cs]e)?", 0.9),
    (r"(released|distributed|published|available|redistributed|provided|covered) under (the )?(terms (and conditions )?of )?(the |an? )?{} licen[cs]e", 0.9),
    (r"licen[cs]e (is )?(the )?{}", 0.8),
)
#: As the grant above, for short names that mean nothing but a licence or an institution.
BARE_GRANT = (r"(released|distributed|published|available|redistributed|provided|covered) under (the )?(terms (and conditions )?of )?(the |an? )?{}", 0.9)
#: Addresses of licence texts that end in an identifier.
URL_FRAME = (r"(opensource|spdx|gnu|choosealicense) (org|com) licen[cs]es?( old licenses)? {}", 0.9)
#: Other addresses of licence texts, and sentences that only one licence or family has.
SIGNATURES = (
    ("apache-2.0", "apache org", r"apache org licenses license 2 0", 0.9),
    ("mpl-2.0", "mozilla org", r"mozilla org( en us)? mpl 2 0", 0.9),
    ("boost", "boost org", r"boost org license 1 0", 0.9),
    ("odbl", "opendatacommons", r"opendatacommons org licenses odbl", 0.9),
    ("ofl", "sil org", r"scripts sil org ofl", 0.9),
    ("epl", "eclipse org", r"eclipse org legal epl( v10| [12] 0)?", 0.9),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero( 1 0)?", 0.9),
    *((f"cc-{kind}", "creativecommons", rf"creativecommons org licenses {kind.replace('-', ' ')}( [1234] [05])?", 0.9)
      for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")),
    ("cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0", 0.9),
    ("mit", "hereby granted", r"permission is hereby granted free of charge( to any person obtaining a copy)?", 0.95),
    ("mit", "associated documentation", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 0.95),
    ("boost", "person or organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy", 0.95),
    ("ofl", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software", 0.95),
    ("isc", "without fee", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted( provided that)?", 0.95),
    ("0bsd", "without fee", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted the software is provided", 0.95),
    ("postgresql", "written agreement", r"for any purpose without fee and without a written agreement is hereby granted", 0.95),
    ("bsd", "source and binary", r"redistribution and use in source and binary forms with or without modification are permitted", 0.95),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of( [^ ]+){1,20}? may be used to endorse or promote products", 0.95),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software", 0.95),
    ("apache-2.0", "except in compliance", r"you may not use this file except in compliance with the license", 0.95),
    ("zlib", "authors be held", r"in no event will the authors be held liable for any damages arising from the use of this software", 0.95),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 0.95),
    ("wtfpl", "you want to", r"do what the fuck you want to( public license)?", 0.95),
    ("cc0", "waived all", r"waived all copyright and related( or neighboring)? rights", 0.95),
)
#: Phrases that are counted wherever their words follow each other, and their labels.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))

#: Turns the bytes of a text into lower-case words parted by blanks.
TO_WORDS = bytes(int(LOWER[i]) if PLAIN[LOWER[i]] else 32 for i in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    strength: float


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules, the strongest first."""
    only_licenses = [n for n in SHORT_NAMES if n[2] not in SOFTWARE]
    stated = [(label, keyword, frame.replace("{}", f"(?:{name})"), strength)
              for frames, names in ((FRAMES, LICENSES), (SHORT_FRAMES, SHORT_NAMES), ((BARE_GRANT,), only_licenses), ((URL_FRAME,), LICENSES + SHORT_NAMES))
              for frame, strength in frames for label, keyword, name in names]
    return tuple(Rule(label, keyword.encode(), re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])"), strength)
                 for label, keyword, pattern, strength in sorted([*stated, *SIGNATURES], key=lambda r: -r[3]))


@lru_cache(maxsize=1)
def _keywords() -> frozenset[bytes]:
    return frozenset(r.keyword for r in rules())


@lru_cache(maxsize=1)
def _phrases() -> tuple[tuple[re.Pattern, bytes, str], ...]:
    return tuple((re.compile(rb"(?<![^ ])" + p.encode() + rb"(?![^ ])"), p.encode(), label) for p, label in PHRASES)


def license_finds(words: bytes) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of the finds that stand, in ``words`` parted by single blanks; none contains another."""
    stand: list[tuple[int, int, Rule]] = []  # in order of their starts, and so of their ends
    starts: list[int] = []
    present = {k for k in _keywords() if k in words}
    finds = [(m.start(), m.end(), r) for r in rules() if r.keyword in present for m in r.pattern.finditer(words)]
    for start, end, rule in sorted(finds, key=lambda f: (-f[2].strength, f[0] - f[1], f[0])):
        i = bisect_left(starts, start)
        inside = (i and stand[i - 1][1] >= end) or (i < len(stand) and starts[i] == start)
        if not inside and (i == len(stand) or end < stand[i][1]):
            starts.insert(i, start)
            stand.insert(i, (start, end, rule))
    return stand


def scan_licenses(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with the licence statements of its texts.

    Adds ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the
    places of :data:`PHRASES`; ``licenses``, the finds of the rules with their
    words' range; ``labels``, all labels in order; and ``score``, the strength of the
    strongest find. A null or empty text has none, and score 0. Columns named
    like an added one are replaced.
    """
    keywords = re.compile(b"|".join(re.escape(k) for k in sorted({r.keyword.partition(b" ")[0] for r in rules()} | {p.partition(b" ")[0] for _, p, _ in _phrases()})))

    def scan(text: str | None) -> tuple:
        words = (text or "").encode("utf-8", "replace").translate(TO_WORDS)
        if not keywords.search(words):
            return 0, None, None, [], [], [], 0.0
        words = b" ".join(words.split())
        blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
        at = lambda i: int(np.searchsorted(blanks, i))
        base = [(m.start(), label) for pattern, phrase, label in _phrases() if phrase in words for m in pattern.finditer(words)]
        finds = license_finds(words)
        places = [at(i) for i, _ in base]
        labels = {label for _, label in base}
        found = [{"license": r.label, "start": at(s), "end": at(e) + 1} for s, e, r in finds]
        strength = max([r.strength for _, _, r in finds] + [0.5] * bool(base), default=0.0)
        return len(base), min(places, default=None), max(places, default=None), sorted(labels), found, sorted(labels | {r.label for _, _, r in finds}), strength

    def compute(texts: pa.Array) -> list:
        return [find_words(texts, PLAIN, LOWER).counts, *map(list, zip(*map(scan, texts.to_pylist())))]

    fields = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
              "licenses array<struct<license:string,start:int,end:int>>, labels array<string>, score double")
    return map_text(df, compute, fields, text, keep)
