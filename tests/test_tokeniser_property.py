"""The tokenising expression against a direct, character-by-character scanner."""

import random

from wallscope.functions.emoji import (
    BASE_RANGES,
    MODIFIER_RANGES,
    REGIONAL_INDICATOR_RANGE,
    ZERO_WIDTH_JOINER,
    emoji_tokens,
)


def _in(cp, ranges):
    return any(lo <= cp <= hi for lo, hi in ranges)


def scan(text):
    """Tokens and bare forms, following the rules one code point at a time."""
    cps = [ord(c) for c in text]
    out = []
    i = 0
    ri = [REGIONAL_INDICATOR_RANGE]
    while i < len(cps):
        if i + 1 < len(cps) and _in(cps[i], ri) and _in(cps[i + 1], ri):
            j = i + 2
        elif _in(cps[i], BASE_RANGES):
            j = i + 1
            while j < len(cps) and _in(cps[j], MODIFIER_RANGES):
                j += 1
            while j + 1 < len(cps) and cps[j] == ZERO_WIDTH_JOINER and _in(cps[j + 1], BASE_RANGES):
                j += 2
                while j < len(cps) and _in(cps[j], MODIFIER_RANGES):
                    j += 1
        else:
            i += 1
            continue
        token = "".join(chr(c) for c in cps[i:j])
        bare = "".join(chr(c) for c in cps[i:j] if not _in(c, MODIFIER_RANGES))
        if bare:
            out.append((token, bare))
        i = j
    return out


# Code points a crawl text mixes: ASCII, Cyrillic, combining accent, bases at
# range edges, modifiers, the joiner, regional indicators, keycap parts and
# symbols just outside the base ranges.
ALPHABET = [
    0x41, 0x20, 0x31, 0x23, 0x0439, 0x0301, 0xA8, 0xA9, 0xAE, 0x200D, 0xFE0F, 0x20E3,
    0x1F3FB, 0x1F3FF, 0x1F1E6, 0x1F1F7, 0x1F1FA, 0x1F1FF, 0x1F000, 0x1FAFF, 0x1FB00,
    0x2600, 0x27BF, 0x27C0, 0x2764, 0x1F602, 0x1F468, 0x1F469, 0x1F467, 0x1F44D,
    0x2194, 0x2199, 0x219A, 0x3030, 0x3297, 0x3298, 0x2B50, 0x25FB, 0x25FF,
]


def test_expression_matches_scanner(spark):
    rng = random.Random(20240607)
    texts = []
    for _ in range(400):
        n = rng.randint(0, 14)
        texts.append("".join(chr(rng.choice(ALPHABET)) for _ in range(n)))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: [(t["token"], t["emoji"]) for t in r.toks] for r in df.select("i", emoji_tokens("text").alias("toks")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == scan(t), (i, [hex(ord(c)) for c in t])
