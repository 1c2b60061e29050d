"""Emoji tokenisation as Spark column expressions.

A text is scanned left to right for non-overlapping tokens: two regional
indicators form one flag token; otherwise a base code point followed by any
modifiers, continued while a zero-width joiner and another base (with its
modifiers) follow. A token's ``emoji`` is the token with its modifiers
removed; tokens that become empty (a lone skin tone) are dropped.

Everything runs inside the JVM: one regular-expression pass per text,
then array functions, so the work stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points (inclusive ranges) that can start an emoji token.
BASE_RANGES: list[tuple[int, int]] = [
    (0x1F000, 0x1FAFF),
    (0x2600, 0x27BF),
    (0x00A9, 0x00A9),
    (0x00AE, 0x00AE),
    (0x203C, 0x203C),
    (0x2049, 0x2049),
    (0x2122, 0x2122),
    (0x2139, 0x2139),
    (0x2194, 0x2199),
    (0x21A9, 0x21AA),
    (0x231A, 0x231B),
    (0x2328, 0x2328),
    (0x23CF, 0x23CF),
    (0x23E9, 0x23FA),
    (0x24C2, 0x24C2),
    (0x25AA, 0x25AB),
    (0x25B6, 0x25B6),
    (0x25C0, 0x25C0),
    (0x25FB, 0x25FE),
    (0x2934, 0x2935),
    (0x2B05, 0x2B07),
    (0x2B1B, 0x2B1C),
    (0x2B50, 0x2B50),
    (0x2B55, 0x2B55),
    (0x3030, 0x3030),
    (0x303D, 0x303D),
    (0x3297, 0x3297),
    (0x3299, 0x3299),
]

# Modifiers: variation selector 16 and the five skin tones.
MODIFIER_RANGES: list[tuple[int, int]] = [(0xFE0F, 0xFE0F), (0x1F3FB, 0x1F3FF)]

# Regional indicator letters; two in a row form a flag.
REGIONAL_INDICATOR_RANGE: tuple[int, int] = (0x1F1E6, 0x1F1FF)

ZERO_WIDTH_JOINER = 0x200D


def _char_class(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


BASE_CLASS = _char_class(BASE_RANGES)
MODIFIER_CLASS = _char_class(MODIFIER_RANGES)
FLAG = _char_class([REGIONAL_INDICATOR_RANGE]) + "{2}"
_UNIT = f"{BASE_CLASS}{MODIFIER_CLASS}*"

# One token: a flag, or a base with modifiers joined by zero-width joiners.
TOKEN_PATTERN = f"{FLAG}|{_UNIT}(?:\\x{{{ZERO_WIDTH_JOINER:X}}}{_UNIT})*"



def _start_ranges() -> list[tuple[int, int]]:
    """A few wide ranges that contain every base code point.

    The isolated bases below U+2000 stay single; the other basic-plane bases
    collapse into one span and the supplementary ones keep their range. Latin
    and Cyrillic letters, digits and punctuation fall outside, so most text
    positions are rejected by four comparisons.
    """
    low = [r for r in BASE_RANGES if r[1] < 0x2000]
    mid = [r for r in BASE_RANGES if r[0] >= 0x2000 and r[1] < 0x10000]
    high = [r for r in BASE_RANGES if r[0] >= 0x10000]
    span = [(min(lo for lo, _ in mid), max(hi for _, hi in mid))] if mid else []
    return sorted(low) + span + high


# The same token behind a lookahead on those ranges: a position that cannot
# start a token is skipped without trying the alternatives. The last group is
# repeated possessively (``*+``), since the JVM would need a stack frame for each
# repetition to come back to, and thousands of joined emoji would exhaust the stack.
SCAN_PATTERN = f"(?={_char_class(_start_ranges())})(?:{TOKEN_PATTERN}+)"


def raw_tokens(text: str | Column) -> Column:
    """All raw tokens of ``text`` in order; NULL text gives an empty array."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(t, F.lit(SCAN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def strip_modifiers(token: Column) -> Column:
    """The token without variation selectors and skin tones."""
    return F.regexp_replace(token, F.lit(MODIFIER_CLASS), F.lit(""))


def emoji_tokens(text: str | Column) -> Column:
    """``array<struct<token, emoji>>`` of the kept tokens of ``text``, in order."""
    pairs = F.transform(
        raw_tokens(text),
        lambda t: F.struct(t.alias("token"), strip_modifiers(t).alias("emoji")),
    )
    return F.filter(pairs, lambda p: p["emoji"] != F.lit(""))


def is_base_code_point(cp: Column) -> Column:
    """True if code point ``cp`` can start a token (and so equal a token's emoji)."""
    in_base = None
    for lo, hi in BASE_RANGES:
        cond = cp.between(lo, hi)
        in_base = cond if in_base is None else (in_base | cond)
    is_modifier = None
    for lo, hi in MODIFIER_RANGES:
        cond = cp.between(lo, hi)
        is_modifier = cond if is_modifier is None else (is_modifier | cond)
    return in_base & ~is_modifier


def sql_emoji_list(text_sql: str) -> str:
    """DuckDB expression: list of modifier-free emoji of a text, for test queries."""
    return (
        f"list_filter(list_transform(regexp_extract_all(coalesce({text_sql}, ''), "
        f"'{TOKEN_PATTERN}'), lambda tok: regexp_replace(tok, '{MODIFIER_CLASS}', '', 'g')), "
        f"lambda e: e <> '')"
    )


def sql_token_structs(text_sql: str) -> str:
    """DuckDB expression: list of ``{token, emoji}`` of a text, for test queries."""
    return (
        f"list_filter(list_transform(regexp_extract_all(coalesce({text_sql}, ''), '{TOKEN_PATTERN}'), "
        f"lambda tok: {{'token': tok, 'emoji': regexp_replace(tok, '{MODIFIER_CLASS}', '', 'g')}}), "
        f"lambda kept: kept.emoji <> '')"
    )


def sql_is_base_code_point(cp_sql: str) -> str:
    """DuckDB form of :func:`is_base_code_point`, for test queries."""
    base = " OR ".join(f"{cp_sql} BETWEEN {lo} AND {hi}" for lo, hi in BASE_RANGES)
    modifier = " OR ".join(f"{cp_sql} BETWEEN {lo} AND {hi}" for lo, hi in MODIFIER_RANGES)
    return f"(({base}) AND NOT ({modifier}))"
