"""Finding and removing passages of benchmark items, with an FM-index for each piece of the corpus.

A phrase is ``window`` consecutive words of an item, or a whole shorter item. A
task indexes its documents' words: the Burrows-Wheeler transform of their
suffix array, with a wavelet matrix for rank queries. Backward search narrows
each phrase to a range of suffixes, word by word from its end, for all phrases at
once. Positions are kept for a sample of suffixes, and the others are found by
stepping back to the next one kept. Overlapping finds merge into removal spans.

A phrase cannot run over a word that no item has, so those words only part the
text, and stretches shorter than the shortest phrase are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.llm.words import LOWER, MIB, PLAIN, Words, find_words, map_text, text_bytes
from wallscope.sources.storage import discard, store

#: Every so many words a suffix's position is kept.
SAMPLE = 8
#: Items are searched in blocks of about so many words, one after another.
BLOCK_WORDS = 500_000
FOUND = "hit_spans array<struct<start:int,end:int>>, items array<long>, n_words long, n_hit long"


class FMIndex:
    """An index of stretches of symbols; each stretch ends in a 0, and the symbols are 1 or more."""

    def __init__(self, text: np.ndarray):
        order = _suffix_order(text)
        self.before = text[order - 1]  # the symbol before each suffix; before the first one stands the last 0
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        kept = (order % SAMPLE == 0) | (self.before == 0)
        self.kept, self.nth_kept, self.positions = kept, np.cumsum(kept) - 1, order[kept]
        # Wavelet matrix: for each bit from the highest, how many ones stand before each place, zeros sorted first.
        self.levels, rest = [], self.before
        for bit in range(int(text.max(initial=1)).bit_length() - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int(len(ones) - ones.sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``at`` entries of the transform."""
        low = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; ``phrases`` has one in each row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for symbol in phrases.T[::-1]:
            known = np.where(symbol < len(self.starts) - 1, symbol, 0)
            low, high = (self.starts[known] + self.rank(known, x) for x in (low, high))
            high = np.where(symbol == known, high, low)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes ``rows`` begin."""
        out, steps, todo = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(todo):
            done = self.kept[rows]
            out[todo[done]] = self.positions[self.nth_kept[rows[done]]] + steps
            todo, rows, steps = todo[~done], rows[~done], steps + 1
            symbol = self.before[rows]
            rows = self.starts[symbol] + self.rank(symbol, rows)
        return out


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; each 0 differs from all others, so comparisons end there."""
    n, ends = len(text), np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    length, longest = 1, int(np.diff(ends, prepend=-1).max(initial=0))
    order = np.argsort(rank, kind="stable")
    while length < longest:
        key = rank * (n + len(ends) + int(text.max()) + 2)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        length *= 2
    return order


class Phrases:
    """The phrases of some benchmark items, over a vocabulary of their words."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        words = find_words(pa.array([t for _, t in items], pa.string()), PLAIN, LOWER)
        self.vocabulary, codes = np.unique(words.hashes(), return_inverse=True)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for k, (item, _) in enumerate(items):
            own = codes[words.first[k]: words.first[k + 1]] + 1
            if len(own):
                length = min(window, len(own))
                found.setdefault(length, []).extend((own[i: i + length], item) for i in range(len(own) - length + 1))
        for length, pairs in found.items():
            self.by_length[length] = np.array([p for p, _ in pairs]), np.array([i for _, i in pairs], np.int64)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, from 1; 0 for other words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def find(self, hashes: np.ndarray, text_of_word: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """First words, length and items of all places where phrases stand."""
        codes = self.codes(hashes)
        shortest = min(self.by_length, default=0)
        known = codes > 0
        begins = known & np.concatenate([[True], ~known[:-1] | (np.diff(text_of_word) != 0)])[: len(known)]
        stretch = np.cumsum(begins) - 1
        sizes = np.bincount(stretch[known]) if known.any() else np.zeros(0, int)
        kept = np.flatnonzero(known)[sizes[stretch[known]] >= shortest] if len(sizes) else np.zeros(0, int)
        if not len(kept) or not shortest:
            return
        # A 0 after each stretch that is kept.
        ends = np.concatenate([np.diff(stretch[kept]) != 0, [True]])
        place = np.arange(len(kept)) + np.concatenate([[0], np.cumsum(ends)[:-1]])
        text, word = np.zeros(len(kept) + ends.sum(), np.int64), np.zeros(len(kept) + ends.sum(), np.int64)
        text[place], word[place] = codes[kept], kept
        index = FMIndex(text)
        for length, (phrases, items) in self.by_length.items():
            low, high = index.search(phrases)
            times = high - low
            rows = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
            yield word[index.locate(rows)], length, np.repeat(items, times)


def find_contamination(df: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with the words that belong to phrases of ``benchmark``.

    Adds ``hit_spans`` (ranges of words, ends exclusive, from 0), ``items`` (ids whose
    phrases occur, in order), ``n_words`` and ``n_hit``. A-Z count as a-z, and words
    consist of ASCII letters, digits and all characters beyond ASCII. Null and
    empty texts have no words; items without words or id are ignored. Columns
    named like an added one are replaced.
    """
    return _found(df, benchmark, window, text, item_id, item_text, keep)


def _found(df: DataFrame, benchmark: DataFrame, window: int, text: str, item_id: str = "item_id", item_text: str = "text",
           keep: list[str] | None = None, cut: bool = False) -> DataFrame:
    """As :func:`find_contamination`; ``cut`` also takes the spans out of the texts."""
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("hit_spans", "items", "n_words", "n_hit")]
    out = df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, text])], F.expr("cast(null as array<struct<start:int,end:int>>)").alias("hit_spans"), F.expr("cast(null as array<long>)").alias("items"))
    usable = benchmark.select(F.col(f"`{item_id}`").cast("long").alias("id"), F.col(f"`{item_text}`").cast("string").alias("text")).where("id is not null and text is not null")
    blocks, stored = _blocks(usable), None
    items = next(blocks)
    while items is not None:
        following = next(blocks, None)
        last = following is None
        fields = f"{FOUND}, `{text}` string" if cut and last else FOUND
        out = map_text(out, _search(Phrases(items, window), cut and last), fields, text, kept if last else None, 4 * MIB, ("hit_spans", "items"))
        if not last:  # this block's finds are written before the next one is searched, so one or two blocks are held at a time
            out, before = store(out.drop("n_words", "n_hit"), "partly-searched"), stored
            if before is not None:
                discard(before)
            stored = out
        items = following
    return out


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of about :data:`BLOCK_WORDS` words; one empty block if there are none."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if size > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row.id, row.text))
        size += len(row.text) // 5
    yield block


def _search(phrases: Phrases, cut: bool):
    def compute(texts: pa.Array, spans: pa.Array, items: pa.Array) -> list:
        words = find_words(texts, PLAIN, LOWER)
        of, n = words.text_of_word(), len(words.starts)
        change = np.zeros(n + 1, np.int64)
        sizes = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for values, step in zip(spans.flatten().flatten(), (1, -1)):  # spans of earlier blocks
            np.add.at(change, values.to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], sizes), step)
        pairs = [np.stack([np.repeat(np.arange(len(texts)), items.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), items.flatten().to_numpy(zero_copy_only=False)])]
        for at, length, item in phrases.find(words.hashes(), of):
            change += np.bincount(at, minlength=n + 1) - np.bincount(at + length, minlength=n + 1)
            pairs.append(np.unique(np.stack([of[at], item]), axis=1))
        hit = np.cumsum(change)[:-1] > 0
        n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])
        found = np.unique(np.concatenate(pairs, axis=1), axis=1)
        # Spans end where a hit word is followed by one that is not, or by another text.
        new_text = np.zeros(n + 1, bool)
        new_text[words.first] = True
        starts = np.flatnonzero(hit & (new_text[:-1] | ~np.concatenate([[False], hit[:-1]])[:n]))
        ends = np.flatnonzero(hit & (new_text[1:] | ~np.concatenate([hit[1:], [False]])[:n])) + 1
        base = words.first[of[starts]]
        ranges = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (starts, ends)], ["start", "end"])
        lists = lambda owner, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), values)
        out = [lists(of[starts], ranges), lists(found[0], pa.array(found[1])), words.counts, n_hit]
        return [*out, _without(texts, words, starts, ends)] if cut else out

    return compute


def _without(texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray) -> list[str | None]:
    """The texts without the bytes from each first word to the word before each end."""
    out, of = texts.to_pylist(), words.text_of_word()[starts]
    before = text_bytes(texts)[1]
    for k in np.unique(of):
        own, data = np.flatnonzero(of == k), out[k].encode()
        edges = [0, *(x - before[k] for i in own for x in (words.starts[starts[i]], words.ends[ends[i] - 1])), len(data)]
        out[k] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
    return out


def remove_contamination(df: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", **names: str) -> DataFrame:
    """``df`` with the texts' benchmark passages cut out; documents of which no word is left go.

    All other texts, null and empty ones included, stay as they are.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text]).alias("row")
    cut = _found(df.select(own, F.col(f"`{text}`").alias("text")), benchmark, window, "text", **names, cut=True)
    return cut.where("n_hit = 0 or n_hit < n_words").select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in df.columns])
