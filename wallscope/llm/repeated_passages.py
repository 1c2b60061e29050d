"""Removal of passages that stand earlier in the corpus, word for word.

A window of ``window`` words counts as repeated when the same words also start
earlier: in a document with a smaller id, or earlier in the same document.
Comparing every window of every document would shuffle the corpus many times
over. Instead, windows of ``ANCHOR`` words are hashed only where the position
in the document, modulo ``PERIOD``, lies in a difference cover: for any two
positions some shift below ``PERIOD`` takes both into the cover. Two equal
passages of ``ANCHOR + PERIOD - 1`` words or more therefore share an anchor at
the same place in both, however they are aligned.

1. Anchors meet by hash. Each learns its leader, the earliest place with the
   same words, as far as there is one.
2. Neighbouring anchors with leaders in one row extend to a long match, whose
   windows are settled. Only the remaining windows around shared anchors are
   compared, by a 128-bit hash. The earliest place of any window is always
   among them, so nothing is missed.

A task first settles what repeats within its own rows, and sends one row for
each different anchor or window, so a passage that stands in a large part of
all documents does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.llm.words import MIB, find_words, joined_texts, pieces, run_hashes
from wallscope.sources.storage import store

#: A perfect difference cover: every difference modulo 13 occurs between two members.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = 8

#: A row's state: alone among the rows of its task, first of several there, or with an earlier one there.
ALONE, FIRST, LED = 0, 1, 2
PLACES = "key long, check long, doc long, place long, state byte"
LEADERS = "doc long, place long, lead_doc long, lead_place long"


def remove_repeated_passages(df: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 20) -> DataFrame:
    """``df`` with ``text`` cut to the words that no repeated window covers, joined by single blanks.

    Adds ``n_words`` and ``n_removed``. Words are runs of anything but ASCII
    white space. A null or empty text has no words and gives an empty text.
    A null id comes after all others. Rows that share id and text are one
    document and get the same result; rows that share only the id are ordered
    by a hash of their text. Columns named like an added one are replaced.
    """
    if window < ANCHOR + PERIOD - 1:
        raise ValueError(f"window must be {ANCHOR + PERIOD - 1} words or more")
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    last = F.lit(2**63 - 1)
    docs = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text]).alias("row"),
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), last).alias("doc"),
        F.shiftright(F.xxhash64(body), 32).cast("int").alias("version"), body.alias("text"))

    anchors = _places(docs.select("doc", "version", "text"), lambda rows: _anchors(rows, window))
    shared = store(_per_document(_with_leaders(anchors), "shared"), "shared-anchors")
    placed = docs.join(shared, ["doc", "version"], "left")
    windows = _places(placed.where("shared is not null").select("doc", "version", "text", "shared"), lambda rows: _open_windows(rows, window))
    earlier = _with_leaders(windows).where("doc != lead_doc or place != lead_place")
    repeated = store(_per_document(earlier, "repeated"), "repeated-windows")
    both = placed.join(repeated, ["doc", "version"], "left")

    packed = both.select("row", F.struct("text", "doc", "shared", "repeated").alias("found"))
    cut = packed.mapInArrow(lambda batches: _cut(batches, window), packed.select("row").schema.add("text", "string").add("n_words", "long").add("n_removed", "long"))
    new = {text: "text", "n_words": "n_words", "n_removed": "n_removed"}
    return cut.select(*[F.col(new[c]).alias(c) if c in new else F.col(f"row.`{c}`") for c in dict.fromkeys([*df.columns, *new])])


def _places(df: DataFrame, make) -> DataFrame:
    """Rows of :data:`PLACES` that ``make`` finds in pieces of ``df``; rows with the same key meet in one sorted partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, "text", 8 * MIB):
                yield _settled(*make(rows))

    return df.mapInArrow(run, PLACES)


def _settled(key: np.ndarray, check: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """The places as rows; one that has an equal, earlier one among them carries that leader instead of its key."""
    order = np.lexsort((place, doc, check, key)) if len(key) else np.zeros(0, np.int64)
    key, check, doc, place = key[order], check[order], doc[order], place[order]
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = (key[1:] == key[:-1]) & (check[1:] == check[:-1])
    first = np.maximum.accumulate(np.where(same[:-1], 0, np.arange(len(key)))) if len(key) else order
    led = same[:-1]
    state = np.where(led, LED, np.where(same[1:], FIRST, ALONE)).astype(np.int8)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (np.where(led, doc[first], key), np.where(led, place[first], check), doc, place, state)],
        ["key", "check", "doc", "place", "state"])


def _with_leaders(places: DataFrame) -> DataFrame:
    """Every place that shares its key, with the earliest such place (itself, if it is the earliest)."""
    met = places.repartition("key", "check").sortWithinPartitions(F.col("state") == LED, "key", "check", "doc", "place")
    return met.mapInArrow(_lead, LEADERS)


def _lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the last row of the batch before: whether it is alone shows in the next one
    lead = (0, 0)  # and the leader of its key
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
        if held is not None:
            cols = [np.concatenate([h, c]) for h, c in zip(held, cols)]
        out, lead, held = _lead_rows(cols, lead if held is not None else None)
        yield out
    if held is not None:
        yield _lead_rows(held, lead, last=True)[0]


def _lead_rows(cols: list[np.ndarray], lead: tuple[int, int] | None, last: bool = False):
    """Rows with their leaders, but for the last row, which is held back unless ``last``.

    ``lead`` is the leader of the first row, if that row was held back.
    """
    key, check, doc, place, state = cols
    led = state == LED
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = (key[1:] == key[:-1]) & (check[1:] == check[:-1]) & ~led[1:] & ~led[:-1]
    first = np.maximum.accumulate(np.where(same[:-1], 0, np.arange(len(key))))
    lead_doc, lead_place = doc[first], place[first]
    shared = same[:-1] | same[1:] | (state != ALONE)
    if lead is not None and not led[0]:
        run = first == 0
        lead_doc[run], lead_place[run] = lead
        shared[0] |= lead != (doc[0], place[0])
    lead_doc, lead_place = np.where(led, key, lead_doc), np.where(led, check, lead_place)
    n = len(key) if last else len(key) - 1
    out = shared[:n]
    rows = pa.RecordBatch.from_arrays([pa.array(x[:n][out]) for x in (doc, place, lead_doc, lead_place)], ["doc", "place", "lead_doc", "lead_place"])
    return rows, (int(lead_doc[-1]), int(lead_place[-1])), [c[-1:] for c in cols]


def _per_document(leaders: DataFrame, name: str) -> DataFrame:
    """One row for each document with its shared places, which are fewer than its words."""
    return (leaders.select("doc", F.shiftright("place", 32).cast("int").alias("version"), F.struct("place", "lead_doc", "lead_place").alias("p"))
            .groupBy("doc", "version").agg(F.collect_list("p").alias(name)))


class _Piece:
    """The words of some documents, and where each document's shared places point."""

    def __init__(self, texts: pa.Array):
        self.words = find_words(texts)
        self.hashes = self.words.hashes()
        self.left = np.repeat(self.words.first[1:], self.words.counts) - np.arange(len(self.hashes))

    def places(self, rows: pa.RecordBatch, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and place (version and position) of the words ``at``."""
        of = self.words.text_of_word()[at]
        doc, version = (rows.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc", "version"))
        return doc[of], (version[of] << 32) + self.words.position()[at]

    def listed(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Word index, own place, leader's id and place of all entries of a list column, by word index."""
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        place, lead_doc, lead_place = (x.to_numpy(zero_copy_only=False) for x in column.flatten().flatten())
        at = np.repeat(self.words.first[:-1], sizes) + (place & 0xFFFFFFFF)
        order = np.argsort(at, kind="stable")
        return at[order], place[order], lead_doc[order], lead_place[order], np.repeat(np.arange(len(sizes)), sizes)[order]

    def spread(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which words lie in any of the ranges."""
        n = len(self.hashes) + 1
        return np.cumsum(np.bincount(starts, minlength=n) - np.bincount(ends, minlength=n))[:-1] > 0

    def matches(self, shared: pa.Array, doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All shared anchors, and the ranges of ``window`` words or more that equal one earlier passage."""
        at, place, lead_doc, lead_place, of = self.listed(shared)
        if not len(at):
            return at, at, at
        row_on = (of[1:] == of[:-1]) & (lead_doc[1:] == lead_doc[:-1]) & (np.diff(lead_place) == np.diff(place)) & (np.diff(at) <= ANCHOR)
        starts = np.flatnonzero(np.concatenate([[True], ~row_on]))
        ends = np.concatenate([starts[1:], [len(at)]]) - 1
        led = (lead_doc[starts] != doc[of[starts]]) | (lead_place[starts] != place[starts])
        long = led & (at[ends] + ANCHOR - at[starts] >= window)
        return at, at[starts[long]], at[ends[long]] + ANCHOR


def _anchors(rows: pa.RecordBatch, window: int):
    piece = _Piece(rows.column("text"))
    position, size = piece.words.position(), np.repeat(piece.words.counts, piece.words.counts)
    at = np.flatnonzero(np.isin(position % PERIOD, COVER) & (piece.left >= ANCHOR) & (size >= window))
    key = run_hashes(piece.hashes, at, at + ANCHOR).view(np.int64)
    return key, np.zeros(len(at), np.int64), *piece.places(rows, at)


def _open_windows(rows: pa.RecordBatch, window: int):
    piece = _Piece(rows.column("text"))
    at, starts, ends = piece.matches(rows.column("shared"), rows.column("doc").to_numpy(zero_copy_only=False), window)
    begin = np.repeat(piece.words.first[:-1], piece.words.counts)
    near = piece.spread(np.maximum(at - (window - ANCHOR), begin[at]), at + 1) if len(at) else np.zeros(len(piece.hashes), bool)
    settled = piece.spread(starts, ends - window + 1)
    at = np.flatnonzero(near & ~settled & (piece.left >= window))
    key, check = (run_hashes(h, at, at + window, seed).view(np.int64) for h, seed in ((piece.hashes, 2), (piece.words.hashes(3), 3)))
    return key, check, *piece.places(rows, at)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = pa.RecordBatch.from_arrays([batch.column("row"), *batch.column("found").flatten()], ["row", "text", "doc", "shared", "repeated"])
        for rows in pieces(whole, "text", 2 * MIB):
            piece = _Piece(rows.column("text"))
            _, starts, ends = piece.matches(rows.column("shared"), rows.column("doc").to_numpy(zero_copy_only=False), window)
            at = piece.listed(rows.column("repeated"))[0]
            gone = piece.spread(np.concatenate([starts, at]), np.concatenate([ends, at + window]))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[piece.words.first])
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), joined_texts(piece.words, ~gone), pa.array(piece.words.counts), pa.array(removed)],
                ["row", "text", "n_words", "n_removed"])
