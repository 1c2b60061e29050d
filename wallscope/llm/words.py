"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Spark hands a task its rows in Arrow batches. The functions here find the
words of a whole batch without a Python step per word, and hash words and
runs of words, so that tasks stay fast and their memory is bounded by
``piece_bytes`` (or by one text, where a single text is longer than that).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MIB = 1 << 20
#: Bytes whose words are hashed at once.
BLOCK = MIB // 4

#: Bytes as they are, and with A-Z turned into a-z.
SAME = np.arange(256, dtype=np.uint8)
LOWER = np.where((SAME >= 65) & (SAME <= 90), SAME + 32, SAME).astype(np.uint8)
#: Whether a byte belongs to a word: anything but ASCII white space ...
SPACED = ~((SAME == 32) | ((SAME >= 9) & (SAME <= 13)))
#: ... or, of lower-cased texts, ASCII letters, digits and all characters beyond ASCII.
PLAIN = ((SAME >= 48) & (SAME <= 57)) | ((SAME >= 97) & (SAME <= 122)) | (SAME >= 128)


def map_text(df: DataFrame, compute: Callable[[pa.Array], list], fields: str, text: str = "text",
             keep: list[str] | None = None, piece_bytes: int = 4 * MIB, also: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with new columns that ``compute`` makes from the texts of some rows, and from their columns ``also``.

    ``fields`` declares the new columns; a column of ``df`` with the same
    name is replaced. ``keep`` limits the columns of ``df`` that are returned.
    """
    new = T.StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    df = df.withColumn(text, df[text].cast("string")) if df.schema[text].dataType != T.StringType() else df
    source = df.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text, *also])])
    types = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, text, piece_bytes):
                made = compute(rows.column(text), *map(rows.column, also))
                arrays = [m if isinstance(m, pa.Array) else pa.array(m, type=t) for m, t in zip(made, types.types)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *arrays], [*kept, *new.names])

    return source.mapInArrow(run, T.StructType([*(source.schema[c] for c in kept), *new.fields]))


def pieces(batch: pa.RecordBatch, text: str, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts have about ``piece_bytes`` bytes at most."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + piece_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (and the last ends); null is empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


@dataclass
class Words:
    """Words of some texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``k`` has words ``first[k]`` to ``first[k + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def position(self) -> np.ndarray:
        """Each word's place in its text, from 0."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """A 64-bit hash of each word's bytes.

        Hashing takes many times the memory of the bytes, so it goes by blocks of whole words.
        """
        values, out, at = _byte_values(seed), np.zeros(len(self.starts), np.uint64), 0
        while at < len(out):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + BLOCK, side="right")))
            out[at:to] = run_hashes(values[self.data[begin:self.ends[to - 1]]], self.starts[at:to] - begin, self.ends[at:to] - begin, seed)
            at = to
        return out


def find_words(texts: pa.Array, part_of_word: np.ndarray = SPACED, letters: np.ndarray = SAME) -> Words:
    """Words of each text: the longest runs of bytes that ``part_of_word`` marks, after mapping by ``letters``."""
    raw, at = text_bytes(texts)
    data = letters[raw]
    inside = part_of_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair, equal for equal runs wherever they stand.

    A polynomial in a fixed odd base modulo 2**64: running sums give every
    run in one subtraction, and the base's inverse takes its place out.
    """
    base = (0x9E3779B97F4A7C15 * (2 * seed + 1)) % 2**64 | 1
    up, down = _powers(base, len(values)), _powers(pow(base, -1, 2**64), len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """At least ``n + 1`` powers of ``base`` modulo 2**64, kept for the next texts."""
    table = _TABLES.get(base)
    if table is None or len(table) <= n:
        _TABLES.pop(base, None)
        table = np.full(n + n // 8 + 1, base, np.uint64)
        table[0] = 1
        _TABLES[base] = np.cumprod(table, dtype=np.uint64, out=table)
    return table


@lru_cache(maxsize=8)
def _byte_values(seed: int) -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))


def joined_words(words: Words, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the kept words, each followed by one blank, and where each word begins and ends there."""
    starts, ends = words.starts, words.ends
    if kept is not None:
        starts, ends = starts[kept], ends[kept]
    to = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    letters = np.ones(to[-1], bool)
    letters[to[1:] - 1] = False
    data = np.full(to[-1], 32, np.uint8)
    data[letters] = words.data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    return data, to[:-1], to[1:] - 1


def joined_texts(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    data, _, ends = joined_words(words, kept)
    upto = np.concatenate([[0], np.cumsum(kept)])[words.first]
    some = np.diff(upto) > 0  # texts with words end in a blank too many
    offsets = np.append(0, ends + 1)[upto] - np.concatenate([[0], np.cumsum(some)])
    data = np.delete(data, ends[upto[1:][some] - 1])
    return pa.StringArray.from_buffers(len(some), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
