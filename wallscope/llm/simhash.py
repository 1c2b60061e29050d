"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles, so similar texts get fingerprints that differ in few bits.
Pairs within ``radius`` bits are found by covering bit masks. Each of the 64
positions gets a vector of ``radius + 1`` bits; for every non-zero vector ``v``
a mask keeps the positions whose vector has an odd overlap with ``v``. Any
``radius`` positions leave some ``v`` that overlaps none of them oddly, so two
fingerprints that differ only there agree under that mask: every pair within
the radius meets in some table, without exception. Where very many agree, further
masks over the positions that are still free part them in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.llm.words import LOWER, MIB, find_words, joined_words, map_text
from wallscope.operators.graph import connected_components
from wallscope.sources.storage import store

#: Fingerprints that agree under a mask are compared with each other directly if there are no more than this.
DIRECT = 4096
#: Masks that leave so few positions free need no split: no more than 2 ** FEW distinct fingerprints agree under one.
FEW = 15


def with_fingerprints(df: DataFrame, text: str = "text", shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``fingerprint`` (long), the SimHash of each text.

    A-Z count as a-z; words are runs of anything but ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words, or
    null, has fingerprint zero.
    """
    return map_text(df, lambda texts: [_simhash(texts, shingle)], "fingerprint long", text, keep, 2 * MIB)


def _simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    words = find_words(texts, letters=LOWER)
    data, starts, ends = joined_words(words)
    n = words.counts
    sizes = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes)
    upto = np.minimum(at + shingle, np.repeat(words.first[1:], sizes)) - 1
    digest, data = xxhash.xxh64_intdigest, data.tobytes()
    hashes = np.fromiter((digest(data[a:b], 42) for a, b in zip(starts[at].tolist(), ends[upto].tolist())), np.uint64, len(at))
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, first[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * votes > sizes[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out.view(np.int64)


def covering_masks(radius: int) -> list[int]:
    """Bit masks (as signed 64-bit numbers) of which one at least hides any ``radius`` positions."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(64)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [_signed(m) for m in masks]


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that keep more positions than ``mask``; any ``radius`` of the positions it hides stay hidden under one at least.

    The free positions form ``radius + 2`` blocks, and each mask keeps two of
    them: differences in ``radius`` positions leave two blocks untouched.
    """
    free = [i for i in range(64) if not mask >> i & 1]
    blocks = [sum(1 << i for i in free[k::radius + 2]) for k in range(radius + 2)]
    return [_signed(mask % 2**64 | a | b) for a, b in combinations(blocks, 2)]


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def fingerprint_links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints that connect all pairs within ``radius`` bits.

    Not every such pair is listed, but any two are joined by a chain of links
    if they are joined by a chain of pairs. Fingerprints that agree under a
    mask are compared directly, unless they are more than :data:`DIRECT`: then
    they meet again under each of its :func:`finer_masks`. After a few such steps so few
    positions are free that no group can be large, so work grows with
    the number of fingerprints, however alike they are.
    """
    masks, links = covering_masks(radius), []
    rows = fingerprints.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    while True:
        rows = rows.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        groups = rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
        groups = store(groups.where("n > 1"), "buckets")
        last = max(64 - (m % 2**64).bit_count() for m in masks) <= FEW
        crowded = groups.where("false" if last else F.col("n") > DIRECT).select("mask", "key")
        crowded = None if crowded.isEmpty() else store(crowded, "crowded")  # stored, so that Spark knows how few they are
        direct = rows if crowded is None else rows.join(crowded, ["mask", "key"], "left_anti")
        together = direct.join(groups.where("n > 2"), ["mask", "key"], "left_semi").groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
        links += [groups.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b"),
                  together.select("fps").mapInArrow(lambda batches: _connect(batches, radius), "a long, b long")]
        if crowded is None:
            return reduce(DataFrame.union, links).distinct()
        finer = [(m, f) for m in masks for f in finer_masks(m, radius)]
        masks = [f for _, f in finer]
        parted = F.broadcast(fingerprints.sparkSession.createDataFrame(finer, "mask long, finer long"))  # depends on the radius alone
        members = store(rows.join(crowded, ["mask", "key"], "left_semi").select("fp", "mask"), "crowded-members")
        rows = members.join(parted, "mask").select("fp", F.col("finer").alias("mask"))


def _connect(batches: Iterator[pa.RecordBatch], radius: int, small: int = 8) -> Iterator[pa.RecordBatch]:
    """Links within each row's list; lists of up to ``small`` fingerprints are compared all at once."""
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        fps, of = batch.column(0).flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
        few = (sizes <= small)[of]
        links = [spanning_links(batch.column(0)[int(k)].values.to_numpy(), radius) for k in np.flatnonzero(sizes > small)]
        for apart in range(1, small):
            near = few[apart:] & (of[apart:] == of[:-apart]) & (np.bitwise_count(fps[apart:] ^ fps[:-apart]) <= radius)
            links.append((fps[:-apart][near], fps[apart:][near]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links)], ["a", "b"])


def spanning_links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``radius`` bits do, one fewer than fingerprints at most."""
    left, a, b = fps, [fps[:0]], [fps[:0]]
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                found, left = left[near], left[~near]
                todo += found.tolist()
                a.append(np.full(len(found), at))
                b.append(found)
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``df``.

    Documents are linked if their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest id that links reach, a document's own
    included. Null ids count as larger than all others. Texts without words
    share fingerprint zero and are linked like any others.
    """
    docs, components = _components(df, text, doc_id, shingle, radius)
    return docs.join(components, "fp").select(F.col("row.id").alias(doc_id), F.col("fp").alias("fingerprint"), F.col("best.id").alias("component_id"))


def drop_near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group of linked documents the one with the smallest id stays.

    Of several rows with that id, one stays.
    """
    best = _components(df, text, doc_id, shingle, radius)[1].select("best").distinct()
    own = df.select(_row(df, text, doc_id).alias("best"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("all"))
    # Equal rows shrink to one before they move, so a row repeated very often gathers nowhere.
    return own.groupBy("best").agg(F.first("all").alias("all")).join(best, "best", "left_semi").select("all.*")


def _row(df: DataFrame, text: str, doc_id: str) -> Column:
    """Orders rows by id, null last, then by a hash of the text."""
    row_id = F.col(f"`{doc_id}`")
    return F.struct(row_id.isNull().alias("last"), row_id.alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("version"))


def _components(df: DataFrame, text: str, doc_id: str, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """All rows with their fingerprints, and the first row of each fingerprint's component."""
    rows = df.select(_row(df, text, doc_id).alias("row"), F.col(f"`{text}`").alias("text"))
    docs = store(with_fingerprints(rows, "text", shingle, ["row"]).select("row", F.col("fingerprint").alias("fp")), "fingerprints")
    distinct = store(docs.groupBy("fp").agg(F.min("row").alias("best")), "distinct")
    linked = connected_components(fingerprint_links(distinct.select("fp"), radius)).withColumnRenamed("vertex", "fp")
    alone = distinct.join(linked, "fp", "left_anti")
    known = store(distinct.join(linked, "fp"), "linked")
    best = store(known.groupBy("component").agg(F.min("best").alias("best")), "best")
    together = known.select("fp", "component").join(best, "component").select("fp", "best")
    return docs, store(alone.unionByName(together), "components")
