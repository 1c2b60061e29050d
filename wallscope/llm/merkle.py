"""A Merkle manifest of a dataset: one root for all records, and for each record a proof that leads to it.

Every record has a digest, its leaf. The leaves of each part of the dataset (a
language, say) form a tree of pairs; the roots of the parts, in order, form the
tree above. Whoever keeps the root can tell from one record and its proof
whether the record is unchanged.

A tree of any size is cut into superblocks of ``2 ** levels`` neighbouring
nodes. Going up, each superblock shrinks to one node, until every tree has one.
Going down, superblocks meet the outer nodes that they need, which are those
beside their way to the root: a few digests each. One function then reduces the
superblock again, joins its inner and outer nodes to proofs and folds these.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.llm.positions import with_positions
from wallscope.sources.storage import store

#: Proof steps start with where the sibling stands; a node without sibling is digested alone.
LEFT, RIGHT, ALONE = "<", ">", "="

NODE = "tree string, position long, size long, digest string"
OUTER = "tree string, block long, steps array<string>, subroot string, root string"


def record_digest(*fields: Column) -> Column:
    """The lower-case hex SHA-256 of a record: each field as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest_of(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def prove(records: DataFrame, part: str, record_id: str, leaf: str = "leaf", found: str = "found", levels: int = 10) -> DataFrame:
    """``(record_id, leaf, subroot, root, proof, folded_root, verified)`` for each row of ``records``.

    ``leaf`` is a record's digest when the manifest was made, ``found`` its
    digest now. Leaves stand in the order of their ids, null first; those with
    equal ids in the order of their digests. The parts are ordered bytewise,
    null first. ``proof`` lists the siblings from the leaf to the root, each
    behind its side. ``folded_root`` is what the proof makes of ``found``;
    ``verified`` tells whether that is the root. A part with one record has its
    leaf as ``subroot``. An empty table gives an empty result.
    """
    id_type = records.schema[record_id].dataType
    rows = store(records.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{part}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{record_id}`").alias("id"), F.col(f"`{leaf}`").alias("digest"), F.col(f"`{found}`").alias("found")), "leaves")
    leaves = with_positions(rows, ["id", "digest"], "tree")
    tiers = _climb(leaves.select("tree", "position", "size", "digest"), levels)
    subroots = tiers[-1].select("tree", "digest")
    above = with_positions(subroots, ["tree"])
    whole = _climb(above.select(F.lit("").alias("tree"), "position", "size", "digest"), levels)

    outer = whole[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast("array<string>").alias("steps"),
                             F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for tier in reversed(whole[:-1]):
        outer = _descend(tier, outer, levels)
    # Each part's own root takes the place of its node in the tree above.
    outer = above.select("position", F.col("tree").alias("part"), "digest").join(outer.withColumnRenamed("block", "position"), "position").select(
        F.col("part").alias("tree"), F.lit(0).cast("long").alias("block"), "steps", F.col("digest").alias("subroot"), "root")
    for tier in reversed(tiers[1:-1]):
        outer = _descend(tier, outer, levels)

    def finish(nodes: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        steps, subroot, root = around.loc[0, ["steps", "subroot", "root"]]
        nodes = nodes.sort_values("position")
        proofs = [inner + list(steps) for inner in _inner_steps(nodes, levels)]
        folded = [fold(f, p) for f, p in zip(nodes["found"], proofs)]
        return pd.DataFrame({"id": nodes["id"], "leaf": nodes["digest"], "subroot": subroot, "root": root, "proof": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    # Ids travel as text, since pandas would turn long numbers beside a null into rounded ones.
    blocks = leaves.withColumn("id", F.col("id").cast("string")).withColumn("block", F.shiftright("position", levels))
    done = blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, "id string, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean")
    return done.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", record_id)


def fold(digest: str, proof: list[str]) -> str:
    """The root that a leaf's digest and its proof lead to."""
    for step in proof:
        digest = digest_of(step[1:] + digest if step[0] == LEFT else digest + step[1:])
    return digest


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, and above them tier by tier what their superblocks shrink to, until each tree has one node."""

    def shrink(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        rows = _levels(block.sort_values("position")["digest"].tolist(), size, levels)
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size // 2 ** levels)], "digest": [rows[-1][0]]})

    tiers = [nodes]
    while True:
        tiers.append(store(tiers[-1].groupBy("tree", F.shiftright("position", levels).alias("block")).applyInPandas(shrink, NODE), "nodes"))
        if (tiers[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return tiers


def _descend(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """For each of ``nodes``, as the superblock it stands for: the steps from there to the root."""

    def join(nodes: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        steps, subroot, root = around.loc[0, ["steps", "subroot", "root"]]
        nodes = nodes.sort_values("position")
        return pd.DataFrame({"tree": nodes["tree"], "block": nodes["position"], "steps": [inner + list(steps) for inner in _inner_steps(nodes, levels)], "subroot": subroot, "root": root})

    blocks = nodes.withColumn("block", F.shiftright("position", levels))
    return store(blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(join, OUTER), "outer")


def _levels(digests: list[str], size: int, levels: int) -> list[list[str]]:
    """The nodes of a superblock level by level, up to one node; ``size`` is the number of nodes in its whole tree."""
    rows = [digests]
    while size > 1 and len(rows) <= levels:
        rows.append([digest_of("".join(rows[-1][i:i + 2])) for i in range(0, len(rows[-1]), 2)])
        size = (size + 1) // 2
    return rows


def _inner_steps(nodes: pd.DataFrame, levels: int) -> list[list[str]]:
    """For each node of a superblock, in order, the steps to the superblock's last node."""
    rows = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), levels)[:-1]
    steps = [[ALONE if i ^ 1 >= len(row) else (RIGHT if i % 2 == 0 else LEFT) + row[i ^ 1] for i in range(len(row))] for row in rows]
    return [[row[i >> level] for level, row in enumerate(steps)] for i in range(len(nodes))]
