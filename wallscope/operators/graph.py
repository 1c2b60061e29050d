"""Iterative graph algorithms expressed as DataFrame joins and aggregations.

Each iteration is a handful of shuffles over edge tables; the Spark driver only
decides when to stop (from one row per iteration). Lineage is cut in the
session's shared checkpoint folder, so a lost executor recomputes one step,
not the history.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallscope.operators.relational import shuffle_partitions
from wallscope.sources.storage import discard, store, work_root

LINKS_PER_TASK = 250_000  # of a graph whose communities are sought; a task sorts so many in memory


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as distinct ``(lo, hi)`` with ``lo < hi``."""
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a vertex to the minimum of its neighbourhood."""
    sym = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    smallest = store(sym.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "smallest")
    moved = sym.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("m").alias("lo"), F.col("v").alias("hi"))
    return _replaced(moved.where(F.col("lo") != F.col("hi")).distinct(), e, smallest)


def _small_star(e: DataFrame) -> DataFrame:
    """Attach a vertex and its smaller neighbours to the smallest of them."""
    smallest = store(e.groupBy("hi").agg(F.min("lo").alias("m")), "smallest")
    moved = e.join(smallest, "hi").select(
        F.least("lo", "m").alias("lo"), F.greatest("lo", "m").alias("hi")
    ).where(F.col("lo") != F.col("hi"))
    return _replaced(moved.unionByName(smallest.select(F.col("m").alias("lo"), F.col("hi"))).distinct(), e, smallest)


def _replaced(new: DataFrame, *old: DataFrame) -> DataFrame:
    """``new`` as a stored table; the stored tables it was made from are deleted."""
    new = store(new, "edges")
    for df in old:
        discard(df)
    return new


def _signature(e: DataFrame) -> tuple:
    """Equal for equal sets of distinct edges, and different otherwise but for a hash collision."""
    h = F.xxhash64("lo", "hi")
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 200) -> DataFrame:
    """``(vertex, component)`` for an undirected edge list, component = smallest vertex.

    Alternates large-star and small-star steps until the edge set stops
    changing, at which point every component is a star around its smallest
    vertex. Needs O(log n) rounds. A vertex with very many neighbours does not
    slow a round down: the minima of neighbourhoods are stored before they are
    joined, so both sides of the join come straight from a shuffle and adaptive
    execution splits the hot partition.
    """
    e = store(_canonical(edges, a, b), "edges")
    before = _signature(e)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e))
        after = _signature(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    return (
        e.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
        .unionByName(e.select(F.col("lo").alias("vertex"), F.col("lo").alias("component")).distinct())
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tol: float = 1e-6,
    max_iter: int = 500,
    checkpoint_every: int = 5,
) -> DataFrame:
    """``(vertex, rank)`` by power iteration over distinct directed edges.

    Ranks sum to 1; the rank of vertices without out-edges is spread evenly
    over all vertices. Stops when no rank changes by more than ``tol``
    relative to its value in one iteration, which bounds the remaining
    relative error by about ``tol * damping / (1 - damping)``.

    The weighted edge table is partitioned by source once and kept, so an
    iteration moves only ranks and, after map-side summing, the contributions to
    each destination.
    Ranks stay in memory between iterations and are written as a reliable
    checkpoint every ``checkpoint_every`` iterations, which bounds lineage
    (and the work a lost executor causes) to a few iterations.
    """
    spark = edges.sparkSession
    work_root(spark)
    parts = shuffle_partitions(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()
    outdeg = e.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("outdeg"))
    vertices = (
        e.select(F.col("src").alias("vertex"))
        .unionByName(e.select(F.col("dst").alias("vertex")))
        .distinct()
        .join(outdeg, "vertex", "left")
        .select("vertex", F.coalesce("outdeg", F.lit(0)).alias("outdeg"))
        .repartition(parts, "vertex")
        .checkpoint()
    )
    n = vertices.count()
    if n == 0:
        return vertices.select("vertex", F.lit(0.0).alias("rank"))
    weighted = (
        e.join(outdeg.withColumnRenamed("vertex", "src"), "src")
        .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"))
        .checkpoint()
        .repartition(parts, "src")
        .persist()
    )
    ranks = vertices.select("vertex", "outdeg", F.lit(1.0 / n).alias("rank"))
    held = ranks  # what is kept in memory for the latest ranks
    dangling = ranks.where(F.col("outdeg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        contrib = (
            weighted.join(ranks.select(F.col("vertex").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("vertex"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, "vertex", "left").select(
            "vertex", "outdeg", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"), F.col("rank").alias("old")
        )
        new = new.checkpoint() if i % checkpoint_every == 0 else new.persist()
        stats = (
            new.agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                F.sum(F.when(F.col("outdeg") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
            )
            .first()
        )
        ranks = new.drop("old")
        held.unpersist()
        held = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    # Hand back ranks backed by checkpoint files, not by memory this session keeps.
    final = ranks.checkpoint()
    held.unpersist()
    weighted.unpersist()
    return final.select("vertex", "rank")


def communities(edges: DataFrame, a: str = "a", b: str = "b", min_gain: float = 0.001, max_rounds: int = 10) -> DataFrame:
    """``(vertex, community)`` for an undirected edge list, community = smallest vertex in it.

    Searches for the division of highest modularity: the share of edges inside
    communities, less the share expected from the degrees alone (Blondel et
    al., 2008). Vertices move to the neighbouring community that gains most;
    communities then become the vertices of a smaller graph, until a level adds
    less than ``min_gain``. In a round about half of the vertices, chosen by hash, may move,
    since neighbours that move at once can swap places for ever. A level ends
    after ``max_rounds`` rounds or when under 1 % of the vertices would still move; later levels go on from there.
    All links of one vertex are handled by one task.
    """
    pairs = _canonical(edges, a, b)
    weight = F.lit(1).cast("bigint").alias("w")
    links = store(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"), weight)
        .unionByName(pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v"), weight)),
        "links",
    )
    members = links.select(F.col("u").alias("vertex"), F.col("u").alias("community")).distinct()
    total = links.count()
    quality = -1.0
    while total:
        labels = _settled(links, total, max_rounds)
        of_u = labels.select("u", F.col("c").alias("cu"))
        of_v = labels.select(F.col("u").alias("v"), F.col("c").alias("cv"))
        merged = store(
            links.join(of_u, "u").join(of_v, "v").groupBy(F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w")),
            "links",
        )
        reached = _modularity(merged, total)
        if reached <= quality:
            discard(merged)
            break
        moved = labels.select(F.col("u").alias("community"), F.col("c").alias("now"))
        members = store(members.join(moved, "community").select("vertex", F.col("now").alias("community")), "members")
        discard(links)
        links, gain, quality = merged, reached - quality, reached
        if gain < min_gain:
            break
    names = store(members.groupBy("community").agg(F.min("vertex").alias("smallest")), "names")
    return members.join(names, "community").select("vertex", F.col("smallest").alias("community"))


def _settled(links: DataFrame, total: int, max_rounds: int) -> DataFrame:
    """``(u, c, k)``: the community and degree of each vertex after rounds of moves.

    The links are partitioned by one end once and kept. In a round only the vertices that may move
    look at their neighbours' communities; the others do so when the moves are too few to go on for sure.
    """
    labels = store(links.groupBy("u").agg(F.sum("w").alias("k")).select("u", F.col("u").alias("c"), "k"), "labels")
    vertices = labels.count()
    parts = 1 + links.count() // LINKS_PER_TASK
    near = links.where(F.col("u") != F.col("v")).repartition(parts, "v").persist()
    for i in range(max_rounds):
        # Stored, so that adaptive execution can split the join at a large community.
        sizes = store(labels.groupBy("c").agg(F.sum("k").alias("size")), "sizes")
        sized = labels.join(sizes, "c")
        may_move = F.xxhash64("u", F.lit(i)) % 2 == 0
        moved = _choices(near, sized, may_move, parts, total).select(
            "u", F.when(F.col("unsettled"), F.col("best")).otherwise(F.col("c")).alias("c"), "k", "unsettled"
        )
        after = store(moved.unionByName(labels.where(~may_move).select("u", "c", "k", F.lit(False).alias("unsettled"))), "labels")
        unsettled = after.where("unsettled").count()
        if unsettled * 100 < vertices and i + 1 < max_rounds:
            unsettled += _choices(near, sized, ~may_move, parts, total).where("unsettled").count()
        discard(sizes)
        discard(labels)
        labels = after
        if unsettled * 100 < vertices:
            break
    near.unpersist()
    return labels


def _choices(near: DataFrame, sized: DataFrame, asked: Column, parts: int, total: int) -> DataFrame:
    """``(u, c, k, best, unsettled)`` of the vertices ``u`` that are asked: see :func:`_best_communities`."""
    none = F.lit(0).cast("bigint")
    told = near.where(asked).join(sized.select(F.col("u").alias("v"), "c", "size").hint("shuffle_hash"), "v")
    own = sized.where(asked).select("u", "c", "size", none.alias("w"), "k")
    return told.select("u", "c", "size", "w", none.alias("k")).unionByName(own).repartition(parts, "u").mapInArrow(
        partial(_best_communities, total=total), "u BIGINT, c BIGINT, k BIGINT, best BIGINT, unsettled BOOLEAN"
    )


def _best_communities(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[pa.RecordBatch]:
    """Per vertex its community, its degree, the community that gains most, and whether that is better than staying.

    Takes all rows ``(u, c, size, w, k)`` of some vertices: ``w`` links of ``u`` lead to community ``c``.
    One row of each vertex, for its own community, has its degree ``k``; in the others it is 0.
    """
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    u, c, size, w, k = (table[name].to_numpy() for name in ("u", "c", "size", "w", "k"))
    order = np.lexsort((c, u))
    u, c, size, w, k = u[order], c[order], size[order], w[order], k[order]
    pair = np.flatnonzero(np.r_[True, (u[1:] != u[:-1]) | (c[1:] != c[:-1])])
    w, k = np.add.reduceat(w, pair), np.add.reduceat(k, pair)
    u, c, size = u[pair], c[pair], size[pair]
    first = np.flatnonzero(np.r_[True, u[1:] != u[:-1]])
    vertex = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(u)]))
    own = np.flatnonzero(k)
    gain = w - k[own][vertex] * (size - k) / float(total)
    most = np.maximum.reduceat(gain, first)
    top = np.flatnonzero(gain == most[vertex])
    best = top[np.unique(vertex[top], return_index=True)[1]]  # of equal gains, the smallest community
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (u[own], c[own], k[own], c[best], most > gain[own] + 1e-9)],
        names=["u", "c", "k", "best", "unsettled"],
    )


def _modularity(links: DataFrame, total: int) -> float:
    """Modularity of a graph whose vertices are communities and whose loops hold their inner edges."""
    per = links.groupBy("u").agg(
        F.sum("w").alias("k"), F.sum(F.when(F.col("u") == F.col("v"), F.col("w")).otherwise(0)).alias("inner")
    )
    share = F.col("k") / F.lit(float(total))
    return per.agg(F.sum(F.col("inner") / F.lit(float(total)) - share * share)).first()[0]


def forest_roots(links: DataFrame, node: str = "node", up: str = "up") -> DataFrame:
    """``(node, root, steps)`` for a forest given as one link from each node to the one above it.

    A root is the first node on the way up that has no link itself. Nodes whose
    way up ends in a cycle have no root and are left out. By pointer jumping:
    each round, a node takes over the link of the node it points to, so a way of
    ``n`` steps takes log2(n) rounds. Only nodes still on their way move in a
    round. Without cycles, every round brings some node to its root; a round that
    doesn't leaves only nodes that never get there. Both columns have one type, any
    that can be compared; the result is a stored table.
    """
    given = store(links.select(F.col(node).alias("node"), F.col(up).alias("up")), "links")
    linked = given.select(F.col("node").alias("up"), F.lit(True).alias("goes_on"))
    first = store(given.join(linked, "up", "left").select("node", "up", F.lit(1).cast("bigint").alias("steps"), F.coalesce("goes_on", F.lit(False)).alias("goes_on")), "jumps")
    rounds, left = [first], None
    while True:
        moving = rounds[-1].where("goes_on")
        before, left = left, moving.count()
        if left in (0, before):
            break
        known = reduce(DataFrame.unionByName, [r.where("NOT goes_on") for r in rounds], moving)
        over = known.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("goes_on").alias("then"))
        rounds.append(store(moving.join(over, "up").select("node", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("then").alias("goes_on")), "jumps"))
    found = reduce(DataFrame.unionByName, [r.where("NOT goes_on") for r in rounds])
    found = store(found.select("node", F.col("up").alias("root"), "steps"), "roots")
    for df in [given, *rounds]:
        discard(df)
    return found


def triangle_counts(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(vertex, triangles)`` for an undirected edge list: the triangles each vertex is part of, if any.

    Each edge is directed to the end with more neighbours. A vertex then has at
    most about the square root of twice the edges to go on to, however popular it is,
    and each triangle is found once, from its least popular corner.
    """
    e = store(_canonical(edges, a, b), "edges")
    degree = store(_both_ways(e).groupBy("u").agg(F.count(F.lit(1)).alias("d")), "degrees")
    of = lambda end: degree.select(F.col("u").alias(end), F.struct("d", "u").alias(f"{end}_rank"))
    ranked = e.join(of("lo"), "lo").join(of("hi"), "hi")
    up = store(ranked.select(F.least("lo_rank", "hi_rank").alias("x"), F.greatest("lo_rank", "hi_rank").alias("y")).select(F.col("x.u").alias("u"), F.col("y").alias("v")), "up")
    corners = up.join(up.withColumnRenamed("v", "w"), "u").where(F.col("v") < F.col("w")).select("u", F.col("v.u").alias("v"), F.col("w.u").alias("w"))
    closed = corners.join(up.select(F.col("u").alias("v"), F.col("v.u").alias("w")), ["v", "w"])
    counted = store(closed.select(F.explode(F.array("u", "v", "w")).alias("vertex")).groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")), "triangles")
    for df in (e, degree, up):
        discard(df)
    return counted


def core_numbers(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(vertex, degree, core)`` for an undirected edge list: the largest k whose k-core holds the vertex.

    Starts from the degrees; then each vertex takes the largest k for which k of its neighbours have
    k or more, until nothing changes (Lü et al., 2016). Each vertex keeps how many neighbours have
    which value, up to its own, so a popular vertex never gathers them all, and only vertices that
    change tell their neighbours. The pairs are partitioned once and kept, and no join
    is a broadcast: what passes through the Spark driver doesn't grow with the graph.
    """
    pairs = store(_both_ways(_canonical(edges, a, b)), "pairs")
    links = pairs.repartition(shuffle_partitions(edges.sparkSession), "u").persist()
    each, from_top = Window.partitionBy("u"), Window.partitionBy("u").orderBy(F.desc("value"))
    one = F.lit(1).cast("bigint")
    news, near = links.groupBy("u").agg(F.count(one).alias("value")).withColumn("n", one), None
    while True:
        told = links.join(news.hint("shuffle_hash"), "u").groupBy(F.col("v").alias("u"), "value").agg(F.sum("n").alias("n"))
        told = told.withColumn("core", F.lit(None).cast("bigint"))
        counts = near.select(told.columns).unionByName(told) if near else told
        after = store(
            counts.withColumn("was", F.coalesce(F.max("core").over(each), F.sum("n").over(each)))
            .withColumn("core", F.max(F.least("value", F.sum("n").over(from_top))).over(each))
            .groupBy("u", F.least("value", "core").alias("value"), "was", "core").agg(F.sum("n").alias("n")).where("n > 0"),
            "near",
        )
        if near:
            discard(near)
        near = after
        if not near.agg(F.bool_or(F.col("core") < F.col("was"))).first()[0]:
            break
        changed = near.where("core < was").groupBy("u").agg(F.max("was").alias("was"), F.max("core").alias("core"))
        news = changed.select("u", F.inline(F.array(F.struct(F.col("core").alias("value"), one.alias("n")), F.struct(F.col("was").alias("value"), (-one).alias("n")))))
    links.unpersist()
    discard(pairs)
    return near.groupBy(F.col("u").alias("vertex")).agg(F.sum("n").alias("degree"), F.max("core").alias("core"))


def _both_ways(e: DataFrame) -> DataFrame:
    """Canonical edges as ``(u, v)`` in both directions."""
    return e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(e.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
