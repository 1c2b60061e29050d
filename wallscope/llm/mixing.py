"""Mixing sources to target shares of a corpus, by Pareto order sampling.

A source's target may be below or above its size. Every document is first
taken as many whole times as its source's rate allows. What is left is sampled:
documents are ranked by the odds of a random number divided by the odds of
their inclusion, and the first in that order are taken until the source's
words are used up. A document that is longer than what is left is set aside, and
the search goes on behind it. Longer documents have higher odds, so a packed training
sequence holds fewer breaks. The random numbers are hashes of the documents,
so reruns agree and a lost task repeats its work exactly.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wallscope.sources.storage import store

#: Steps of the rank at which words are summed, to find where a source's sample ends.
STEPS = 1 << 16
#: Documents after that place that are picked one by one before words are summed again.
LAST_PICKS = 256


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size, weight) with ``target``: ``share`` of all sizes, split by weight.

    A target stops at ``most`` times its source's size; the excess is shared
    again by weight until no target is above. That is the same as one level
    for all sources, ``target = min(most * size, level * weight)``, and the
    level is the largest of those that hold if the sources up to some place,
    in the order of size by weight, are full.
    """
    full = F.lit(most) * F.col("source_size")
    order = W.orderBy(full / F.col("weight"), "source")
    rest = F.lit(share) * F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(full).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    levels = sizes.withColumn("level", rest / weights)
    return levels.select("source", "source_size", F.least(full, F.max("level").over(W.partitionBy()) * F.col("weight")).alias("target"))


def mix_sources(df: DataFrame, **options) -> DataFrame:
    """``df`` with ``copies``, how often the mix takes each document, and ``size``, ``source_size``, ``target`` in words.

    ``options`` are those of :func:`_mix`. Sources in the order of their names, null last, get the weights of
    ``weight_cycle`` in turn. A source's taken words come within about one short
    document of its target, and no document is taken more than ``most`` times.
    Null and empty texts have size 0 and are taken like others of their
    source. Rows equal in id, source and text are taken alike. Columns named
    like an added one are replaced.
    """
    added = ["copies", "size", "source_size", "target"]
    return _mix(df, **options).select(*[F.col(f"row.`{c}`") for c in df.columns if c not in added], *added)


def draw_mix(df: DataFrame, **options) -> DataFrame:
    """The rows of ``df`` as often as :func:`mix_sources` takes them."""
    taken = _mix(df, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def _mix(df: DataFrame, weight_cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
         text: str = "text", source: str = "source", doc_id: str = "doc_id", seed: int = 42) -> DataFrame:
    """The rows of ``df`` as structs, with their copies and sizes.

    ``weight_cycle``: weights of the sources in turn; ``share``: all targets
    together, in sizes of the corpus; ``most``: copies of a document at most.
    """
    body, name = F.col(f"`{text}`").cast("string"), F.col(f"`{source}`").cast("string")
    sized = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), name.alias("source"), word_count(body).alias("size"),
        F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), name, body).alias("draw"))
    narrow = store(sized.select("source", "size", "draw"), "sizes")

    sums = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weight_cycle)
    weights = sums.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weight_cycle]), turn))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = store(
        targets(weights.select("source", "source_size", "weight"), share, most)
        .join(sums.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("whole", F.floor(rate).cast("int")).withColumn("part", rate - F.col("whole"))
        .withColumn("words", F.col("part") * F.col("source_size")).withColumn("mean", F.col("source_size") / F.col("n")), "targets")

    ranked = _ranked(narrow, plan)
    runs, picked = _fill(ranked, plan)
    final = (_ranked(sized, plan).join(runs.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
             .join(picked.withColumn("picked", F.lit(1)), "draw", "left"))
    in_run = F.exists("runs", lambda r: (F.col("step") >= r["start"]) & (F.col("step") < r["cut"]) & F.col("size").between(r["least"], r["most"]))
    copies = F.col("whole") + F.when(in_run, 1).otherwise(F.coalesce("picked", F.lit(0)))
    return final.select("row", copies.cast("int").alias("copies"), "size", "source_size", "target")


def _ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan and ``rank`` (0 to 1, lower is taken first) and its ``step``."""
    joined = rows.join(plan.withColumnRenamed("source", "p"), F.col("source").eqNullSafe(F.col("p"))).drop("p")
    u = (F.pmod("draw", F.lit(2**52)) + 0.5) / float(2**52)
    longer = F.least(F.lit(2.0), F.greatest(F.lit(0.5), F.sqrt(F.col("size") / F.greatest("mean", F.lit(1e-9)))))
    odds = F.col("part") / (1 - F.col("part")) * longer
    value = u / (1 - u) / odds
    rank = F.when(F.col("part") > 0, value / (1 + value)).otherwise(1.0)
    return joined.withColumn("rank", rank).withColumn("step", F.floor(F.col("rank") * STEPS).cast("int"))


def _fill(ranked: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is sampled: ``runs`` of steps per source, taken whole but for documents of other sizes, and single documents by ``draw``.

    Each round takes what fits up to the place where the words run out, and the
    next one goes on behind it with the documents that are no longer than the
    words left, until there are none. Every round ends at a document longer than what
    it leaves, so the sizes that still matter shrink fast. Empty documents
    belong to the first round, else all of them would be taken.
    """
    state = plan.where("part > 0").select("source", F.col("words").alias("left"), F.lit(0).cast("long").alias("start"))
    runs, tried, least = [], [], 0
    while True:
        able = ranked.join(state.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s").where(
            (F.col("step") >= F.col("start")) & F.col("size").between(F.lit(least), F.col("left")))
        ends = store(_where_words_end(able), "cuts")
        if ends.isEmpty():
            break
        runs.append(ends.select("source", F.struct("start", "cut", F.lit(least).alias("least"), F.col("most")).alias("run"), "left"))
        near = able.drop("left", "start").join(ends.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).where("step between cut and last")
        tried.append(store(near.groupBy("source").applyInPandas(_pick, "source string, draw long, size long, fits boolean, left double"), "picked"))
        after = tried[-1].groupBy(F.col("source").alias("s")).agg(F.min("left").alias("rest"))
        # A source whose words did not run out has no documents left to try.
        state = store(ends.join(after, F.col("source").eqNullSafe(F.col("s"))).select("source", F.col("rest").alias("left"), (F.col("last") + 1).alias("start")), "left")
        least = 1
    if not runs:
        none = plan.where("false")
        return none.select("source", F.array(F.struct(*[F.lit(0).alias(c) for c in ("start", "cut", "least", "most")])).alias("runs")), none.select(F.lit(0).cast("long").alias("draw"))
    every, runs = reduce(DataFrame.unionByName, tried), reduce(DataFrame.unionByName, runs)
    # One more document where that brings the sum closer.
    rest = every.select("source", "left").union(runs.select("source", "left")).groupBy(F.col("source").alias("s")).agg(F.min("left").alias("rest"))
    closest = (every.where("not fits").join(rest, F.col("source").eqNullSafe(F.col("s"))).where("size < 2 * rest")
               .groupBy("source").agg(F.min(F.struct("size", "draw"))["draw"].alias("draw")).select("draw"))
    picked = store(every.where("fits").select("draw").union(closest).distinct(), "picked")
    return store(runs.groupBy("source").agg(F.collect_list("run").alias("runs")), "runs"), picked


def _where_words_end(able: DataFrame) -> DataFrame:
    """For each source of ``able`` the step ``cut`` in which its words run out, the last step to pick from, and the words left before ``cut``."""
    steps = able.groupBy("source", "step").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.first("left").alias("most"), F.first("start").alias("start"))
    order = W.partitionBy("source").orderBy("step")
    steps = (steps.withColumn("before", F.sum("size").over(order) - F.col("size")).withColumn("seen", F.sum("n").over(order) - F.col("n"))
             .withColumn("over", F.col("before") + F.col("size") > F.col("most")))
    steps = steps.withColumn("skipped", F.min(F.when(F.col("over"), F.col("seen"))).over(W.partitionBy("source")))
    near = F.col("over") & (F.col("seen") < F.col("skipped") + LAST_PICKS)
    end = F.lit(STEPS + 1).cast("long")
    return steps.groupBy("source").agg(
        F.first("start").alias("start"), F.first("most").alias("most"), F.coalesce(F.min(F.when(F.col("over"), F.col("step"))), end).cast("long").alias("cut"),
        F.coalesce(F.max(F.when(near, F.col("step"))), end).cast("long").alias("last"),
        (F.first("most") - F.coalesce(F.min(F.when(F.col("over"), F.col("before"))), F.sum("size"))).alias("left"))


def _pick(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents in the order of their rank, whether each still fits, and the words left after all."""
    units = rows.groupby("draw", as_index=False).agg(size=("size", "sum"), rank=("rank", "first")).sort_values(["rank", "draw"])
    left, fits = float(rows["left"].iloc[0]), []
    for size in units["size"]:
        fits.append(size <= left)
        left -= size * fits[-1]
    return units[["draw", "size"]].assign(source=rows["source"].iloc[0], fits=fits, left=left)[["source", "draw", "size", "fits", "left"]]
