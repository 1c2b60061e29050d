"""URL verdicts from a few rules, spread to all pages by a tree of path templates.

Pages that a rule covers are labelled, and so are others on hosts with a known
bad name. Each host's paths form a tree that grows from the root, one segment at
a time. Segments with digits, and segments of which there are many below
one node that hardly repeat, become wildcards. Branches whose labelled shares
don't differ by more than chance are merged. The share of blocked labels of
each template is smoothed towards that of the node above it, up to the host and to
all hosts; where it stays high, the template is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallscope.sources.storage import discard, store

#: Path rules: host, beginning of the path, verdict. They hold for subdomains too.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Words in the names of hosts known to be bad, unless "anti" or "no" stands before them.
BAD_HOSTS = r"(?<!anti-)(?<!anti)(?<!\bno-)(?<!\bno)(casino|pills|spam)"
#: Templates whose smoothed share of blocked labels is higher are rejected.
REJECT = 0.8
#: How many labels the share of the node above counts for.
PRIOR = 1.0
#: A segment of which there are so many below one node is a wildcard where most occur once.
MANY = 20
#: Standard errors by which a branch must differ from its siblings to stay apart.
APART = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL; both empty without ``://``, or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of the longest fitting rule (host and path beginning as one string) and its verdict, or null."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits)


def judge_urls(df: DataFrame, url: str = "url", rules=RULES, bad_hosts: str | None = BAD_HOSTS, keep: list[str] | None = None, depth: int = 8) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``template``, ``blocked_share`` and ``verdict``.

    A rule's verdict stands. Other pages are blocked if the smoothed share of
    blocked labels of their template is above :data:`REJECT`; labels come from
    the rules and, for other pages, from host names that match ``bad_hosts``.
    Without any label, the share is zero and the page is allowed. What follows
    the first ``depth`` - 1 segments of a path counts as one segment. Columns named like an added one are replaced.
    """
    added = ["host", "path", "rule", "template", "blocked_share", "verdict"]
    kept = [c for c in (df.columns if keep is None else keep) if c not in added]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{url}`").cast("string").alias("url"))
    host, path = url_parts(F.col("url"))
    rows = rows.select("row", host.alias("host"), path.alias("path")).withColumn("found", matched_rule(F.col("host"), F.col("path"), rules))
    bad = F.col("host").rlike(bad_hosts) if bad_hosts else F.lit(False)
    shape = F.regexp_replace("path", r"/[^/]*[0-9][^/]*", "/*")
    rows = store(rows.select("row", "host", "path", "found.*", shape.alias("shape"), F.coalesce(F.col("verdict") == "block", F.when(bad, F.lit(True))).alias("blocked")), "urls")
    paths = rows.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labels"), F.count_if("blocked").alias("bad"))
    final = rows.join(path_templates(store(paths, "paths"), depth), ["host", "shape"], "left")
    verdict = F.coalesce("verdict", F.when(F.col("blocked_share") > REJECT, F.lit("block")).otherwise(F.lit("allow")))
    return final.select("row.*", "host", "path", "rule", "template", "blocked_share", verdict.alias("verdict"))


def path_templates(paths: DataFrame, depth: int = 8) -> DataFrame:
    """``(host, shape, template, blocked_share)`` for distinct paths with their pages ``n``, ``labels`` and ``bad`` ones among these.

    A template names its first branch where several were merged, with a ``~``.
    """
    sums = [F.sum(c).alias(c) for c in ("labels", "bad")]
    total = paths.agg(*sums, F.max(F.size(F.split("shape", "/"))).alias("deepest")).first()
    # At most one half: known bad pages alone say nothing about other hosts.
    overall = F.lit(min(total["bad"] / total["labels"], 0.5) if total["labels"] else 0.0)
    hosts = paths.groupBy("host").agg(*sums).select("host", F.when(F.col("labels") > 0, _smoothed(overall)).otherwise(overall).alias("blocked_share"), overall.alias("expected"))
    segments = F.split("shape", "/", depth + 1)
    nodes = store(paths.join(hosts, "host").select("*", segments.alias("segments"), F.lit("").alias("template")), "nodes")
    for level in range(1, min(total["deepest"] or 0, depth + 1)):
        segment = F.get("segments", F.lit(level))
        grown = nodes.where(F.size("segments") > level).withColumn("segment", F.when(F.contains(segment, F.lit("/")), "*").otherwise(segment))
        branches = store(_branches(grown), "branches")
        after = grown.drop("blocked_share", "expected").join(branches, ["host", "template", "segment"]).withColumn("template", F.col("grown")).select(nodes.columns)
        after = store(nodes.where(F.size("segments") <= level).unionByName(after), "nodes")
        discard(nodes)
        discard(branches)
        nodes = after
    return nodes.select("host", "shape", "template", "blocked_share")


def _smoothed(above: Column) -> Column:
    """The share of bad labels, drawn towards ``above`` where labels are few."""
    return (F.col("bad") + PRIOR * above) / (F.col("labels") + PRIOR)


def _branches(grown: DataFrame) -> DataFrame:
    """``(host, template, segment, grown, blocked_share, expected)``: the branch that each segment below a node belongs to.

    After wildcards are made, a branch stays apart if its share of bad labels is
    far above or below that of all its siblings together; branches on
    the same side, and all that don't stay apart, are merged. Branches without
    labels form one of their own. Its share is what was ``expected`` before any labels
    below were seen, moved towards the shares of its labelled siblings. Each of these counts
    once, as the pages of one branch are alike and say little about another.
    """
    node = ["host", "template"]
    sums = [F.sum(c).alias(c) for c in ("labels", "bad")]
    segments = grown.groupBy(*node, "segment").agg(F.sum("n").alias("n"), *sums, F.first("blocked_share").alias("above"), F.first("expected").alias("expected"))
    varied = (F.count(F.lit(1)) >= MANY) & (F.sum("n") < 2 * F.count(F.lit(1)))
    parents = segments.groupBy(*node).agg(varied.alias("varied"), F.sum("labels").alias("all_labels"), F.sum("bad").alias("all_bad"))
    named = segments.join(parents, node).withColumn("name", F.when(F.col("varied"), "*").otherwise(F.col("segment")))
    names = named.groupBy(*node, "name").agg(*sums, *[F.first(c).alias(c) for c in ("all_labels", "all_bad", "above", "expected")])
    siblings = names.where("labels > 0").groupBy(*node).agg(F.count(F.lit(1)).alias("k"), F.sum(F.col("bad") / F.col("labels")).alias("shares"))

    others = F.col("all_labels") - F.col("labels")
    mean = F.col("all_bad") / F.col("all_labels")
    difference = F.col("bad") / F.col("labels") - (F.col("all_bad") - F.col("bad")) / others
    apart = difference / F.sqrt(mean * (1 - mean) * (1 / F.col("labels") + 1 / others))
    compared = (F.col("labels") > 0) & (others > 0) & F.col("all_bad").between(1, F.col("all_labels") - 1)
    side = F.when(F.col("labels") == 0, "unlabelled").when(compared & (apart > APART), "worse").when(compared & (apart < -APART), "better").otherwise("alike")
    names = names.withColumn("side", side)
    merged = names.groupBy(*node, "side").agg(*sums, F.min("name").alias("first"), (F.count(F.lit(1)) > 1).alias("several"), *[F.first(c).alias(c) for c in ("above", "expected")])
    expected = F.coalesce((F.col("shares") + PRIOR * F.col("expected")) / (F.col("k") + PRIOR), "expected")
    share = F.when(F.col("side") == "unlabelled", expected).otherwise(_smoothed(F.col("above")))
    template = F.concat("template", F.lit("/"), "first", F.when(F.col("several"), "~").otherwise(""))
    merged = merged.join(siblings, node, "left").select(*node, "side", template.alias("grown"), share.alias("blocked_share"), expected.alias("expected"))
    return named.select(*node, "segment", "name").join(names.select(*node, "name", "side"), [*node, "name"]).join(merged, [*node, "side"]).select(*node, "segment", "grown", "blocked_share", "expected")
