"""The corpus jobs as queries: each takes a session and a data folder and covers its whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallscope.llm import (decontamination, license_rules, mixing, personal_data, quality, repeated_passages,
                           sharding, simhash, toxicity, url_templates, whitening)
from wallscope.sources.tables import table_path


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier passages, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(_read(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its shard and slot in a random order of the corpus cut into eight equal parts."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_documents(_read(spark, root, "documents"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: text counts, whether it fails the fixed rules, and whether it is kept."""
    return quality.judge_quality(_read(spark, root, "documents"), keep=["doc_id"])


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hex and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    mixed = mixing.mix_sources(_read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: a toxicity score from a model trained on four fifths of the labelled documents."""
    documents, held_out = _read(spark, root, "documents"), _held_out(F.col("doc_id"))
    model = toxicity.train_from(documents, _read(spark, root, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: the parts of its URL, the rule that covers it, and whether to allow or block it."""
    return url_templates.judge_urls(_read(spark, root, "pages"), keep=["page_id"])


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how often well-known licence phrases occur and where, and the labels of all licences found."""
    found = license_rules.scan_licenses(_read(spark, root, "documents"), keep=["doc_id"])
    return found.withColumn("base_labels", F.array_join("base_labels", ",")).withColumn("labels", F.array_join("labels", ","))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words inside benchmark passages and the items they come from."""
    found = decontamination.find_contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"), keep=["doc_id"])
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of personal data by kind, a digest of the exact patterns' spans, and all spans found."""
    documents = _read(spark, root, "documents")
    found = personal_data.find_personal_data(documents, personal_data.train_from(documents), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding and component, up to 32: the whitened value, with the vector's exact deviation from the mean.

    Entries become whole numbers in steps of 1/64, so that sums are exact; those
    beyond 2**30 in size count as that. ``deviation`` is null where it doesn't fit in a long.
    """
    held = lambda c: F.greatest(F.lit(-(2.0**36)), F.least(F.lit(2.0**36), c.cast("double") * 64))
    usable = whitening.usable_vectors(_read(spark, root, "embeddings"), "embedding")
    vectors = usable.select("vec_id", F.transform("embedding", lambda c: F.floor(held(c)) + 1_000_000).alias("x"))
    model = whitening.fit_whitening(vectors, "x")
    if model is None:
        return spark.createDataFrame([], vectors.select("vec_id").schema.simpleString()[7:-1].replace(":", " ") + ", component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in model.sums]), lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = whitening.whiten(vectors.select("vec_id", "x", deviation.alias("deviation")), "x", model)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", F.col("value").alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error(vectors, "x", model)).alias("identity_error"))


def _held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from; a null id does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _hex(x: Column) -> Column:
    return F.lower(F.lpad(F.hex(x), 16, "0"))
