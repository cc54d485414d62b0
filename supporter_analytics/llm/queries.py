"""Jobs over a folder of tables: each operator with its production settings.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supporter_analytics.llm import (
    embedding_join,
    filter_audit,
    importance_sampling,
    jaccard_join,
    language_id,
    license_scan,
    packing,
    personal_data,
    quality_rules,
    source_mix,
    substring_dedup,
    toxicity,
    vector_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int):
    """Which of several parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: one row for each piece of a document."""
    return packing.pack_documents(_table(spark, folder, "documents"), window=1024, with_ids=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    model = language_id.fit_languages(docs.where("NOT held_out"))
    return language_id.detect_language(docs.drop("lang"), model).drop("text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document, with the places of their names."""
    docs = _table(spark, folder, "documents")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    named = F.when(F.col("exact"), F.col("label"))
    by_document = license_scan.find_notices(docs).groupBy("doc_id").agg(
        F.count(named).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    return license_scan.count_words(docs).join(by_document, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    labels = _table(spark, folder, "labels").withColumn("held_out", _fold(5) == 0)
    model = toxicity.fit_toxicity(docs.where("NOT held_out"), labels.where("NOT held_out"))
    scored = toxicity.score_toxicity(docs, model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus, at most two epochs a source."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = source_mix.mix_sources(docs, source_mix.weight_cycle([5, 2, 1]), total_share=1.5, max_epochs=2.0)
    return mixed.drop("text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by the rules, and all spans as kind:start:end."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    tagged = personal_data.tag_personal_data(docs, personal_data.fit_field(docs)).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_rule = F.filter("spans", lambda s: s["rule"])
    of_kind = lambda kind: F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long")
    counts = {f"n_{kind}": of_kind(kind) for kind in personal_data.KINDS}
    return tagged.withColumns(counts | {"base_sha256": F.sha2(listed(by_rule), 256)}).withColumn("spans", listed(F.col("spans")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that occur anywhere else."""
    cleaned = substring_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more between sets of four-word n-grams."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), size=4, similarity=0.85)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, linked and grouped."""
    return embedding_join.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, the rules it fails as bits, and whether the newest policy keeps it."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    base, newest = quality_rules.POLICIES[1], quality_rules.POLICIES[max(quality_rules.POLICIES)]
    return ledger.withColumns({"base_failed": ~quality_rules.passes(base), "kept": quality_rules.passes(newest)})


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the quarter that a seeded draw takes."""
    docs = _table(spark, folder, "documents")
    gains = importance_sampling.fit_gains(docs, _table(spark, folder, "benchmark"))
    return importance_sampling.draw_documents(importance_sampling.score_documents(docs, gains, seed=7), percent=25, least_words=20)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove by language, in each of their 120 orders."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
