"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns the documents
that it keeps, with its decisions carried out and the columns of ``documents``;
the last one returns the packed pieces. Between stages the result is written as
Parquet to the shared folder and read again.

Null and empty texts have no language and go in the first stage; every later stage
takes them too. Rows that repeat an id are treated alike. Further columns stay as they are,
whatever their names, and an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supporter_analytics.llm import jaccard_join, language_id, packing, personal_data, source_mix
from supporter_analytics.llm.storage import put_back, set_aside, stored

LEAST_SURE = 0.5
# The columns of ``documents``.
OWN = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a clear language; fill in missing languages."""
    found = language_id.detect_language(set_aside(docs, *OWN), language_id.fit_languages(docs))
    clear = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SURE))
    return put_back(clear.withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.similar_documents(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of data in place of e-mail and IP addresses, card and phone numbers."""
    tagged = personal_data.tag_personal_data(set_aside(docs, *OWN), personal_data.fit_field(docs))
    cleaned = tagged.withColumn("text", personal_data.redacted("text", "spans"))
    return _recounted(cleaned, docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out each source's documents to meet its weight in the mix."""
    mixed = source_mix.mix_sources(set_aside(docs, *OWN), source_mix.weight_cycle([5, 2, 1]), total_share=1.5, max_epochs=2.0)
    return _recounted(source_mix.repeat_documents(mixed), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of at most 1024, one row for each piece of a document."""
    return packing.pack_documents(docs, window=1024)


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    kind = docs.schema["n_chars"].dataType
    return put_back(changed.withColumn("n_chars", F.length("text").cast(kind)), docs.columns)


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``<folder>/documents.parquet`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
