"""Every stage of the pipeline by itself, and extra columns with the operators' own names."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supporter_analytics.llm import source_mix, substring_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["_row", "small", "large", "_first", "size", "taken", "target", "_source", "_edge", "_whole", "_order", "_copy", "score", "spans", "lang_pred", "_aside", "n_words"]

ENGLISH = "the house is on the hill and the river runs below it every day of the year"
FRENCH = "la maison est sur la colline et la rivière coule en bas tous les jours de la saison"


@pytest.fixture(scope="module")
def docs(spark):
    # The address is made up for the test.
    texts = [(ENGLISH, "en"), (FRENCH, "fr")] * 30
    rows = [(i, f"{text} {' '.join(chr(97 + (i * k) % 26) * 3 for k in range(1, 30))}", lang, "abc"[i % 3], 0) for i, (text, lang) in enumerate(texts)]
    rows += [(100, ENGLISH * 3, "en", "a", 0), (101, ENGLISH * 3, None, None, 0), (102, None, "en", "a", 0), (103, "12 34", None, "b", 0),
             (104, f"{ENGLISH} write to ann@mail.example.com today", "en", "c", 0), (104, FRENCH, "fr", "c", 0)]
    table = spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.length("text").cast("long"))
    return table.withColumns({name: F.lit(f"own {name}") for name in CLASHING}).cache()


def _kept(spark, docs, name):
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(row[name] == f"own {name}" for row in rows for name in CLASHING)
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    return rows


def test_texts_without_a_language_go(spark, docs):
    rows = _kept(spark, docs, "languages")
    assert {r.doc_id for r in rows} == {*range(60), 100, 101, 104}
    assert [r.lang for r in rows if r.doc_id == 101] == ["en"]


def test_one_of_each_group_of_copies_stays(spark, docs):
    ids = Counter(r.doc_id for r in _kept(spark, docs, "near_duplicates"))
    assert ids[100] == 1 and 101 not in ids and 102 in ids and 103 in ids


def test_personal_data_is_replaced(spark, docs):
    rows = {r.text for r in _kept(spark, docs, "personal_data") if r.doc_id == 104}
    assert rows == {f"{ENGLISH} write to [EMAIL] today", FRENCH}


def test_sources_are_mixed(spark, docs):
    rows = _kept(spark, docs, "source_mix")
    words = Counter()
    for row in rows:
        words[row.source] += len((row.text or "").split())
    assert set(words) == {"a", "b", "c", None} and words["a"] > words["c"]


def test_packing_takes_every_document(spark, docs):
    pieces = corpus_pipeline.packed(spark, docs, "")
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_empty_documents_pass_all_stages(spark, docs, tmp_path):
    docs.limit(0).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_operators_keep_extra_columns(spark, docs):
    for result, added in (
        (substring_dedup.remove_repeats(docs, 12), {"n_words"}),
        (source_mix.mix_sources(docs, source_mix.weight_cycle([1])), {"size", "target", "taken"}),
    ):
        rows = result.collect()
        assert len(rows) == docs.count() and len(set(result.columns)) == len(result.columns)
        assert all(row[name] == f"own {name}" for row in rows for name in set(CLASHING) - added)
