"""Language identification by known words, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language. An
unseen word is scored by its character n-grams: by the longest ones that
training has seen, and only where none is known by shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supporter_analytics.llm.storage import extended, stored

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 4
# Words of evidence beyond which a long text is no surer than a short one.
FULL_EVIDENCE = 20
# Unseen words whose scores a task keeps; beyond that it starts afresh.
REMEMBERED = 300_000


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between blanks; the blanks tell its ends."""
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


class LanguageModel(NamedTuple):
    """Log frequencies by language: row ``tables[size][gram]`` of ``scores``; size 0 has whole words."""

    languages: list[str]
    tables: list[dict[str, int]]
    scores: np.ndarray


class WordScores(dict):
    """Row of ``scores`` for every word, worked out on first sight for words that training has not seen."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.tables[0])
        self.model = model
        self.scores = np.concatenate([model.scores, np.zeros((REMEMBERED, len(model.languages)), np.float32)])

    def __missing__(self, word: str) -> int:
        row = len(self.model.scores) + len(self) - len(self.model.tables[0])
        self.scores[row] = self._back_off(word)
        self[word] = row
        return row

    def _back_off(self, word: str) -> np.ndarray:
        for size in range(LONGEST_GRAM, 0, -1):
            known = [row for g in grams(word, size) if (row := self.model.tables[size].get(g)) is not None]
            if known:
                return self.model.scores[known].mean(axis=0)
        return np.zeros(len(self.model.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter or a model."""
        # Signs like ½ pass for words, but are no letters.
        if not any(map(str.isalpha, text or "")) or not self.model.languages:
            return UNKNOWN, 0.0
        words = WORD.findall(text.lower())
        total = np.zeros(len(self.model.languages))
        for first in range(0, len(words), REMEMBERED):
            part = words[first : first + REMEMBERED]
            if len(self) - len(self.model.tables[0]) + len(part) > REMEMBERED:
                self.clear()
                self.update(self.model.tables[0])
            total += self.scores[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0)
        total *= min(len(words), FULL_EVIDENCE) / len(words)
        chances = np.exp(total - total.max())
        best = int(np.argmax(chances))
        return self.model.languages[best], float(chances[best] / chances.sum())


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's words (size 0) and n-grams in one task's texts."""
    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
    for lang, words in counts.items():
        for size in range(LONGEST_GRAM + 1):
            found = words
            if size:
                found = Counter()
                for word, n in words.items():
                    for gram in grams(word, size):
                        found[gram] += n
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.string()),
                "size": pa.array([size] * len(found), pa.int32()),
                "gram": pa.array(list(found), pa.string()),
                "n": pa.array(list(found.values()), pa.int64()),
            })


def fit_languages(
    labelled: DataFrame,
    texts_per_language: int = 1500,
    grams_per_language: int = 20_000,
    least_count: int = 3,
) -> LanguageModel:
    """Learn the model from ``doc_id``, ``text`` and ``lang`` of documents that have a text and a language.

    Each language is learned from about ``texts_per_language`` whole texts, drawn
    by a hash of the id (all, if it has fewer), and keeps its
    ``grams_per_language`` most frequent words, and as many n-grams of each
    size. So the model's size does not depend on the size of the corpus.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    shares = {r.lang: texts_per_language / r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST_GRAM + 1)], np.zeros((0, 0), np.float32))
    share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    counted = (
        labelled.where(order < share * 1_000_000)
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, size int, gram string, n long")
        .groupBy("lang", "size", "gram")
        .agg(F.sum("n").alias("n"))
    )
    kind = Window.partitionBy("lang", "size")
    kept = (
        stored(counted, "language_grams")
        .where(F.col("n") >= least_count)
        .withColumn("rank", F.row_number().over(kind.orderBy(F.desc("n"), "gram")))
        .where(F.col("rank") <= grams_per_language)
        .select("lang", "size", "gram", "n")
        .toArrow()
    )
    tables: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    sizes, names = kept.column("size").to_numpy(), kept.column("gram").to_pylist()
    rows = np.empty(len(names), np.int64)
    total_rows = 0
    for i, (size, gram) in enumerate(zip(sizes.tolist(), names)):
        rows[i] = tables[size].setdefault(gram, total_rows)
        total_rows += rows[i] == total_rows
    counts = np.zeros((total_rows, len(languages)), np.float32)
    counts[rows, np.searchsorted(languages, kept.column("lang").to_pylist())] = kept.column("n").to_numpy()
    for table in tables:
        own = np.fromiter(table.values(), np.int64, len(table))
        counts[own] = np.log((counts[own] + 0.5) / (counts[own].sum(axis=0) + 1))
    return LanguageModel(languages, tables, counts)


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    Every row is kept, with its columns; columns of these two names are
    replaced. A text that is null or has no letter is ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(shared.value)
        for batch in batches:
            found = [words.predict(text) for text in batch.column("text").to_pylist()]
            langs, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, langs, scores], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(detect, extended(docs.schema, "lang_pred string, score double"))
