"""Find licence notices in whole texts by diagonal voting.

Runs of neighbouring words of every text are hashed and joined to the same runs
in a set of template notices. A run at word p of the text and word q of the
template votes for the diagonal p - q, on which the template would begin. A
notice that was copied word for word puts all its votes on one diagonal; a word
put in or left out moves the rest to a neighbouring one, so neighbouring
diagonals are merged. Where a notice has enough votes, its words are then
compared with those of the text, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supporter_analytics.llm import words as W
from supporter_analytics.llm.license_texts import NOTICES, PHRASES
from supporter_analytics.llm.storage import extended, stored
from supporter_analytics.operators.joins import rows_of

# Words in a run: two for names, which may have no more, and three for notices.
NAME_RUN, NOTICE_RUN = 2, 3


def _split(text: str) -> W.Words:
    data = W.lower_ascii(np.frombuffer(text.encode(), np.uint8))
    return W.split_words(data, np.array([0, len(data)]), W.ALPHANUMERIC)


def _spelled(words: W.Words, first: int = 0, end: int | None = None) -> list[bytes]:
    return [words.data[a:b].tobytes() for a, b in zip(words.start[first:end].tolist(), words.end[first:end].tolist())]


def _templates(spark: SparkSession, texts: list[tuple[str, str]], size: int) -> DataFrame:
    """One row for each run of ``size`` words of each (label, text)."""
    rows = []
    for number, (label, text) in enumerate(texts):
        words = _split(text)
        grams = W.signed(W.gram_hashes(W.word_hashes(words), size)).tolist()
        if not grams:
            raise ValueError(f"a template needs {size} words or more: {text!r}")
        rows += [(gram, number, label, q, len(grams)) for q, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, label string, q int, grams int")


def _text_grams(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.chunks(batch, "text"):
                words = W.split_words(W.lower_ascii(data), offsets, W.ALPHANUMERIC)
                if not (len(at := W.grams_inside(words, size))):
                    continue
                text = words.text_of_word()[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(text)),
                        pa.array(at - words.first[text], pa.int64()),
                        pa.array(W.signed(W.gram_hashes(W.word_hashes(words), size)[at])),
                    ],
                    ["doc_id", "p", "gram"],
                )

    return cut


def _diagonals(docs: DataFrame, texts: list[tuple[str, str]], size: int) -> DataFrame:
    """Votes for each diagonal of each text and template, with the first and last word run that voted."""
    return (
        docs.select("doc_id", "text")
        .mapInArrow(_text_grams(size), extended(docs.schema["doc_id"], "p long, gram long"))
        .join(F.broadcast(_templates(docs.sparkSession, texts, size)), "gram")
        .groupBy("doc_id", "template", "label", "grams", (F.col("p") - F.col("q")).alias("diagonal"))
        .agg(F.count_distinct("q").alias("votes"), F.min("p").alias("low"), F.max("p").alias("high"))
    )


def count_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every row; a null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.chunks(batch, "text"):
                words = W.split_words(W.lower_ascii(data), offsets, W.ALPHANUMERIC)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(words.first))], ["doc_id", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(count, extended(docs.schema["doc_id"], "n_words long"))


def compare_words(text: list[bytes], template: list[bytes]) -> tuple[int, int, float]:
    """First and last word of ``text`` that belong to the template, and how alike the words between them are.

    The likeness is the number of words that both have in the same order, over the length of the longer one.
    """
    blocks = [b for b in SequenceMatcher(None, text, template, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return 0, 0, 0.0
    first, last = blocks[0].a, blocks[-1].a + blocks[-1].size - 1
    return first, last, sum(b.size for b in blocks) / max(len(template), last - first + 1)


def _verified(notices: list[tuple[str, str]], least_share: float):
    templates = [_spelled(_split(text)) for _, text in notices]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = [], []
            for i, (text, places) in enumerate(zip(batch.column("text").to_pylist(), batch.column("places").to_pylist())):
                words, spans = _split(text or ""), []
                for place in places:
                    template, begin = templates[place["template"]], max(0, place["begin"])
                    # Copies that stand close together make one long place; it is compared in stretches of two copies.
                    for at in range(begin, max(begin + 1, place["end"] - len(template)), len(template)):
                        first, last, score = compare_words(_spelled(words, at, min(place["end"], at + 2 * len(template))), template)
                        if score >= least_share:
                            spans.append((score, at + first, at + last, notices[place["template"]][0]))
                # Of notices that overlap, the one that fits best counts; of equal ones, the longest.
                taken = np.zeros(len(words.start), bool)
                for score, first, last, label in sorted(spans, key=lambda s: (-s[0], s[1] - s[2], s[3], s[1])):
                    if not taken[first : last + 1].any():
                        taken[first : last + 1] = True
                        row.append(i)
                        found.append((label, False, first, last, score))
            columns = list(zip(*found)) or [()] * 5
            kinds = (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "label", "exact", "first_word", "last_word", "score"],
            )

    return verify


def find_notices(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    least_share: float = 0.75,
    least_votes: float = 0.3,
    widest_shift: int = 3,
) -> DataFrame:
    """Every place where a licence is named or a notice stands.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``label``,
    ``exact``, ``first_word`` and ``last_word`` (numbers of words from 0) and
    ``score``. Words are runs of digits, letters and characters beyond ASCII,
    with A to Z in lower case. A phrase (``exact``) counts where all its words
    stand in a row, with score 1. A notice is looked at where at least
    ``least_votes`` of its runs of words stand on diagonals at most
    ``widest_shift`` apart. It counts if ``least_share`` of the words agree in
    order; that share is the score. Of notices that overlap, the best one counts.

    Null and empty texts have no places, and an empty table gives none. Rows that
    repeat an id and text count once.
    """
    names = _diagonals(docs, [(label, text) for text, label in phrases.items()], NAME_RUN).where("votes = grams").select(
        "doc_id", "label", F.lit(True).alias("exact"), F.col("low").alias("first_word"),
        (F.col("high") + NAME_RUN - 1).alias("last_word"), F.lit(1.0).alias("score"),
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > widest_shift, F.lit(True))
    places = (
        _diagonals(docs, notices, NOTICE_RUN)
        .withColumn("begins", begins.cast("int"))
        .withColumn("place", F.sum("begins").over(along))
        .groupBy("doc_id", "template", "grams", "place")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("begin"), (F.max("diagonal") + F.col("grams") + NOTICE_RUN - 1).alias("end"))
        .where(F.col("votes") >= least_votes * F.col("grams"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("template", "begin", "end")).alias("places"))
    )
    places = stored(places, "licence_places")
    schema = extended(docs.schema["doc_id"], "label string, exact boolean, first_word long, last_word long, score double")
    checked = rows_of(docs.select("doc_id", "text"), places, "doc_id").join(places, "doc_id").mapInArrow(_verified(notices, least_share), schema)
    return names.unionByName(checked.distinct())
