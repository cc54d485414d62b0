"""Draw the documents that look most like a target collection.

Every run of one or two words falls into a bucket, and a bucket's gain is the logarithm of
how much more common it is in the target than in the corpus. The gains fit one array,
so a document's weight is the mean of a few array look-ups. Seeded Gumbel
noise is added to the weights: the highest sums are then a random draw without
replacement in which likelier documents come up more often.

The draw does not sort the corpus. A quickselect finds the last drawn key: random keys
serve as pivots, exact counts of the keys below, at and above each pivot tell
between which two the last drawn one lies, and the search goes on there. Only the
drawn documents are then sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from supporter_analytics.llm import words
from supporter_analytics.llm.storage import extended, stored

BUCKETS = 10_000
# Pivots of one turn of the quickselect.
PIVOTS = 15

# What one byte turns an empty state into.
_CRC_TABLE = np.array([zlib.crc32(bytes([i]), 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(256)], np.uint32)
_ALL_ONES = np.uint32(0xFFFFFFFF)


def _crc32(value: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Continue the CRC-32 ``value[i]`` over ``data[start[i]:end[i]]`` for every i, a byte of each at a time."""
    state = value ^ _ALL_ONES
    left = np.flatnonzero(start < end)
    step = 0
    while len(left) > 100:
        now = state[left]
        state[left] = _CRC_TABLE[(now ^ data[start[left] + step]) & 0xFF] ^ (now >> np.uint32(8))
        step += 1
        left = left[start[left] + step < end[left]]
    crc = state ^ _ALL_ONES
    for i in left:  # a few long words
        crc[i] = zlib.crc32(data[start[i] + step : end[i]].tobytes(), int(crc[i]))
    return crc


def _features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature of these texts, and the text it belongs to."""
    found = words.split_words(words.lower_ascii(data), offsets, words.ALPHANUMERIC)
    text = found.text_of_word()
    single = _crc32(np.zeros(len(text), np.uint32), found.data, found.start, found.end)
    first = np.flatnonzero(text[1:] == text[:-1])
    space = np.full(1, 32, np.uint8)
    spaced = _crc32(single[first], space, np.zeros(len(first), np.int64), np.ones(len(first), np.int64))
    double = _crc32(spaced, found.data, found.start[first + 1], found.end[first + 1])
    return np.concatenate([single, double]) % np.uint32(buckets), np.concatenate([text, text[first]])


def feature_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in words.chunks(batch, "text"):
                counts += np.bincount(_features(data, offsets, buckets)[0], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counted = docs.select("text").mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        total[row.bucket] = row.n
    return total


def fit_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target than in the corpus.

    One is added to every count, so buckets without features have a gain too. If both
    tables are empty, all gains are 0.
    """
    corpus, wanted = feature_counts(docs, buckets), feature_counts(target, buckets)
    all_corpus, all_wanted = float(corpus.sum() + buckets), float(wanted.sum() + buckets)
    gains = [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_wanted))) for s, t in zip(corpus.tolist(), wanted.tolist())]
    return np.array(gains, np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document.

    ``weight`` is the mean gain of the features, rounded down, and 0 without any. ``score``
    adds noise that depends only on the seed and the id. A null id is
    written as an empty text. Other columns of the documents are ignored.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in words.chunks(batch, "text"):
                bucket, text = _features(data, offsets, len(gains))
                n = np.bincount(text, minlength=len(rows))
                total = np.zeros(len(rows), np.int64)
                np.add.at(total, text, gains[bucket])
                columns = [(n + 1) // 2, n, total // np.maximum(n, 1)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    schema = extended(docs.schema["doc_id"], "n_words long, n_features long, weight long")
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, schema)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def _literal(key: Row) -> Column:
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in key.asDict().items()])


def kth_smallest(keys: DataFrame, k: int) -> Row:
    """The k-th smallest value (from 1) of ``key``, a struct of longs without repeats.

    Each turn reads the keys still in question twice, once to pick pivots and once to
    count around them, and leaves about a ``PIVOTS``-th of them.
    """
    turn = 0
    while True:
        order = F.xxhash64(F.lit(turn), "key")
        pivots = [r.key for r in keys.select("key").orderBy(order).limit(PIVOTS).orderBy("key").collect()]
        below = [F.count_if(F.col("key") < _literal(p)).alias(f"below{i}") for i, p in enumerate(pivots)]
        at = [F.count_if(F.col("key") == _literal(p)).alias(f"at{i}") for i, p in enumerate(pivots)]
        counts = keys.agg(*below, *at).first()
        low, skipped = None, 0
        for i, pivot in enumerate(pivots):
            if k <= counts[f"below{i}"]:
                keys = keys.where(F.col("key") < _literal(pivot))
                break
            if k <= counts[f"below{i}"] + counts[f"at{i}"]:
                return pivot
            low, skipped = pivot, counts[f"below{i}"] + counts[f"at{i}"]
        if low is not None:
            keys, k = keys.where(F.col("key") > _literal(low)), k - skipped
        turn += 1


def _ranked(drawn: DataFrame) -> DataFrame:
    """Number the rows from 1 in the order of ``key``, without bringing them into one task."""
    place = F.monotonically_increasing_id()  # the partition above bit 33, the row in it below
    ordered = stored(drawn.orderBy("key").withColumn("place", place), "drawn").withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("part").agg(F.count("*").alias("n"))  # one row for each partition
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.join(F.broadcast(starts), "part").withColumn("rank", rank).drop("part", "place", "start")


def draw_documents(scored: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the drawn documents, null for all others.

    Drawn are the highest scores of the documents with at least ``least_words`` words, as many as
    ``percent`` of these, rounded down. Of equal scores the smaller id comes first;
    rows that repeat an id come in the order of storage. An empty table stays empty.
    """
    numbered = scored.withColumn("row", F.monotonically_increasing_id())
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id").cast("long").alias("doc_id"), "row")
    keyed = stored(numbered.withColumn("key", key).drop("row"), "scored")
    eligible = F.col("n_words") >= least_words
    count = keyed.where(eligible).count() * percent // 100
    unranked = F.lit(None).cast("long")
    if not count:
        return keyed.withColumn("rank", unranked).drop("key")
    last = _literal(kth_smallest(keyed.where(eligible), count))
    drawn = eligible & (F.col("key") <= last)
    others = keyed.where(~drawn).withColumn("rank", unranked)
    return _ranked(keyed.where(drawn)).unionByName(others).drop("key")
