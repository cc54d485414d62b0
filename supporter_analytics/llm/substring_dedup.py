"""Remove passages that occur more than once, using suffix trees built prefix by prefix.

A passage of ``length`` words that occurs twice is an inner node, ``length``
words deep, of the suffix tree of the corpus. The whole tree fits no machine, so
the suffixes are split by their prefixes into groups, and each group's subtree
is built in memory.

Every passage is filed under one prefix within it: the one with the smallest
hash. Equal passages pick equal prefixes, and neighbouring passages mostly share
theirs, so few words begin a group's entry, and a prefix that occurs once in the
corpus needs no subtree. Prefixes start at a few words. Where one has too many
occurrences for memory, as in a passage that half the corpus quotes, its passages
are filed again under longer prefixes, step by step, until each group fits. A
prefix that has grown to the whole ``length`` is itself the node looked for:
nothing is left below it to sort, and its occurrences are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm import words as W
from supporter_analytics.llm.storage import extended, put_back, set_aside, stored
from supporter_analytics.operators.joins import rows_of, split_join

PREFIX = 8
# Occurrences up to which a prefix's suffixes form one subtree; beyond them the prefix grows.
LARGEST_GROUP = 500


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, the first place of the smallest of the next ``width`` values."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        ahead = best[step:]
        here = best[: len(ahead)]
        best = np.where(values[here] <= values[ahead], here, ahead)
        covered += step
    return best


def _passages(words: W.Words, hashes: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each passage's first word, and the place and hash of the prefix of ``size`` words it is filed under."""
    start = W.grams_inside(words, length)
    if not len(start):
        return start, start, start
    grams = W.gram_hashes(hashes, size)
    place = _lowest(grams, length - size + 1)[start]
    return start, place, W.signed(grams[place])


def _lengthened(size: int, length: int) -> int:
    """The next size of a prefix: twice as many words, or the whole passage if that would leave little of it."""
    return 2 * size if 3 * size <= length else length


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of equal keys."""
    new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(new)) - 1


def _listed_passages(batch: pa.RecordBatch, length: int, size: int, column: str | None) -> Iterator[tuple]:
    """Passages of each text: all, or those whose prefix of ``size`` words is listed in ``column``."""
    for rows, data, offsets in W.chunks(batch, "text"):
        words = W.split_words(data, offsets, W.SPACED)
        hashes = W.word_hashes(words)
        start, place, prefix = _passages(words, hashes, length, size)
        # A prefix that only another text of the chunk lists may pass too; it is looked up all the same.
        keep = np.isin(prefix, rows.column(column).flatten().to_numpy()) if column else np.ones(len(start), bool)
        if keep.any():
            yield rows, words, hashes, start[keep], place[keep], prefix[keep], words.text_of_word()[start[keep]]


def _prefixes(length: int, size: int, shorter: int | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, hashes, start, place, prefix, text in _listed_passages(batch, length, shorter or size, "large" if shorter else None):
                if shorter:
                    every, place, prefix = _passages(words, hashes, length, size)
                    among = np.searchsorted(every, start)
                    place, prefix = place[among], prefix[among]
                first, _ = _runs(text, place)
                own = [rows.column(name).take(pa.array(text[first])) for name in ("_row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(prefix[first])], ["_row", "doc_id", "prefix"])

    return find


def _suffixes(length: int, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, _, start, place, prefix, text in _listed_passages(batch, length, size, "small"):
                first, last = _runs(text, place)
                raw = words.data.tobytes()
                begin, end = words.start[start[first]], words.end[start[last] + length - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("_row").take(pa.array(text[first])),
                        pa.array(prefix[first]),
                        pa.array(start[first] - words.first[text[first]]),
                        pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()),
                    ],
                    ["_row", "prefix", "start", "words"],
                )

    return cut


def _full_prefixes(length: int, shorter: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, hashes, start, _, _, text in _listed_passages(batch, length, shorter, "large"):
                two = [W.stretch_hashes(h, start, start + length) for h in (hashes, W.mix(hashes ^ np.uint64(0x5BD1E995)))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_row").take(pa.array(text)), pa.array(start - words.first[text]), *(pa.array(W.signed(h)) for h in two)],
                    ["_row", "start", "full", "check"],
                )

    return cut


def deep_nodes(suffixes: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch of words, the positions whose next ``length`` words occur at another position too.

    The suffixes of all stretches are sorted by their first 1, 2, 4, ... words;
    equal ranks are one node of the tree at that depth. A node ``length`` words
    deep with several suffixes below it is a repeat.
    """
    data = np.frombuffer(b"".join(suffixes), np.uint8)
    words = W.split_words(data, np.concatenate([[0], np.cumsum([len(s) for s in suffixes])]), W.SPACED)
    raw = data.tobytes()
    spelled = pa.array([raw[a:b] for a, b in zip(words.start.tolist(), words.end.tolist())], pa.binary())
    rank, depth = spelled.dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while depth < length:
        step = min(depth, length - depth)
        pairs = rank[: len(rank) - step] * (int(rank.max()) + 1) + rank[step:]
        rank, depth = np.unique(pairs, return_inverse=True)[1], depth + step
    start = W.grams_inside(words, length)
    repeated = start[np.bincount(rank[start])[rank[start]] > 1]
    bounds = np.searchsorted(repeated, words.first)
    return [repeated[a:b] - first for a, b, first in zip(bounds[:-1], bounds[1:], words.first)]


def _build_subtrees(length: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted by prefix; the last prefix of a batch waits for the rest of its group."""
        waiting: list[pa.RecordBatch] = []

        def solve(group: pa.Table) -> pa.RecordBatch:
            found = deep_nodes(group.column("words").to_pylist(), length)
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            start = np.concatenate(found) + group.column("start").to_numpy()[row]
            if len(start):
                first, last = _runs(row, start - np.arange(len(start)))
                row, start, end = row[first], start[first], start[last]
            else:
                end = start
            names = group.column("_row").combine_chunks().take(pa.array(row, pa.int64()))
            return pa.RecordBatch.from_arrays([names, pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["_row", "first", "last"])

        for batch in batches:
            prefix = batch.column("prefix").to_numpy()
            cut = int(np.flatnonzero(prefix == prefix[-1])[0]) if len(prefix) else 0
            if waiting and (cut or prefix[0] != waiting[-1].column("prefix")[0].as_py()):
                whole = pa.Table.from_batches([*waiting, batch.slice(0, cut)])
                waiting = []
                yield solve(whole)
            elif cut:
                yield solve(pa.Table.from_batches([batch.slice(0, cut)]))
            waiting.append(batch.slice(cut))
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    return build


def _without(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("_ranges").to_pylist()):
                words = (text or "").encode().split()
                keep = np.ones(len(words) + 1, bool)
                for r in ranges or ():
                    keep[r["first"] : r["last"] + length] = False
                n_words.append(len(words))
                n_removed.append(len(words) - int(keep[:-1].sum()))
                kept.append(b" ".join(w for w, k in zip(words, keep.tolist()) if k).decode())
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("_row", "_ranges")}
            columns |= {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    return remove


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Drop every word that lies in a passage of ``length`` words occurring more than once.

    ``docs`` has ``doc_id`` and ``text``; words stand between ASCII white space.
    All occurrences go, the first included, also those within one text and those
    that overlap. Passages are judged on the texts as they come in. Adds
    ``n_words``, ``n_removed`` and ``kept_text`` (the kept words with single
    blanks); columns of these names are replaced, all others kept. Every row is kept: a null,
    empty or short text loses nothing by itself, and a repeated row is a copy
    like any other. An empty table stays empty. ``length`` must be at least 9.
    """
    docs = set_aside(docs, "doc_id", "text").withColumn("_row", F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b")))
    row = "_row struct<a: bigint, b: int>"
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts, size, shorter, found = docs.select("_row", "doc_id", "text"), PREFIX, None, []
    while size < length:
        filed = texts.mapInArrow(_prefixes(length, size, shorter), f"{row}, doc_id {doc_id}, prefix long")
        lists = _repeated_prefixes(filed, size)
        if not found:
            # A text with copies repeats from end to end, so one of them is enough to compare with other texts.
            found.append(lists.where("_copied").select("_row", F.lit(0).cast("long").alias("first"), F.lit(1 << 40).alias("last")))
        one_of_each = F.col("doc_id").eqNullSafe(F.col("_first"))
        found.append(
            texts.drop("large").join(lists.where(F.size("small") > 0), "_row").where(one_of_each)
            .mapInArrow(_suffixes(length, size), f"{row}, prefix long, start long, words binary")
            .repartition("prefix")
            .sortWithinPartitions("prefix")
            .mapInArrow(_build_subtrees(length), f"{row}, first long, last long")
        )
        crowded = lists.where(F.size("large") > 0).select("_row", "_first", "large")
        texts = rows_of(texts.drop("large"), crowded, "_row").join(crowded, "_row").where(one_of_each).drop("_first")
        texts = stored(texts, "texts_of_frequent_prefixes")
        size, shorter = _lengthened(size, length), size
        if texts.isEmpty():
            break
    full = texts.mapInArrow(_full_prefixes(length, shorter), f"{row}, start long, full long, check long")
    often = stored(full.groupBy("full", "check").agg(F.count("*").alias("n")).where("n > 1"), "passage_counts")
    found.append(
        split_join(full, often, ["full", "check"], "inner", spread_by=["_row", "start"], weight="n")
        .select("_row", F.col("start").alias("first"), F.col("start").alias("last"))
    )
    ranges = reduce(DataFrame.union, found).groupBy("_row").agg(F.collect_set(F.struct("first", "last")).alias("_ranges"))
    schema = extended(docs.drop("_row").schema, "n_words long, n_removed long, kept_text string")
    return put_back(docs.join(ranges, "_row", "left").mapInArrow(_without(length), schema))


def _repeated_prefixes(filed: DataFrame, size: int) -> DataFrame:
    """For each text, its prefixes that occur more than once: ``small`` ones fit a subtree, ``large`` ones have to grow.

    ``_first`` is the smallest id with that text, and ``_copied`` tells whether another one has it too.
    """
    counts = stored(filed.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1"), f"prefix_counts_{size}")
    fits = F.col("n") <= LARGEST_GROUP
    ids = F.min("doc_id"), F.max("doc_id"), F.bool_or(F.col("doc_id").isNull())
    lists = split_join(filed, counts, "prefix", "inner", spread_by=["_row", "doc_id"], weight="n").groupBy("_row").agg(
        F.collect_set(F.when(fits, F.col("prefix"))).alias("small"), F.collect_set(F.when(~fits, F.col("prefix"))).alias("large"),
        ids[0].alias("_first"), ((ids[0] < ids[1]) | (ids[0].isNotNull() & ids[2])).alias("_copied"),
    )
    return stored(lists, f"repeated_prefixes_{size}")
