"""Join documents whose word n-gram sets have a high Jaccard similarity, exactly.

One minus the similarity is a metric. Documents are gathered in regions around
pivots, which are documents themselves. Most documents share nothing with a
given pivot and are at distance 1 from all others, so distances alone would put
them all on every border. The windows by which regions overlap are therefore
cut by n-grams: two sets can only be similar enough if they share one of their
first n-grams in a fixed order, rare ones first. One of the documents with such
an n-gram is its pivot, and a document goes to the regions of all its
pivots. So every linked pair meets in some region.

Many documents of a region share a passage and little else. Before any text is
sent to a region, its documents are compared by sketches: how many of their
n-grams fall in each of some buckets. Two sets share at most the sum of the
smaller counts, so a document that this bound keeps apart from all others of the
region can leave it without losing a link.

A region is joined by recursion: distances to a pivot split it in two halves,
and by the triangle inequality only documents near the border between the
halves have to be compared across it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm import words as W
from supporter_analytics.llm.components import join_labels
from supporter_analytics.llm.storage import extended, stored
from supporter_analytics.operators.components import connected_components
from supporter_analytics.operators.joins import split_join

# Documents of a region that are compared in one task. Larger regions are cut
# into parts of this size, and every two parts meet in a task.
PART = 400
# Documents whose distances are all computed at once.
LEAF = 128
COLUMNS = 4096
# N-grams are counted by bucket of their hash, and the buckets are added up in so many groups.
BUCKETS = 1 << 20
BUCKET_GROUPS = 64


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``size`` words, A to Z in lower case.

    A text with fewer words has its whole sequence as the only run; one without words has none.
    """
    words = W.split_words(W.lower_ascii(data), offsets, W.SPACED)
    hashes = W.word_hashes(words)
    at = W.grams_inside(words, size)
    grams = W.gram_hashes(hashes, size)[at] if len(at) else hashes[:0]
    bounds = np.searchsorted(at, words.first)
    sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(bounds) == 0))
    for i, whole in zip(short, W.stretch_hashes(hashes, words.first[short], words.first[short + 1])):
        sets[i] = np.array([whole])
    return sets


def _set_hashes(sets: list[np.ndarray], salt: int = 0) -> np.ndarray:
    return np.array([W.mix(s ^ np.uint64(salt)).sum() for s in sets], np.uint64)


def sketch(grams: np.ndarray) -> np.ndarray:
    """How many n-grams of a set fall in each bucket; fewer than 8 on average, so a byte holds each count."""
    buckets = 1 << max(3, (len(grams) // 8).bit_length())
    return np.bincount((grams & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets).astype(np.uint8)


def may_have_partner(sizes: np.ndarray, sketches: list[np.ndarray], part: np.ndarray, least: Fraction) -> np.ndarray:
    """Which documents could be similar enough to another one, of another part if there are several."""
    order = np.argsort(sizes, kind="stable")
    sizes, part = sizes[order], part[order]
    width = np.array([len(sketches[i]) for i in order])
    reach = np.searchsorted(sizes, sizes * least.denominator // least.numerator, "right")
    found, across = np.zeros(len(sizes), bool), part.min() != part.max()
    bounds = [(w, *np.searchsorted(width, [w, w + 1])) for w in np.unique(width)]
    tables = {w: np.stack([sketches[i] for i in order[low:high]]).astype(np.uint16) for w, low, high in bounds}
    for own, low, high in bounds:
        for other, first, last in bounds:
            if other < own or reach[high - 1] <= first:
                continue
            # A sketch with more buckets is folded to the narrower one's.
            folded = tables[other].reshape(last - first, other // own, own).sum(axis=1)
            for i in range(low, high):
                near = np.arange(max(i + 1, first), min(reach[i], last))
                if found[i]:
                    near = near[~found[near]]
                if across:
                    near = near[part[near] != part[i]]
                if len(near):
                    shared = np.minimum(tables[own][i - low], folded[near - first]).sum(axis=1).astype(np.int64)
                    close = shared * least.denominator >= (sizes[i] + sizes[near] - shared) * least.numerator
                    found[near[close]] = True
                    found[i] |= close.any()
    result = np.zeros(len(sizes), bool)
    result[order] = found
    return result


def _leave_regions(least: Fraction):
    def keep(region: pa.Table) -> pa.Table:
        sketches = [np.frombuffer(x, np.uint8) for x in region.column("sketch").to_pylist()]
        found = may_have_partner(region.column("n_shingles").to_numpy(), sketches, region.column("part").to_numpy(), least)
        return region.select(["rep", "cell", "part"]).filter(pa.array(found))

    return keep


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.chunks(batch, "text"):
                sets = shingle_sets(data, offsets, size)
                two = [_set_hashes(sets, salt) for salt in (0, 0x5BD1E995)]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                sketches = pa.array([sketch(s).tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), sizes, *(pa.array(W.signed(x)) for x in two), sketches],
                    ["doc_id", "n_shingles", "_set", "_check", "sketch"],
                )

    return sign


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(BUCKETS - 1)).astype(np.int64)


def _count_grams(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.uint32)
        for batch in batches:
            for _, data, offsets in W.chunks(batch, "text"):
                total += np.bincount(_bucket(np.concatenate(shingle_sets(data, offsets, size))), minlength=BUCKETS).astype(np.uint32)
        groups = [x.tobytes() for x in np.split(total, BUCKET_GROUPS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKET_GROUPS), pa.int32()), pa.array(groups, pa.binary())], ["group", "counts"])

    return count


def _add_counts(group: pa.Table) -> pa.Table:
    total = np.zeros(BUCKETS // BUCKET_GROUPS, np.int64)
    for counts in group.column("counts"):
        total += np.frombuffer(counts.as_py(), np.uint32)
    return pa.table({"group": group.column("group")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def gram_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often the n-grams of each bucket occur in all texts, once for each text that holds them."""
    counted = docs.select("text").mapInArrow(_count_grams(size), "group int, counts binary")
    total = np.zeros((BUCKET_GROUPS, BUCKETS // BUCKET_GROUPS), np.int64)
    for row in counted.groupBy("group").applyInArrow(_add_counts, counted.schema).collect():
        total[row.group] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def _border(sets: list[np.ndarray], least: Fraction, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Each set's first n-grams, of which any set that is similar enough has one among its own first.

    Those of rare buckets come first, then smaller hashes.
    """
    for grams in sets:
        order = np.argsort(counts[_bucket(grams)], kind="stable")
        yield grams[order[: len(grams) - int(-(-len(grams) * least.numerator // least.denominator)) + 1]] if len(grams) else grams


def _border_grams(size: int, least: Fraction, counts):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in W.chunks(batch, "text"):
                sets = shingle_sets(data, offsets, size)
                grams = list(_border(sets, least, counts.value))
                names = np.repeat(_set_hashes(sets), [len(g) for g in grams])
                yield pa.RecordBatch.from_arrays([pa.array(W.signed(x)) for x in (names, np.concatenate(grams))], ["_set", "gram"])

    return cut


class Region:
    """Documents around a pivot: which of them are linked, found without comparing all pairs."""

    def __init__(self, sets: list[np.ndarray], least: Fraction):
        self.least, self.sizes = least, np.array([len(s) for s in sets])
        grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        self.width = int((count > 1).sum())
        self.column = (np.cumsum(count > 1) - 1)[column[shared]]
        self.first = np.concatenate([[0], np.cumsum(shared)])[np.concatenate([[0], np.cumsum(self.sizes)])]
        self.labels = np.arange(len(sets))

    def _overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of n-grams that each document of ``a`` shares with each of ``b``."""
        total = np.zeros((len(a), len(b)), np.float32)
        rows = [np.repeat(np.arange(len(x)), self.first[x + 1] - self.first[x]) for x in (a, b)]
        columns = [np.concatenate([self.column[self.first[i] : self.first[i + 1]] for i in x]) for x in (a, b)]
        for low in range(0, self.width, COLUMNS):
            parts = []
            for x, row, column in zip((a, b), rows, columns):
                inside = (column >= low) & (column < low + COLUMNS)
                part = np.zeros((len(x), min(COLUMNS, self.width - low)), np.float32)
                part[row[inside], column[inside] - low] = 1
                parts.append(part)
            total += parts[0] @ parts[1].T
        return total.astype(np.int64)

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Link all similar pairs of ``a`` and ``b``; return their distances."""
        shared = self._overlaps(a, b)
        union = self.sizes[a][:, None] + self.sizes[b][None, :] - shared
        i, j = np.nonzero(shared * self.least.denominator >= union * self.least.numerator)
        self.labels = join_labels(self.labels, a[i], b[j])
        return 1 - shared / union

    def join(self, docs: np.ndarray, others: np.ndarray | None = None) -> None:
        """Link all similar pairs within ``docs``, or between ``docs`` and ``others``."""
        everyone = docs if others is None else np.concatenate([docs, others])
        if len(everyone) <= LEAF or min(len(docs), len(everyone) - len(docs) or LEAF) < 8:
            self._compare(docs, docs if others is None else others)
            return
        distance = self._compare(everyone[:1], everyone)[0]
        reach, middle = 1 - float(self.least) + 1e-9, float(np.median(distance))
        near, far = distance <= middle, distance > middle
        inner, outer = near & (distance >= middle - reach), far & (distance <= middle + reach)
        if not far.any() or inner.sum() * outer.sum() > 0.5 * near.sum() * far.sum():
            for first in range(0, len(docs), LEAF):
                self._compare(docs[first : first + LEAF], docs if others is None else others)
            return
        if others is None:
            self.join(docs[near])
            self.join(docs[far])
            self._across(docs[inner], docs[outer])
        else:
            mine = np.arange(len(everyone)) < len(docs)
            for a, b in ((near & mine, near & ~mine), (far & mine, far & ~mine), (inner & mine, outer & ~mine), (outer & mine, inner & ~mine)):
                self._across(everyone[a], everyone[b])

    def _across(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a) and len(b):
            self.join(a, b)


def _join_regions(size: int, least: Fraction):
    def solve(region: pa.Table) -> pa.Table:
        column = region.column("text").combine_chunks()
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        sets = [s for _, data, offsets in W.chunks(batch, "text") for s in shingle_sets(data, offsets, size)]
        found, part = Region(sets, least), region.column("part").to_numpy()
        if part.min() == part.max():
            found.join(np.arange(len(sets)))
        else:
            found.join(np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max()))
        docs = region.column("rep")
        return pa.table({"a": docs, "b": docs.take(pa.array(found.labels))}).filter(pa.array(found.labels != np.arange(len(sets))))

    return solve


def similar_documents(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents by links between sets of ``size``-word n-grams with at least this Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles`` (the
    set's size) and ``component_id``, the smallest id reachable by links, for
    every row. Words stand between ASCII white space, with A to Z in lower case.
    A text with fewer words has one n-gram, its whole sequence; texts without
    words are linked with nothing. Equal sets are linked and compared only once.
    Rows that share an id are taken for one document.

    The n-grams of all texts are counted first, to tell rare ones from common ones.
    """
    least = Fraction(str(similarity))
    signed = stored(docs.select("doc_id", "text").mapInArrow(_signatures(size), extended(docs.schema["doc_id"], "n_shingles long, _set long, _check long, sketch binary")), "shingle_sets")
    same = ["n_shingles", "_set", "_check"]
    reps = stored(signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("rep")), "shingle_set_classes")

    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, size))
    rep = docs.schema["doc_id"].dataType.simpleString()
    border = docs.select("text").mapInArrow(_border_grams(size, least, counts), "_set long, gram long")
    pivots = border.groupBy("gram").agg(F.min("_set").alias("pivot"), F.max("_set").alias("last"), F.count("*").alias("n"))
    pivots = stored(pivots.where("pivot < last").drop("last"), "pivots")
    members = split_join(border, pivots, "gram", "inner", spread_by=["_set"], weight="n").select("_set", "pivot").distinct()
    members = stored(members.join(reps.select("_set", "rep"), "_set").select("rep", "pivot"), "regions")
    parts = stored(members.groupBy("pivot").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.count("*").alias("n")), "region_sizes")
    own = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = split_join(members, parts, "pivot", "inner", spread_by=["rep"], weight="n").withColumn("part", own).withColumn("other", other).select(
        "rep", F.struct("pivot", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).alias("cell"), "part"
    )
    sketched = cells.join(signed.select(F.col("doc_id").alias("rep"), "n_shingles", "sketch"), "rep")
    close = sketched.groupBy("cell").applyInArrow(_leave_regions(least), sketched.select("rep", "cell", "part").schema)
    met = close.groupBy("rep").agg(F.collect_set(F.struct("cell", "part")).alias("cells"))
    placed = docs.select(F.col("doc_id").alias("rep"), "text").join(met, "rep").select("rep", "text", F.inline("cells"))
    links = placed.groupBy("cell").applyInArrow(_join_regions(size, least), f"a {rep}, b {rep}")
    groups = connected_components(links).withColumnRenamed("id", "rep").withColumnRenamed("component_id", "_group")
    named = reps.join(groups, "rep", "left").select(*same, F.coalesce("_group", "rep").alias("_group"))
    return signed.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id"))
