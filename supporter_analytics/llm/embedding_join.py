"""Link near-duplicate embeddings by an epsilon grid order join.

Vectors of length one whose cosine is at least c are at most
``sqrt(2 - 2 c)`` apart. The vectors are projected on the few directions in
which they vary most, a grid of that width is laid over the projections, and
the vectors are sorted by grid cell. The sequence is cut into intervals. Only
intervals whose bounding boxes are close enough are joined: by halving both
until the halves are provably too far apart, or small enough to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm.components import join_labels
from supporter_analytics.llm.storage import stored
from supporter_analytics.llm.vectors import packed, unpacked, usable_vectors, usual_length, vector_hashes
from supporter_analytics.operators.components import connected_components

DIRECTIONS = 4
# Of these, the ones whose cells decide which intervals meet at all.
MATCHED = 3
INTERVAL = 800
LEAF = 100


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in usable_vectors(batch.column("embedding")):
            unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            own = [batch.column(name).take(pa.array(rows)) for name in ("vec_id", "label")]
            length = pa.array(np.full(len(rows), unit.shape[1], np.int32))
            yield pa.RecordBatch.from_arrays(
                [*own, *(pa.array(h) for h in vector_hashes(unit)), length, packed(unit)], ["vec_id", "label", "h1", "h2", "length", "unit"]
            )


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of one task's vectors and of their products."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        if len(batch):
            x = np.hstack([np.ones((len(batch), 1)), unpacked(batch.column("unit"))])
            sums[x.shape[1]] = sums.get(x.shape[1], 0) + x.T @ x
    yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["sums"])


def _main_directions(vectors: DataFrame) -> np.ndarray:
    """The directions of most variance, from sums over all vectors; the driver gets one matrix a task."""
    parts = [np.frombuffer(r.sums) for r in vectors.select("unit").coalesce(64).mapInArrow(_moments, "sums binary").toLocalIterator()]
    total = sum(parts[1:], parts[0].copy())
    total = total.reshape(round(len(total) ** 0.5), -1)
    mean = total[0, 1:] / total[0, 0]
    return np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))[1][:, ::-1][:, :DIRECTIONS]


def _in_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the intervals of one task's part of the sorted sequence; none spans two labels."""
    interval, taken, label = TaskContext.get().partitionId() << 36, 0, None
    for batch in batches:
        numbers = []
        for own in batch.column("label").to_pylist():
            if taken == INTERVAL or own != label:
                interval, taken, label = interval + 1, 0, own
            numbers.append(interval)
            taken += 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "interval"])


def _close_intervals(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs of intervals of one label (``low`` <= ``high``) whose boxes are at most ``reach`` apart, each once.

    Boxes meet in the cells that they cover in several directions, one of them with a margin of one cell.
    A pair that meets in many cells counts in the first of them.
    """
    width, directions = reach + 1e-8, range(MATCHED)
    cell = lambda side: F.floor(F.col(side) / width)

    def covering(margin: int) -> DataFrame:
        covered = boxes
        for i in directions:
            first, last = cell(f"low{i}") - margin, cell(f"high{i}") + margin
            covered = covered.withColumn(f"first{i}", first).withColumn(f"cell{i}", F.explode(F.sequence(first, last)))
        return covered

    gaps = [F.greatest(F.lit(0.0), F.col(f"a.low{i}") - F.col(f"b.high{i}"), F.col(f"b.low{i}") - F.col(f"a.high{i}")) for i in range(DIRECTIONS)]
    met = covering(0).alias("a").join(covering(1).alias("b"), ["label", *(f"cell{i}" for i in directions)])
    for i in directions:
        met = met.where(F.col(f"cell{i}") == F.greatest(f"a.first{i}", f"b.first{i}"))
    near = sum((g * g for g in gaps), F.lit(0.0)) <= (reach + 1e-9) ** 2
    return met.where(near & (F.col("a.interval") <= F.col("b.interval"))).select(F.col("a.interval").alias("low"), F.col("b.interval").alias("high"))


class _Sequence:
    """Vectors in grid order, with what links them so far."""

    def __init__(self, unit: np.ndarray, places: np.ndarray, copies: np.ndarray, cosine: float):
        self.unit, self.places, self.copies, self.cosine = unit, places, copies, cosine
        self.reach = np.sqrt(2 - 2 * cosine) + 1e-9
        self.links, self.labels = np.zeros(len(unit), np.int64), np.arange(len(unit))

    def join(self, a: slice, b: slice) -> None:
        """Link the close pairs of two intervals that are the same or do not overlap."""
        x, y = self.places[a], self.places[b]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if np.linalg.norm(gap) > self.reach:
            return
        if max(len(x), len(y)) <= LEAF:
            i, j = np.nonzero(self.unit[a] @ self.unit[b].T >= self.cosine)
            i, j = i + a.start, j + b.start
            np.add.at(self.links, i, self.copies[j])
            if a != b:
                np.add.at(self.links, j, self.copies[i])
            self.labels = join_labels(self.labels, i, j)
            return
        halves = lambda s: [slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)] if s.stop - s.start > LEAF else [s]
        for k, first in enumerate(halves(a)):
            for second in halves(b)[k if a == b else 0 :]:
                self.join(first, second)


def _join_intervals(cosine: float):
    def solve(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by([("interval", "ascending"), *((f"c{i}", "ascending") for i in range(DIRECTIONS))])
        places = np.array([pair.column(f"p{i}").to_numpy() for i in range(DIRECTIONS)]).T
        found = _Sequence(unpacked(pair.column("unit")), places, pair.column("copies").to_numpy(), cosine)
        interval = pair.column("interval").to_numpy()
        middle = int(np.searchsorted(interval, interval[0], "right"))
        if pair.column("low")[0].as_py() == pair.column("high")[0].as_py():
            found.join(slice(0, len(pair)), slice(0, len(pair)))
        elif middle < len(pair):
            found.join(slice(0, middle), slice(middle, len(pair)))
        ids = pair.column("rep")
        return pa.table({"rep": ids, "links": pa.array(found.links), "root": ids.take(pa.array(found.labels))}).filter(pa.array(found.links > 0))

    return solve


def near_duplicates(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link all vectors of the same label whose cosine is at least ``cosine``, and group them.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Returns for every
    row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its own).
    Vectors that are null, empty or zero, or hold a null or a value that is not
    finite, have another length than most, and those without a label, are linked
    with nothing. Equal vectors are compared once and count as often as they occur.
    An empty table gives an empty result.
    """
    vectors = stored(
        embeddings.where("label IS NOT NULL").select("vec_id", "label", "embedding").mapInArrow(
            _unit_vectors, f"vec_id long, label {embeddings.schema['label'].dataType.simpleString()}, h1 long, h2 long, length int, unit binary"
        ),
        "unit_vectors",
    )
    vectors = vectors.where(F.col("length") == usual_length(vectors)).drop("length")
    lonely = embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if vectors.isEmpty():
        return lonely
    same = ["label", "h1", "h2"]
    classes = vectors.groupBy(same).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    classes = stored(classes, "vector_classes")
    main, reach = _main_directions(vectors), float(np.sqrt(2 - 2 * cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                at = unpacked(batch.column("unit")) @ main
                at = np.hstack([at, np.zeros((len(at), DIRECTIONS - at.shape[1]))])
                columns = [*batch.columns, *(pa.array(x) for x in at.T), *(pa.array(x) for x in np.floor(at.T / reach).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *(f"{k}{i}" for k in "pc" for i in range(DIRECTIONS))])

    grid = [f"c{i}" for i in range(DIRECTIONS)]
    reps = classes.select("rep", "copies").join(vectors.select(F.col("vec_id").alias("rep"), "label", "unit"), "rep")
    types = "rep long, copies long, label {}, unit binary, {}, {}".format(
        vectors.schema["label"].dataType.simpleString(), ", ".join(f"p{i} double" for i in range(DIRECTIONS)), ", ".join(f"{c} int" for c in grid)
    )
    ordered = reps.mapInArrow(place, types).repartitionByRange("label", *grid, "rep").sortWithinPartitions("label", *grid, "rep")
    ordered = stored(ordered.mapInArrow(_in_intervals, f"{types}, interval long"), "grid_order")

    boxes = ordered.groupBy("label", "interval").agg(
        *(f(f"p{i}").alias(f"{name}{i}") for i in range(DIRECTIONS) for name, f in (("low", F.min), ("high", F.max)))
    )
    sides = _close_intervals(boxes, reach).select(F.explode(F.array_distinct(F.array("low", "high"))).alias("interval"), "low", "high")
    joined = stored(
        ordered.join(sides, "interval").groupBy("low", "high").applyInArrow(_join_intervals(cosine), "rep long, links long, root long"), "vector_links"
    )
    links = joined.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(joined.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "rep")
    described = classes.join(links, "rep").join(groups, "rep", "left").select(*same, (F.col("links") - 1).alias("n"), F.coalesce("component_id", "rep").alias("group"))
    linked = vectors.select("vec_id", *same).join(described, same).select("vec_id", "n", "group")
    return lonely.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"),
        (F.coalesce("group", "vec_id") == F.col("vec_id")).alias("kept"),
    )
