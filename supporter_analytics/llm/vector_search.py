"""Approximate nearest neighbours by a navigable small-world graph for each shard.

Vectors are dealt to shards of bounded size. A shard's graph has layers: all
vectors in the lowest, and a sixteenth of each layer in the next. In a layer,
every vector points to some near ones that lie in different directions. The
graph is a row of flat arrays. A search enters at the top and keeps the best
vectors seen while it walks down; all queries of a block walk together. The
shards' results are merged.

The graph orders by inner product: each vector gets one more component that
makes all equally long, so that the nearest has the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supporter_analytics.llm.storage import stored
from supporter_analytics.llm.vectors import packed, unpacked, usable_vectors, usual_length, vector_hashes

SHARD = 16_000
QUERIES = 1_000
# Vectors that each one points to, and candidates from which they are chosen.
NEIGHBOURS = 16
CANDIDATES = 48
FEWER = 16
INDEX = "ids binary, first binary, vectors binary, members array<binary>, neighbours array<binary>"


def _nearest(x: np.ndarray, count: int) -> np.ndarray:
    """For each vector the ``count`` nearest others, nearest first."""
    square, found = (x * x).sum(axis=1), []
    for first in range(0, len(x), 512):
        part = slice(first, first + 512)
        distance = square[None, :] - 2 * (x[part] @ x.T)
        distance[np.arange(len(distance)), np.arange(first, first + len(distance))] = np.inf
        best = np.argpartition(distance, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(best, np.argsort(np.take_along_axis(distance, best, axis=1), axis=1), axis=1))
    return np.concatenate(found)


def _spread_out(x: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each vector's candidates, those nearer to it than to any chosen before; -1 fills up."""
    chosen = np.full((len(near), NEIGHBOURS), -1, np.int32)
    for first in range(0, len(near), 512):
        own = near[first : first + 512]
        c, centre = x[own], x[first : first + len(own)]
        square = (c * c).sum(axis=2)
        between = square[:, :, None] + square[:, None, :] - 2 * (c @ c.transpose(0, 2, 1))
        to_centre = ((c - centre[:, None, :]) ** 2).sum(axis=2)
        keep = np.zeros(own.shape, bool)
        for j in range(own.shape[1]):
            keep[:, j] = ~(keep & (between[:, j] < to_centre[:, j, None])).any(axis=1) & (keep.sum(axis=1) < NEIGHBOURS)
        # Places left over go to the nearest of the others, so that dense groups stay reachable.
        keep |= ~keep & (np.cumsum(~keep, axis=1) <= NEIGHBOURS - keep.sum(axis=1, keepdims=True))
        row, column = np.nonzero(keep)
        chosen[first + row, (np.cumsum(keep, axis=1) - 1)[row, column]] = own[row, column]
    return chosen


def _with_ways_back(chosen: np.ndarray) -> np.ndarray:
    """Let vectors also point to those that point to them, up to twice as many in all."""
    source, column = np.nonzero(chosen >= 0)
    target = chosen[source, column]
    order = np.lexsort((column, target))
    target, source = target[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full_like(chosen, -1)
    fits = place < NEIGHBOURS
    back[target[fits], place[fits]] = source[fits]
    return np.hstack([chosen, back])


def build_layers(vectors: np.ndarray, seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the lowest up: (numbers of its vectors, flat table of neighbours by position in the layer)."""
    norms = (vectors * vectors).sum(axis=1)
    x = np.hstack([vectors, np.sqrt(norms.max() - norms)[:, None]]).astype(np.float32)
    order, layers, size = np.random.default_rng(seed).permutation(len(x)), [], len(x)
    while True:
        members = np.sort(order[:size])
        if size <= CANDIDATES + 1:
            return [*layers, (members, np.zeros((size, 0), np.int32))]
        layers.append((members, _with_ways_back(_spread_out(x[members], _nearest(x[members], CANDIDATES)))))
        size //= FEWER


def search_layers(vectors: np.ndarray, layers: list, queries: np.ndarray, width: int) -> np.ndarray:
    """For each query the ``width`` best vectors found (fewer exist: -1)."""
    vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
    members, _ = layers[-1]
    scores = queries @ vectors[members].T
    best = members[np.argsort(-scores, axis=1)[:, : width if len(layers) == 1 else 8]]
    for members, table in reversed(layers[:-1]):
        lowest = members is layers[0][0]
        best = members[_walk(vectors[members], table, queries, np.searchsorted(members, best), width if lowest else 16)]
    return best


def _walk(x: np.ndarray, table: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int, at_once: int = 4) -> np.ndarray:
    """Best-first search in one layer, for all queries in step."""
    width = min(width, len(x))
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x) + 1), bool)
    seen[:, -1] = True
    ids = np.full((len(queries), width), len(x))
    scores = np.full(ids.shape, -np.inf, np.float32)
    ids[:, : entry.shape[1]] = entry[:, :width]
    scores[:, : entry.shape[1]] = np.einsum("qd,qkd->qk", queries, x[entry[:, :width]])
    seen[rows, entry] = True
    done = scores == -np.inf
    while not done.all():
        open_scores = np.where(done, -np.inf, scores)
        pick = np.argpartition(-open_scores, min(at_once, width) - 1, axis=1)[:, :at_once]
        usable = ~done[rows, pick]
        done[rows, pick] = True
        new = np.where(usable[:, :, None], table[np.minimum(ids[rows, pick], len(x) - 1)], -1).reshape(len(queries), -1)
        new = np.sort(np.where(new < 0, len(x), new), axis=1)
        fresh = ~seen[rows, new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        row, column = np.nonzero(fresh)
        if not len(row):
            continue
        added = np.full(new.shape, -np.inf, np.float32)
        added[row, column] = np.einsum("nd,nd->n", queries[row], x[new[row, column]])
        ids, scores = np.hstack([ids, new]), np.hstack([scores, added])
        done = np.hstack([done, ~fresh])
        top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        ids, scores, done = ids[rows, top], scores[rows, top], done[rows, top]
    return np.where(scores > -np.inf, ids, -1)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in usable_vectors(batch.column("embedding")):
            length = pa.array(np.full(len(rows), vectors.shape[1], np.int32))
            columns = [batch.column("vec_id").take(pa.array(rows)), *(pa.array(h) for h in vector_hashes(vectors)), length, packed(vectors)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "h1", "h2", "length", "vector"])


def _build(shard: pa.Table) -> pa.Table:
    """One row: the different vectors, the ids of each, and the layers."""
    shard = shard.sort_by([("h1", "ascending"), ("h2", "ascending"), ("vec_id", "ascending")])
    h1, h2 = shard.column("h1").to_numpy(), shard.column("h2").to_numpy()
    first = np.flatnonzero(np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]))
    vectors = unpacked(shard.column("vector").take(pa.array(first)))
    layers = build_layers(vectors)
    return pa.table({
        "shard": shard.column("shard").slice(0, 1),
        "ids": pa.array([shard.column("vec_id").to_numpy().tobytes()]),
        "first": pa.array([first.tobytes()]),
        "vectors": pa.array([vectors.tobytes()]),
        "members": pa.array([[m.astype(np.int64).tobytes() for m, _ in layers]]),
        "neighbours": pa.array([[t.astype(np.int32).tobytes() for _, t in layers]]),
    })


class _Shard:
    """A shard's index as it is stored, ready to be searched."""

    def __init__(self, row: dict):
        self.ids, self.first = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["first"], np.int64)
        self.copies = np.diff(np.append(self.first, len(self.ids)))
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.first), -1)
        self.layers = []
        for m, t in zip(row["members"], row["neighbours"]):
            members = np.frombuffer(m, np.int64)
            self.layers.append((members, np.frombuffer(t, np.int32).reshape(len(members), -1)))

    def nearest(self, asked: np.ndarray, queries: np.ndarray, count: int, width: int) -> pa.RecordBatch:
        """The ``count`` best vectors found for each query, whose ids are ``asked``."""
        found = search_layers(self.vectors, self.layers, queries, width)
        q, k = np.nonzero(found >= 0)
        node = found[q, k]
        score, copies = np.einsum("nd,nd->n", queries[q], self.vectors[node]), self.copies[node]
        each = np.repeat(np.arange(len(node)), copies)
        place = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
        q, vec, score = q[each], self.ids[self.first[node[each]] + place], score[each]
        q, vec, score = (x[vec != asked[q]] for x in (q, vec, score))
        order = np.lexsort((vec, -score, q))
        rank = np.arange(len(order)) - np.searchsorted(q[order], q[order])
        best = order[rank < count]
        return pa.RecordBatch.from_arrays([pa.array(asked[q[best]]), pa.array(vec[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])


def _search(count: int, width: int):
    """Search one partition: a shard's index comes first, then queries, a block at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            if len(batch) and batch.column("index")[0].is_valid:
                shard, batch = _Shard(batch.column("index")[0].as_py()), batch.slice(1)
            # Without an index, no vector was dealt to this shard.
            for first in range(0, len(batch) if shard else 0, QUERIES):
                block = batch.slice(first, QUERIES)
                yield shard.nearest(block.column("vec_id").to_numpy(), unpacked(block.column("vector")), count, width)

    return search


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, count: int = 20, width: int = 256) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query, except the query itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score`` (the exact product in double precision);
    ties go to the smaller id. A search keeps the ``width`` best vectors it has
    seen in each shard: more find more and take longer. Vectors that are null,
    empty or zero, hold a null or a value that is not finite, or have another length
    than most, take no part, nor do rows without an id. Of equal vectors, the graph has one, with the smallest
    ids that can be asked for. An empty table gives an empty result.
    """
    kind = "vec_id long, h1 long, h2 long, length int, vector binary"
    usable = embeddings.where("vec_id IS NOT NULL").select("vec_id", "embedding").mapInArrow(_usable, kind)
    copy = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("vec_id"))
    vectors = stored(usable.withColumn("copy", copy).where(F.col("copy") <= count + 1).drop("copy"), "search_vectors")
    usual = F.col("length") == usual_length(vectors)
    vectors = vectors.where(usual)
    shards = max(1, -(-vectors.count() // SHARD))
    index = stored(
        vectors.withColumn("shard", F.pmod("h1", F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(_build, f"shard int, {INDEX}"),
        "search_index",
    )
    asked = queries.where("vec_id IS NOT NULL").select("vec_id", "embedding").mapInArrow(_usable, kind)
    asked = stored(asked.where(usual).select("vec_id", "vector"), "search_queries")
    # An index is copied once for about as many queries as it has vectors, or more often while cores would stand idle.
    groups = max(1, -(-asked.count() // SHARD), -(-embeddings.sparkSession.sparkContext.defaultParallelism // shards))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    task = (F.col("shard") * groups + F.col("group")).alias("task")
    whole = F.struct(*[name for name in index.columns if name != "shard"]).alias("index")
    here = index.withColumn("group", every(groups)).select(task, whole)
    there = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).withColumn("shard", every(shards)).select(task, "vec_id", "vector")
    dealt = here.unionByName(there, allowMissingColumns=True).repartitionById(shards * groups, F.col("task").cast("int"))
    found = dealt.sortWithinPartitions(F.col("index").isNull()).mapInArrow(_search(count, width), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
