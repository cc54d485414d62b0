"""Mix sources to target weights by capped water-filling.

Each source has a weight and may be repeated a limited number of times. The
words of the mix are shared out by weight; a source whose share is above its
limit stops there, and what it leaves is shared out again among the others.

Within a source, documents stand in a seeded order. Each is taken as many whole
times as the target allows, and those at the front once more until the target
is met. The document at that edge gives only its first words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm.storage import put_back, set_aside, stored

WORD = r"[^\x20\x09-\x0D]+"
# The seeded order is a number of this many bits, searched eight bits at a time.
ORDER_BITS = 56


def water_fill(weights: Sequence[float], limits: Sequence[float], total: float) -> np.ndarray:
    """Share ``total`` by weight, never above a limit; excess goes to the others by weight.

    If all limits together are below ``total``, every share is its limit.
    """
    weights, limits = np.asarray(weights, float), np.asarray(limits, float)
    shares, free = np.zeros(len(weights)), weights > 0
    while free.any():
        trial = (total - shares[~free].sum()) * weights / weights[free].sum()
        over = free & (trial > limits)
        if not over.any():
            shares[free] = trial[free]
            break
        shares[over] = limits[over]
        free &= ~over
    return shares


def _with_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_order": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")), 64 - ORDER_BITS),
    })


def _edge_in(slots: list, left: int) -> tuple[object, int]:
    """The slot in which ``left`` words run out, going through them in order, and what is left at its start."""
    for slot in slots[:-1]:
        if left <= slot.words:
            return slot, left
        left -= slot.words
    return slots[-1], left


def _find_edges(sizes: DataFrame, extra: dict[str | None, int]) -> dict[str | None, tuple[int, int]]:
    """Where each source's last repetition ends: the order of the document there, and its words taken.

    Looks at the sums of 256 slots a source, then of 256 slots inside the one
    that holds the edge, and so on until a single document is left.
    """
    edges, searched = {}, {source: (0, left) for source, left in extra.items()}
    for shift in range(ORDER_BITS - 8, -1, -8):
        if not searched:
            break
        inside = sizes.sparkSession.createDataFrame(
            [(source, prefix) for source, (prefix, _) in searched.items()], "_source string, _prefix long"
        )
        rows = (
            sizes.join(F.broadcast(inside), F.col("source").eqNullSafe(F.col("_source")))
            .where(F.shiftright("_order", shift + 8) == F.col("_prefix"))
            .groupBy("source", F.shiftright("_order", shift).alias("slot"))
            .agg(F.sum("size").alias("words"), F.min("_order").alias("low"), F.max("_order").alias("high"))
            .collect()
        )
        for source, (_, left) in list(searched.items()):
            slot, left = _edge_in(sorted((r for r in rows if r.source == source), key=lambda r: r.slot), left)
            if slot.low == slot.high:
                edges[source] = (slot.low, left)
                del searched[source]
            else:
                searched[source] = (slot.slot, left)
    return edges


def weight_cycle(weights: Sequence[float]) -> Callable[[int], float]:
    """Give the sources these weights by rank, over and over."""
    return lambda rank: weights[rank % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight_of_rank: Callable[[int], float],
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Add to each document how many of its words the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``. The sources are ranked by
    code point, a null source last, and ``weight_of_rank`` gives the weight of
    each rank from 0. The mix has ``total_share`` times the words of all
    documents, and no source more than ``max_epochs`` times its own.

    Adds ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats
    counted); columns of these names are replaced. All rows are kept. A null or
    empty text has size 0 and gives 0. Rows that share an id are taken alike.
    An empty table gives an empty result. Reruns agree. The driver holds some
    hundred sums for each source and no documents.
    """
    docs = set_aside(docs, "doc_id", "text", "source")
    sizes = stored(_with_sizes(docs, seed).select("source", "_order", "size"), "source_mix_sizes")
    totals = {r.source: r.words for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    ranked = sorted(totals, key=lambda s: (s is None, s or ""))
    shares = water_fill(
        [weight_of_rank(i) for i in range(len(ranked))],
        [max_epochs * totals[s] for s in ranked],
        total_share * sum(totals.values()),
    )
    whole = {s: int(share // totals[s]) if totals[s] else 0 for s, share in zip(ranked, shares)}
    extra = {s: round(share) - whole[s] * totals[s] for s, share in zip(ranked, shares)}
    edges = _find_edges(sizes, {s: n for s, n in extra.items() if n > 0})
    plan = docs.sparkSession.createDataFrame(
        [(s, totals[s], float(share), whole[s], *edges.get(s, (-1, 0))) for s, share in zip(ranked, shares)],
        "_source string, source_size long, target double, _whole long, _edge long, _edge_words long",
    )
    again = (
        F.when(F.col("_order") < F.col("_edge"), F.col("size"))
        .when(F.col("_order") == F.col("_edge"), F.least("size", "_edge_words"))
        .otherwise(0)
    )
    return put_back(
        _with_sizes(docs, seed)
        .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("taken", F.col("_whole") * F.col("size") + again)
        .drop("_order", "_source", "_whole", "_edge", "_edge_words")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Write out the mix: each document as often as taken, the last time perhaps only its first words.

    ``mixed`` comes from ``mix_sources``, whose columns are dropped. The texts keep their white space.
    """
    mixed = set_aside(mixed, "doc_id", "text", "size", "taken").withColumnRenamed("size", "_size").withColumnRenamed("taken", "_taken")
    copies = F.expr("CASE WHEN _taken > 0 THEN sequence(1L, CAST(ceil(_taken / _size) AS BIGINT)) END")
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    first_words = F.array_join(F.slice(pieces, 1, left.cast("int")), "")
    return put_back(
        mixed.withColumn("_copy", F.explode(copies))
        .withColumn("text", F.when(left >= F.col("_size"), F.col("text")).otherwise(first_words))
        .drop("_copy", "_size", "_taken")
    ).drop("source_size", "target")
