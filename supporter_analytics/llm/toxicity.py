"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody labels harmless text: the classifier sees confirmed toxic documents and
a mass of unlabelled ones, some of which are toxic too. Its risk estimate
subtracts the share that toxic documents have in the unlabelled mass, and the
harmless part of the risk is kept from turning negative, which is how such
estimates overfit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm.storage import extended, stored

WORD = re.compile(r"[^\W\d_]+")
# Standard errors by which a word's frequency in toxic texts has to differ from that in others.
LEAST_DISTANCE = 5


class ToxicityModel(NamedTuple):
    """Weight of each word that occurs in a text, and the weight of any text."""

    words: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; that of a text without known words if it is null or empty."""
        known = self.words.keys() & WORD.findall((text or "").lower())
        total = self.bias + sum(self.words[w] for w in sorted(known))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_non_negative_pu(
    rows: np.ndarray,
    columns: np.ndarray,
    positive: np.ndarray,
    width: int,
    prior: float,
    steps: int = 400,
    rate: float = 0.1,
    penalty: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit a linear classifier to positive and unlabelled examples.

    Example ``rows[i]`` has feature ``columns[i]``; ``positive`` tells for each
    example whether it is a confirmed one, and ``prior`` is the share of
    positives among the unlabelled. The loss is logistic. While the estimated
    risk of negatives is below zero, the step undoes it instead of lowering it.
    ``penalty`` keeps weights small; it counts for less the more positives there
    are. Returns the weights and the bias.
    """
    n_pos, n_all = max(1, int(positive.sum())), len(positive)
    n_free = max(1, n_all - n_pos)
    weights, mean, spread = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights[columns], n_all) + weights[-1]
        as_negative = np.logaddexp(0, z)
        risk = as_negative[~positive].sum() / n_free - prior * as_negative[positive].sum() / n_pos
        p = _sigmoid(z)
        slope_negative = np.where(positive, -prior * p / n_pos, p / n_free)
        slope = slope_negative + np.where(positive, prior * (p - 1) / n_pos, 0) if risk >= 0 else -slope_negative
        gradient = np.append(np.bincount(columns, slope[rows], width), slope.sum())
        gradient[:-1] += penalty / n_pos * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted(set(WORD.findall((text or "").lower()))) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["doc_id", "toxic", "words"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    toxic_texts: int = 3000,
    unlabelled_texts: int = 9000,
    vocabulary: int = 2000,
) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Of the labels only the toxic documents and their share among all labels are
    used. About ``toxic_texts`` confirmed ones and ``unlabelled_texts`` of all whole
    texts are drawn by a hash of the id (all, if there are fewer); a confirmed text
    may be drawn as an unlabelled one too, so that these have toxic texts in their usual share. The
    ``vocabulary`` words whose frequency differs most surely between the two
    become the features. So the work on the driver does not depend on the size of the
    corpus. Without a toxic label, every text scores near 0.
    """
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    known = labels.where("toxic IS NOT NULL").agg(F.count("*").alias("n"), F.sum(F.col("toxic").cast("long")).alias("toxic")).first()
    if not known.toxic:
        return ToxicityModel({}, -10.0)
    prior = min(0.9, known.toxic / known.n)
    confirmed = labels.where((F.col("toxic") == 1) & (order < int(1e6 * toxic_texts / known.toxic))).select("doc_id").distinct()
    sampled = order < int(1e6 * unlabelled_texts / max(1, docs.count()))
    drawn_as = F.filter(F.array(F.when(F.col("toxic"), True), F.when(sampled, False)), lambda toxic: toxic.isNotNull())
    examples = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(confirmed.withColumn("toxic", F.lit(True))), "doc_id", "left")
        .select("doc_id", "text", F.explode(drawn_as).alias("toxic"))
        .mapInArrow(_distinct_words, extended(docs.schema["doc_id"], "toxic boolean, words array<string>")),
        "toxicity_examples",
    )
    sizes = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_pos, n_free = sizes.get(True, 0), sizes.get(False, 0)
    in_toxic, in_free, in_all = F.count_if("toxic") / max(1, n_pos), F.count_if(~F.col("toxic")) / max(1, n_free), F.count("*") / (n_pos + n_free)
    chance = F.sqrt(in_all * (1 - in_all) * (1 / max(1, n_pos) + 1 / max(1, n_free)))
    features = [
        r.word
        for r in examples.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.try_divide(F.abs(in_toxic - in_free), chance).alias("distance"))
        .where(F.col("distance") >= LEAST_DISTANCE)
        .orderBy(F.desc("distance"), "word")
        .limit(vocabulary)
        .collect()
    ]
    place = F.broadcast(examples.sparkSession.createDataFrame(list(enumerate(features)), "feature int, word string"))
    drawn = (
        examples.withColumn("word", F.explode("words")).join(place, "word")
        .groupBy("doc_id", "toxic").agg(F.collect_list("feature").alias("features"))
        .toArrow()
    )
    lists = drawn.column("features").combine_chunks()
    # Texts without any feature count as examples too.
    found = drawn.column("toxic").to_numpy().astype(bool)
    missing = [True] * (n_pos - int(found.sum())) + [False] * (n_free - int((~found).sum()))
    rows = np.repeat(np.arange(len(found)), np.diff(lists.offsets.to_numpy()))
    positive = np.concatenate([found, np.array(missing, bool)])
    weights, bias = fit_non_negative_pu(rows, lists.flatten().to_numpy(), positive, len(features), prior)
    return ToxicityModel(dict(zip(features, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) from the whole ``text`` alone.

    Every row is kept, with its columns; a column ``score`` is replaced. Null
    and empty texts get the score of a text without known words.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text) for text in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, extended(docs.schema, "score double"))
