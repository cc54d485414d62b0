"""Embedding columns as numpy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm import words as W


def usable_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length that occurs: the rows whose vectors can be compared, and these vectors in double precision.

    Leaves out vectors that are null, empty or zero, or hold a null or a value that is not finite.
    """
    lists = column.to_pylist() if column.flatten().null_count else None
    lengths = np.diff(column.offsets.to_numpy())
    lengths[column.is_null().to_numpy(zero_copy_only=False)] = 0
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        if lists is None:
            vectors = column.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(-1, length)
        else:
            vectors = np.array([[np.nan if x is None else x for x in lists[i]] for i in rows], np.float64).reshape(-1, length)
        good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
        if good.any():
            yield rows[good], vectors[good]


def usual_length(stored_vectors: DataFrame) -> int:
    """The most frequent ``length`` in a stored table (of equally frequent ones, the smallest); 0 if it is empty."""
    most = stored_vectors.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    return most.length if most else 0


def vector_hashes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each vector; together they tell equal vectors from others."""
    bits = (vectors + 0.0).view(np.uint64)  # one form of zero
    first = np.arange(len(vectors)) * bits.shape[1]
    return tuple(W.signed(W.stretch_hashes(W.mix((bits ^ np.uint64(salt)).ravel()), first, first + bits.shape[1])) for salt in (0, 0x5BD1E995))


def packed(vectors: np.ndarray) -> pa.Array:
    """Each row as bytes."""
    return pa.array([v.tobytes() for v in np.ascontiguousarray(vectors)], pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
