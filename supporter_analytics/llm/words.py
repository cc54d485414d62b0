"""Words of whole texts as numpy arrays, and 64-bit hashes of word sequences.

The helpers run inside tasks, on Arrow batches. A text is never cut: a batch is
handed on in groups of whole texts of about ``CHUNK_BYTES``, so the arrays stay
small however many rows a batch holds.

A sequence's hash is a polynomial over its items modulo 2**64. With running sums
of the polynomial, the hash of any stretch costs one subtraction, so all windows
of a text are hashed in a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Which bytes belong to a word: all but the given inclusive ranges."""
    table = np.ones(256, bool)
    for first, last in excluded:
        table[first : last + 1] = False
    return table


# Words between ASCII white space.
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
# Runs of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


class Words(NamedTuple):
    """The words of consecutive texts.

    ``data`` holds the texts' bytes end to end; word i is ``data[start[i]:end[i]]``.
    ``first[d]`` to ``first[d + 1]`` are the numbers of the words of text d.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split a batch into groups of whole texts: (rows, bytes, offsets). A null text is empty."""
    column = batch.column(text).fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield batch.slice(row, last - row), data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and nothing else."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Find the words of each text; a word never crosses from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base & _MASK, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def stretch_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash ``values[start[i]:end[i]]`` for every i, wherever the stretch stands."""
    up, down = _power(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def word_hashes(words: Words) -> np.ndarray:
    return stretch_hashes(_BYTE_VALUES[words.data], words.start, words.end)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive words; runs over a text's end are included."""
    first = np.arange(max(0, len(hashes) - size + 1))
    return stretch_hashes(hashes, first, first + size)


def grams_inside(words: Words, size: int) -> np.ndarray:
    """Numbers of the words that begin a run of ``size`` words within one text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(words.start)) + size <= last)


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return hashes.view(np.int64)
