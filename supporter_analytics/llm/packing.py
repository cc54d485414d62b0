"""Pack tokenized documents into sequences of a fixed length with little padding.

Documents longer than a sequence fill whole sequences first. What is left of
each document is packed by a plan: the lengths are rounded up to a few classes,
all short combinations of classes that fill a sequence are listed, and
non-negative least squares finds how often to repeat each combination so that
the classes are used up. The repeat counts are rounded down; the documents left
over are laid end to end and cut where a sequence is full.

Each task plans for blocks of documents as they pass, so memory is bounded,
nothing is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from supporter_analytics.llm.storage import extended

END = 0
# A block of documents is packed when it has this many tokens.
BLOCK_TOKENS = 2_000_000
CLASSES = 32
# Most documents in one sequence of the plan.
DEPTH = 4
# Pieces of text whose ids a task keeps; beyond that it starts afresh.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 40
# Texts that are tokenized together.
TOGETHER = 1024

SPECIAL = "<|endoftext|>"
# How the vocabulary splits a text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Ids:
    """Token ids of whole texts by a byte-level vocabulary.

    The vocabulary never joins characters across the blank before a word. So a
    text without runs of blanks is put together from its words, and each
    different word is tokenized once. Other texts are tokenized as they are.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.known: dict[str, list[int]] = {}

    def _encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all") if SPECIAL in text else self.encoding.encode_ordinary(text)

    def _of_word(self, word: str) -> list[int]:
        ids = self.known.get(word)
        if ids is None:
            ids = self._encode(word)
            if len(word) <= LONGEST_REMEMBERED:
                self.known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, then the end token."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        odd = pc.match_substring_regex(texts, r" \s").to_pylist()
        split = pc.split_pattern(texts, " ")
        first_word = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        # Two codes for each word: at the start of a text, and behind a blank.
        codes = coded.indices.to_numpy() * 2 + 1
        codes[first_word[:-1] - first_word[0]] -= 1
        used, codes = np.unique(codes, return_inverse=True)
        words = coded.dictionary.to_pylist()
        found = [self._of_word(" " + words[c >> 1] if c & 1 else words[c >> 1]) for c in used.tolist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        begin, ends = np.cumsum(sizes) - sizes, np.concatenate([[0], np.cumsum(sizes[codes])])
        ids = ids[np.repeat(begin[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])]
        bounds = ends[first_word - first_word[0]]
        for i, is_odd in enumerate(odd):
            own = self._encode(texts[i].as_py()) if is_odd else ids[bounds[i] : bounds[i + 1]]
            yield np.append(own, END).astype(np.uint32)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, most_steps: int = 500) -> np.ndarray:
    """The x >= 0 with the smallest ``|a x - b|``; few of its entries are above 0.

    Active-set method: free the entry that helps most, solve for the free ones,
    and step back to the border whenever one of them would turn negative.
    """
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    close = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(most_steps):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= close:
            break
        free[best] = True
        while free.any():
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= close)
            if not low.any():
                x = trial
                break
            x += (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min() * (trial - x)
            free &= x > close
            x[~free] = 0
    return x


def _combinations(classes: int, depth: int) -> np.ndarray:
    """How often each class (of length 1 to ``classes``) stands in each combination that fills a sequence."""
    found = [
        np.bincount(sizes, minlength=classes + 1)[1:]
        for n in range(1, depth + 1)
        for sizes in combinations_with_replacement(range(1, classes + 1), n)
        if sum(sizes) == classes
    ]
    return np.array(found).T


def plan_sequences(lengths: np.ndarray, window: int, classes: int = CLASSES, depth: int = DEPTH) -> tuple[list[list[int]], list[int]]:
    """Put items of 1 to ``window`` tokens together: full sequences, and the items left over.

    Items are named by their position in ``lengths``. The last item of a
    sequence is the longest one that still fits, of any class.
    """
    size = -(-window // classes)
    patterns = _combinations(-(-window // size), depth)
    kind = -(-lengths // size) - 1
    counts = np.floor(non_negative_least_squares(patterns.astype(float), np.bincount(kind, minlength=len(patterns)).astype(float)) + 1e-6)
    free = [[] for _ in range(len(patterns))]
    for item in np.lexsort((np.arange(len(lengths)), lengths)):
        free[kind[item]].append((int(lengths[item]), int(item)))
    sequences = []
    for column in np.argsort(-counts, kind="stable"):
        members = np.repeat(np.arange(len(patterns)), patterns[:, column])[::-1]
        for _ in range(int(counts[column])):
            taken = []
            for k in members[:-1]:
                if free[k]:
                    taken.append(free[k].pop())
            left = window - sum(n for n, _ in taken)
            for k in range(min(left // size, len(free) - 1), -1, -1):
                if at := bisect_right(free[k], (left, len(lengths))):
                    taken.append(free[k].pop(at - 1))
                    left -= taken[-1][0]
                    break
            if left <= size // 8:
                sequences.append([item for _, item in taken])
            else:
                for entry in taken:
                    insort(free[kind[entry[1]]], entry)
                break
    return sequences, [item for entries in reversed(free) for _, item in reversed(entries)]


def _pack_block(lengths: list[int], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one block of documents."""
    sequence, rests = 0, []
    for doc, n in enumerate(lengths):
        for start in range(0, n - window + 1, window):
            yield doc, start, window, sequence, 0
            sequence += 1
        if n % window:
            rests.append((doc, n - n % window, n % window))
    if not rests:
        return
    planned, left = plan_sequences(np.array([n for *_, n in rests]), window)
    for items in planned:
        offset = 0
        for doc, start, n in (rests[i] for i in items):
            yield doc, start, n, sequence, offset
            offset += n
        sequence += 1
    offset = 0
    for doc, start, n in (rests[i] for i in left):
        while n:
            length = min(n, window - offset)
            yield doc, start, length, sequence, offset
            start, n, offset = start + length, n - length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0


PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, vocabulary_file: str | None = None, window: int = 1024, with_ids: bool = True) -> DataFrame:
    """Tokenize ``text`` and pack all documents into sequences of at most ``window`` tokens.

    ``vocabulary_file`` has the ranks of a byte-level vocabulary, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    A document is its ids and an end token; a null text is empty and has only
    that. Returns one row for each piece of a document: ``doc_id``, ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` and, if asked for, ``ids``. Every id lies in one piece. Rows that
    share an id are packed as separate documents. An empty table gives no rows.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = extended(docs.schema["doc_id"], PIECE + ", ids array<int>" * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first_sequence = Ids(path), TaskContext.get().partitionId() << 36
        names: list = []
        ids: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            nonlocal first_sequence
            doc, start, length, sequence, offset = np.array(list(_pack_block([len(x) for x in ids], window)), np.int64).T
            pieces = [ids[d][s : s + n] for d, s, n in zip(doc, start, length)]
            columns = [
                pa.array([names[d] for d in doc], id_type),
                *(pa.array(x) for x in (start, length)),
                pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in pieces], pa.int64()),
                *(pa.array(x) for x in (np.array([len(ids[d]) for d in doc]), first_sequence + sequence, offset)),
            ]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).astype(np.int32))))
            first_sequence += int(sequence.max()) + 1
            names.clear()
            ids.clear()
            return pa.RecordBatch.from_arrays(columns, schema.names)

        tokens = 0
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for first in range(0, len(batch), TOGETHER):
                rows = batch.slice(first, TOGETHER)
                texts = rows.column("text").fill_null("")
                for name, found in zip(rows.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                    names.append(name)
                    ids.append(found)
                    tokens += len(found)
                    if tokens >= BLOCK_TOKENS:
                        yield packed()
                        tokens = 0
        if names:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
