"""Quality rules as a ledger of bits: every rule is tested once, policies come later.

``rule_ledger`` reads the texts a single time. It stores what was measured and one
bit for each rule that a document fails. Choosing documents, trying another
policy and asking what a rule is worth then need only the bits, not the texts.

A null text is an empty one; it has no words and fails the rules on length. A table
may repeat ids: every row is judged by itself. Other columns of the documents
are ignored, whatever their names. An empty table gives an empty ledger, and an ablation
with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm import words
from supporter_analytics.llm.storage import extended

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_lines long, n_echoes long"

# Conditions under which a document fails. A rule's bit is its place in this
# table, and stored ledgers refer to it: add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "echoes": "5 * n_echoes > n_words",
}

# Which rules count, by version of the policy. Published versions stay as they are.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "symbols", "capitals", "repeated_lines", "echoes"),
}

WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _equal_in_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of their text, and which equal any other of it."""
    order = np.argsort(hashes, kind="stable")
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    later = np.zeros(len(hashes), bool)
    later[order[1:]] = same
    either = later.copy()
    either[order[:-1]] |= same
    return later, either


def _repeated_words(found: words.Words, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in a run of ``WINDOW`` words that their text holds more than once."""
    first = words.grams_inside(found, WINDOW)
    _, repeated = _equal_in_text(words.gram_hashes(hashes, WINDOW)[first], text[first])
    opened = np.zeros(len(found.start) + 1, np.int64)
    opened[first[repeated]] += 1
    opened[first[repeated] + WINDOW] -= 1
    return np.cumsum(opened[:-1]) > 0


def _lines(found: words.Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of every line with a word, and whether the line equals an earlier one of it."""
    breaks = np.flatnonzero(found.data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, offsets[1:]]))
    worded = np.searchsorted(found.start, start) < np.searchsorted(found.start, end)
    start, end = start[worded], end[worded]
    text = np.searchsorted(offsets, start, "right") - 1
    later, _ = _equal_in_text(words.word_hashes(found._replace(start=start, end=end)), text)
    return text, later


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in words.chunks(batch, "text"):
            found = words.split_words(data, offsets, words.SPACED)
            texts, hashes, text = len(rows), words.word_hashes(found), found.text_of_word()
            echoes = np.zeros(len(hashes), bool)
            echoes[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])

            def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
                return sums[bounds[1:]] - sums[bounds[:-1]]

            text_of_line, copied = _lines(found, offsets)
            measured = [
                np.diff(found.first),
                total(words.SPACED[data] & (data & 0xC0 != 0x80), offsets),
                total(_SYMBOLS[data], offsets),
                np.bincount(text_of_line[copied], minlength=texts),
                total(_repeated_words(found, hashes, text), found.first),
                total((data >= 65) & (data <= 90), offsets),
                np.bincount(text_of_line, minlength=texts),
                total(echoes, found.first),
            ]
            names = [f.split()[0] for f in MEASURES.split(", ")]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *[pa.array(m, pa.int64()) for m in measured]], ["doc_id", *names])


def bits(rules: Sequence[str]) -> int:
    """The bits of these rules together."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Test every rule once on every document: ``doc_id``, the measurements and ``failures``.

    Words stand between ASCII white space. ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in runs of eight that the text
    holds more than once, and ``n_echoes`` the words equal to the one before.
    ``failures`` has bit i set if rule i fails.
    """
    schema = extended(docs.schema["doc_id"], MEASURES)
    measured = docs.select("doc_id", "text").mapInArrow(_measure, schema)
    failed = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(failed[1:], failed[0]))


def passes(policy: Sequence[str]) -> Column:
    """A row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(bits(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Sequence[str]) -> DataFrame:
    """What each rule of a policy does: one row for each rule.

    ``failed`` counts the documents that fail it, ``failed_alone`` those that fail
    no other rule of the policy, and ``kept_without`` what the policy would keep if the
    rule were dropped. The ledger is first counted by its bits, so at most one row for
    each combination of rules is left to compare with the rules.
    """
    used = F.col("failures").bitwiseAND(F.lit(bits(policy)).cast("long"))
    cells = ledger.groupBy(used.alias("cell")).agg(F.count("*").alias("n"))
    counts = []
    for rule in policy:
        bit = F.lit(bits([rule])).cast("long")
        for name, chosen in (
            ("failed", F.col("cell").bitwiseAND(bit) != 0),
            ("failed_alone", F.col("cell") == bit),
            ("kept_without", F.col("cell").bitwiseAND(F.bitwise_not(bit)) == 0),
        ):
            counts.append(F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0)).alias(f"{rule}.{name}"))
    rows = F.array(*[
        F.struct(F.lit(rule).alias("rule"), *[F.col(f"`{rule}.{name}`").alias(name) for name in ("failed", "failed_alone", "kept_without")])
        for rule in policy
    ])
    return cells.agg(*counts).select(F.inline(rows))
