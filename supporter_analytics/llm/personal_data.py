"""Find personal data with rules and a skip-chain conditional random field.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers that
stand by themselves. They miss what runs into a neighbour, such as a card number
right behind another number, a second mention in another notation, addresses with
letters beyond ASCII, and secrets such as access tokens, which have no fixed form. So every
word with a digit or an at sign also gets a label from a random field. Its
potentials come from the word's shape, from the name it is given ("token = ..."),
from its neighbour's label, and from similar words of the same document, however far
away: loopy message passing lets such mentions agree.

All weights are trained on texts that the rules have labelled. Each word serves
several times, also with its shape or its surroundings hidden, so that the field
learns to judge by what is left.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm.storage import extended

# Kinds that rules find, and all that the field knows.
KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "secret")
OTHER = len(LABELS)

_HINT = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_NAMED = re.compile(r"([A-Za-z_-]{2,40})\s{0,3}[=:]\s{0,3}[\"']?$")
_SECRET_NAME = re.compile(r"(?i)token|secret|passw|api[_-]?key|access[_-]?key|private[_-]?key")
_WIDE_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
# What a span that the field adds must look like as a whole.
_FORMS = {
    "email": re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+"),
    "ip": _IP,
    "card": _CARD,
    "phone": re.compile(r"[+(]*[0-9][ ().0-9-]*[0-9]"),
    "secret": re.compile(r"[\w+/=.~-]{12,}"),
}
_EDGE = "\"'.,;:!?$&#%*<>[]{}="


class Span(NamedTuple):
    """Personal data at ``text[start:end]``; ``rule`` tells whether a rule found it."""

    kind: str
    start: int
    end: int
    rule: bool


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a text that looks like this kind of data has possible values."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))
    if kind == "card":
        return 16 <= len(number := digits(text)) <= 19 and passes_luhn(number)
    return kind in ("email", "secret") or 8 <= len(digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, (done := domain.end())
        at = text.find("@", at + 1)


def find_by_rules(text: str) -> list[Span]:
    """Spans by kind, then start. Spans of one kind do not overlap; a match with impossible values is dropped."""
    if not _HINT.search(text):
        return []
    found = [Span("email", start, end, True) for start, end in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [Span(kind, *m.span(), True) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


class Token(NamedTuple):
    """A word, and the name before it if it is given as a value."""

    start: int
    end: int
    text: str
    name: str = ""


def _tokens(text: str) -> list[Token]:
    """Words with a digit or an at sign, without punctuation around them."""
    tokens = []
    for m in _WORD.finditer(text):
        word = m[0].rstrip(_EDGE)
        start = m.start() + len(word) - len(word := word.lstrip(_EDGE))
        if given := re.match(r"[A-Za-z_-]{2,40}[=:][\"']?(?=\w)", word):
            start, word = start + given.end(), word[given.end() :]
        name = _NAMED.search(text, max(0, start - 50), start)
        tokens.append(Token(start, start + len(word), word, name[1].lower() if name else ""))
    return tokens


def shape(word: str) -> str:
    """The word's form: digits as 0, letters as a, long runs shortened, and whether a long number is a card's."""
    if "@" in word:
        return "@" if _WIDE_DOMAIN.fullmatch(word.rpartition("@")[2]) else "a@"
    if word.isascii() and word.isdigit() and len(word) > 12:
        return f"card {is_valid('card', word)}"
    if len(word) >= 20 and word.isascii() and word.isalnum():
        return f"{'hex' if re.fullmatch('[0-9a-f]+|[0-9A-F]+', word) else 'mixed'} {min(len(word) // 10, 7)}"
    form = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "0", word))
    return re.sub("0{5,}", "00000+", form)


def _neighbours(text: str, tokens: list[Token]) -> list[tuple[int, int]]:
    return [(i, i + 1) for i in range(len(tokens) - 1) if text[tokens[i].end : tokens[i + 1].start] == " "]


def _mentions(tokens: list[Token]) -> list[tuple[int, int]]:
    """Each word and the previous similar one: with the same last seven digits of a number, or the same letters and digits."""
    last: dict[str, int] = {}
    pairs = []
    for i, token in enumerate(tokens):
        plain = "".join(c for c in unicodedata.normalize("NFKD", token.text.lower()) if c.isalnum())
        key = plain[-7:] if plain.isdigit() and len(plain) <= 15 else plain
        if key in last:
            pairs.append((last[key], i))
        last[key] = i
    return pairs


class FieldModel(NamedTuple):
    """Log potentials: of a label for each feature of a word, of neighbouring labels, and of the labels of two mentions."""

    features: dict[str, np.ndarray]
    neighbours: np.ndarray
    mentions: np.ndarray

    def own(self, token: Token) -> np.ndarray:
        return sum((self.features[f] for f in _features(token) if f in self.features), np.zeros(OTHER + 1))


def _features(token: Token) -> list[str]:
    return ["any", f"shape {shape(token.text)}", *([f"name {token.name}"] if token.name else [])]


def _rule_labels(tokens: list[Token], spans: list[Span]) -> list[int]:
    """The kind of each word by the rules; what is named as a secret counts as one."""
    spans, k, labels = sorted(spans, key=lambda s: s.start), 0, []
    for token in tokens:
        while k < len(spans) and spans[k].end <= token.start:
            k += 1
        secret = _SECRET_NAME.search(token.name) and _FORMS["secret"].fullmatch(token.text)
        inside = k < len(spans) and spans[k].start < token.end
        labels.append(KINDS.index(spans[k].kind) if inside else LABELS.index("secret") if secret else OTHER)
    return labels


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word's features with its label by the rules: all of them, its own alone, and its surroundings alone."""
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column("text").to_pylist():
            tokens = _tokens(text)
            labels, around = _rule_labels(tokens, find_by_rules(text)), [[] for _ in tokens]
            mentions = _mentions(tokens)
            # The rules' silence on a word says nothing where they know a similar one.
            missed = {x for i, j in mentions if labels[i] != labels[j] for x in (i, j) if labels[x] == OTHER}
            for i, j in _neighbours(text, tokens):
                if not missed & {i, j}:
                    around[i].append(f"next {labels[j]}")
                    around[j].append(f"previous {labels[i]}")
            for i, j in mentions:
                if not missed & {i, j}:
                    around[i].append(f"similar {labels[j]}")
                    around[j].append(f"similar {labels[i]}")
            for i, (token, label, near) in enumerate(zip(tokens, labels, around)):
                if i in missed:
                    continue
                own, near = _features(token), sorted(set(near))
                for features in {tuple(own + near), tuple(own), tuple(own[:2]), *([("any", *near)] if near else [])}:
                    counts[features, label] += 1
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(f) for f, _ in keys], pa.list_(pa.string())), pa.array([k[1] for k in keys], pa.int32()), pa.array(list(counts.values()), pa.int64())],
            ["features", "label", "n"],
        )


def train_weights(examples: list[tuple[list[str], int, int]], steps: int = 300, rate: float = 0.1, penalty: float = 0.02) -> dict[str, np.ndarray]:
    """Weights of each feature for each label that make the labels of the (features, label, count) likeliest."""
    names = sorted({f for features, _, _ in examples for f in features})
    place = {f: i for i, f in enumerate(names)}
    row = np.repeat(np.arange(len(examples)), [len(e[0]) for e in examples])
    column = np.array([place[f] for e in examples for f in e[0]], np.int64)
    label, n = np.array([e[1] for e in examples], np.int64), np.array([e[2] for e in examples], float)
    truth = np.eye(OTHER + 1)[label]
    weights, mean, spread = (np.zeros((len(names), OTHER + 1)) for _ in range(3))
    for step in range(1, steps + 1 if examples else 1):
        score = np.stack([np.bincount(row, w[column], len(examples)) for w in weights.T], axis=1)
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        slope = (chance / chance.sum(axis=1, keepdims=True) - truth) * n[:, None]
        gradient = np.stack([np.bincount(column, x[row], len(names)) for x in slope.T], axis=1) + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return dict(zip(names, weights))


def fit_field(docs: DataFrame, texts: int = 20_000, most_examples: int = 20_000) -> FieldModel:
    """Train the field on about ``texts`` whole texts that the rules have labelled.

    ``docs`` has ``doc_id`` and ``text``; the texts are drawn by a hash of the
    id. Equal examples are counted together, and the ``most_examples`` most
    frequent ones are used. Each word is predicted from its features and the
    labels around it; the weights of those labels are the potentials between words.
    Without texts, the field adds nothing.
    """
    share = texts / max(1, docs.count())
    examples = (
        docs.where("text IS NOT NULL")
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1e6)
        .select("text")
        .mapInArrow(_examples, "features array<string>, label int, n long")
        .groupBy("features", "label")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "features", "label")
        .limit(most_examples)
        .collect()
    )
    weights = train_weights([(r.features, r.label, r.n) for r in examples])
    between = lambda side: np.array([weights.pop(f"{side} {label}", np.zeros(OTHER + 1)) for label in range(OTHER + 1)])
    similar = between("similar")
    return FieldModel(weights, (between("previous") + between("next").T) / 2, (similar + similar.T) / 2)


def label_tokens(own: np.ndarray, edges: list[tuple[int, int, np.ndarray]], rounds: int = 12) -> np.ndarray:
    """Probability of each label of each word, by loopy belief propagation.

    ``own`` has a row of log potentials for each word; an edge is (word, word,
    log potentials of their labels). Exact if the edges form no loop.
    """
    if not edges:
        beliefs = own
    else:
        source = np.array([x for i, j, _ in edges for x in (i, j)])
        target = np.array([x for i, j, _ in edges for x in (j, i)])
        potential = np.array([x for _, _, p in edges for x in (p, p.T)])
        back = np.arange(len(source)) ^ 1
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            beliefs = own.copy()
            np.add.at(beliefs, target, messages)
            new = np.logaddexp.reduce((beliefs[source] - messages[back])[:, :, None] + potential, axis=1)
            new -= new.max(axis=1, keepdims=True)
            settled, messages = np.abs(new - messages).max() < 1e-4, (new + messages) / 2
            if settled:
                break
        beliefs = own.copy()
        np.add.at(beliefs, target, messages)
    chances = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def find_personal_data(text: str | None, model: FieldModel, least_chance: float = 0.6) -> list[Span]:
    """All spans of one text, by kind and then start: those of the rules, and those that the field adds."""
    if not text or not _HINT.search(text):
        return []
    spans, tokens = find_by_rules(text), _tokens(text)
    own = np.array([model.own(t) for t in tokens])
    if not len(own) or not (own[:, :OTHER].max(axis=1) > own[:, OTHER] - 4).any():
        return spans
    neighbours = _neighbours(text, tokens)
    edges = [(i, j, model.neighbours) for i, j in neighbours] + [(i, j, model.mentions) for i, j in _mentions(tokens)]
    chances = label_tokens(own, edges)
    labels = np.where(chances.max(axis=1) >= least_chance, chances.argmax(axis=1), OTHER).tolist()
    joined = {j for _, j in neighbours}
    groups: list[list[int]] = []
    for i, label in enumerate(labels):
        if label == OTHER:
            continue
        goes_on = i in joined and groups and groups[-1][-1] == i - 1 and labels[i - 1] == label
        most = {"card": 19, "phone": 15}.get(LABELS[label], 0)
        if goes_on and not tokens[i].text.startswith("+") and len(digits(text[tokens[groups[-1][0]].start : tokens[i].end])) <= most:
            groups[-1].append(i)
        else:
            groups.append([i])
    for group in groups:
        kind, start, end = LABELS[labels[group[0]]], tokens[group[0]].start, tokens[group[-1]].end
        fits = _FORMS[kind].fullmatch(text, start, end) and is_valid(kind, text[start:end])
        if fits and not any(s.start < end and start < s.end for s in spans):
            spans.append(Span(kind, start, end, False))
    return sorted(spans, key=lambda s: (LABELS.index(s.kind), s.start))


SPANS = "spans array<struct<kind: string, start: int, end: int, rule: boolean>>"


def tag_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """Add ``spans``: kind, start, end (in characters, end excluded) and whether a rule found it.

    Looks at the whole ``text`` of every row and keeps all rows and columns; a
    column ``spans`` is replaced. Null and empty texts have an empty list.
    """
    docs = docs.drop("spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]))
        for batch in batches:
            found = [[s._asdict() for s in find_personal_data(text, shared.value)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "spans"])

    return docs.mapInArrow(tag, extended(docs.schema, SPANS))


def redacted(text: str = "text", spans: str = "spans") -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.when(s["start"] < acc["at"], F.struct(acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(
        F.struct(
            F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("done"),
            s["end"].alias("at"),
        )
    )
    finish = lambda acc: F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, step, finish)).otherwise(F.col(text))
