"""Quality ledger, importance sampling and filter audit against plain Python, on made-up texts."""

import itertools
import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from supporter_analytics.llm import filter_audit, importance_sampling, quality_rules

SPACED, RUNS = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _texts() -> list[str | None]:
    """Random texts with copies, repeated lines and passages, symbols, shouting, one very long word, and empty ones."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeéñ世A9") for _ in range(r.randint(1, 6)))
    found = []
    for i in range(60):
        line = " ".join(word() for _ in range(r.randint(1, 12)))
        lines = [line if r.random() < 0.2 else " ".join(word() + r.choice(["", "", "#", "|", "."]) * (i % 4 == 0) for _ in range(r.randint(0, 30))) for _ in range(r.randint(1, 20))]
        found.append("\n".join(lines))
    return [*found, found[0], found[3], found[3], None, "", None, " \n\n \t", "a " * 300, "x" * 50_000 + " Y z", "A\nA\r\nA\n", "SHOUT " * 250, "é"]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, ("en", None, "fr", "")[i % 4]) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use for their own results.
    schema = "doc_id long, text string, lang string, score string, failures string, part string, mask string, rank string"
    return spark.createDataFrame([(*r, "own", "own", "own", "own", "own") for r in rows], schema).repartition(3).cache()


def test_ledger_measures_whole_texts(docs, rows):
    found = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        text = text or ""
        words = SPACED.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if count[window] > 1:
                repeated.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.n_capitals, row.n_lines, row.n_echoes) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(re.findall("[A-Z]", text)), len(lines), sum(a == b for a, b in zip(words, words[1:])),
        ), doc_id
        assert bool(row.failures & quality_rules.bits(["few_words"])) == (len(words) < 20)
        assert bool(row.failures & quality_rules.bits(["repeated_passages"])) == (100 * len(repeated) > 30 * len(words))


def test_ablation_agrees_with_the_ledger(docs):
    policy = quality_rules.POLICIES[2]
    ledger = quality_rules.rule_ledger(docs)
    failures = [r.failures & quality_rules.bits(policy) for r in ledger.collect()]
    found = {r.rule: (r.failed, r.failed_alone, r.kept_without) for r in quality_rules.ablation(ledger, policy).collect()}
    bit = {rule: quality_rules.bits([rule]) for rule in policy}
    assert found == {
        rule: (sum(f & b > 0 for f in failures), failures.count(b), sum(f & ~b == 0 for f in failures)) for rule, b in bit.items()
    }
    assert ledger.where(quality_rules.passes(policy)).count() == failures.count(0) > 0


def _features(text):
    words = RUNS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_draw_equals_a_full_sort(spark, docs, rows):
    target = ["abc de a", None, "x a a a", "é世 a9"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    features = {i: _features(t) for i, t, _ in rows}
    s, t = Counter(b for _, f in features.values() for b in f), Counter(b for x in target for b in _features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    expected, order = {}, []
    for i, (n, f) in features.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(f), weight, score, None]
        order += [(-score, i)] * (n >= 20)
    for rank, (_, i) in enumerate(sorted(order)[: len(order) * 25 // 100], 1):
        expected[i][3] = rank
    gains = importance_sampling.fit_gains(docs, wanted)
    found = importance_sampling.draw_documents(importance_sampling.score_documents(docs, gains)).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == expected and len(found) == len(rows)


def test_quickselect_finds_every_place(spark):
    values = [random.Random(1).randint(-5, 5) for _ in range(200)]
    keys = spark.createDataFrame([((v, None if i % 9 == 0 else i % 7, i),) for i, v in enumerate(values)], "key struct<score: long, doc_id: long, row: long>").cache()
    order = [r.key.row for r in keys.orderBy("key").collect()]
    for k in (1, 2, 77, 199, 200):
        assert importance_sampling.kth_smallest(keys, k).row == order[k - 1]


def test_repeated_ids_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b " * 20)] * 8 + [(None, "a b " * 20)], "doc_id long, text string")
    scored = importance_sampling.score_documents(docs, importance_sampling.fit_gains(docs, docs))
    assert sorted(r.rank for r in importance_sampling.draw_documents(scored, percent=60).collect() if r.rank) == [1, 2, 3, 4, 5]


def test_audit_equals_running_every_order(spark, docs, rows):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i, _, _ in rows if i % 3], "doc_id long, quality int, toxic int")
    seen, failed = set(), {}
    for i, text, lang in rows:
        text = text or ""
        words = SPACED.findall(text)
        failed[i] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
    expected, shapley = {}, Counter()
    for part in ("en", "fr", ""):
        ids = [i for i, _, lang in rows if (lang or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if failed[i][name]]
                before = len([i for i in ids if failed[i][name]]) - len(gone)
                left = [i for i in left if not failed[i][name]]
                only = sum(failed[i][name] and sum(failed[i].values()) == 1 for i in ids)
                good, toxic = sum(i % 3 > 0 and i % 2 for i in gone), sum(i % 3 > 0 and i % 5 == 0 for i in gone)
                expected[part, order, step] = (len(left), len(gone), before, only, good, toxic)
                shapley[part, name] += len(gone)
    found = filter_audit.audit_filters(docs, labels).collect()
    assert len(found) == len(expected) == 3 * 120 * 5
    for r in found:
        key = (r.part, r.filter_order, r.step)
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[key]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ledger = quality_rules.rule_ledger(docs)
    assert ledger.count() == 0 and {r.failed for r in quality_rules.ablation(ledger, quality_rules.POLICIES[1]).collect()} == {0}
    scored = importance_sampling.score_documents(docs, importance_sampling.fit_gains(docs, docs))
    assert importance_sampling.draw_documents(scored).count() == 0
    assert filter_audit.audit_filters(docs, labels).count() == 0
