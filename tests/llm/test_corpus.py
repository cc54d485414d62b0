"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from supporter_analytics.llm import (
    embedding_join,
    jaccard_join,
    language_id,
    license_scan,
    packing,
    personal_data,
    source_mix,
    substring_dedup,
    toxicity,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(seed: int = 3) -> list[str | None]:
    """Random texts with exact and near copies, a shared passage, odd white space, and empty ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 5)))
    text = lambda n: [word() for _ in range(n)]
    passage, base = text(45), text(80)
    found = [" ".join(text(r.randint(1, 120))) for _ in range(25)]
    found += [" ".join(text(10) + passage + text(r.randint(0, 30))) for _ in range(8)]
    for _ in range(12):
        near = list(base)
        near[r.randrange(80)] = word()
        found.append(" ".join(near))
    return [*found, found[0], found[0], "  a\t b\n\nc  ", "", None, " \n", "a " * 100, "A b C d", "a B c D", "x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr")[i % 2], (None, "b", "a", "c")[i % 4], len(t or "")) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _components(items, linked) -> dict:
    group = {i: i for i in items}
    for a, b in linked:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize(("largest_group", "length"), [(500, 12), (1, 12), (1, 26), (3, 26)])
def test_repeated_passages_are_removed(docs, monkeypatch, largest_group, length):
    monkeypatch.setattr(substring_dedup, "LARGEST_GROUP", largest_group)
    words = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    count = Counter(tuple(w[i : i + length]) for w in words.values() for i in range(len(w) - length + 1))
    for row in substring_dedup.remove_repeats(docs, length).collect():
        own = words[row.doc_id]
        keep = [True] * len(own)
        for i in range(len(own) - length + 1):
            if count[tuple(own[i : i + length])] > 1:
                keep[i : i + length] = [False] * length
        assert row.kept_text.encode() == b" ".join(w for w, k in zip(own, keep) if k)
        assert (row.n_words, row.n_removed) == (len(own), keep.count(False))


def test_copies_without_an_id_are_copies(spark):
    text = " ".join(map(str, range(20)))
    copies = spark.createDataFrame([(5, text), (None, text), (6, text + " more")], "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.remove_repeats(copies, 12).orderBy("doc_id").collect()] == [20, 20, 20]


@pytest.mark.parametrize("part", [400, 5])
def test_similar_documents_are_grouped(docs, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "PART", part)
    sets = {}
    for r in docs.collect():
        w = (r.text or "").replace("A", "a").replace("B", "b").replace("C", "c").replace("D", "d").encode().split()
        sets[r.doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = _components(sets, linked)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, 4, 0.85).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_grams_of_all_texts_are_counted(docs):
    expected = np.zeros(jaccard_join.BUCKETS, np.int64)
    for r in docs.collect():
        text = np.frombuffer((r.text or "").encode(), np.uint8)
        for grams in jaccard_join.shingle_sets(text, np.array([0, len(text)]), 4):
            np.add.at(expected, (grams % jaccard_join.BUCKETS).astype(np.int64), 1)
    assert expected.sum() > 1000
    assert (jaccard_join.gram_counts(docs.repartition(3), 4) == expected).all()


@pytest.mark.parametrize("parts", [1, 2])
def test_sketches_keep_every_document_with_a_link(parts):
    r, least, sets = np.random.default_rng(2), jaccard_join.Fraction("0.85"), []
    for size in (1, 7, 60, 63, 66, 500, 520):
        base = r.integers(0, 1 << 62, size).astype(np.uint64)
        for kept in (1.0, 0.95, 0.9, 0.5, 0.1):
            own = base[: max(1, int(size * kept))]
            sets.append(np.unique(np.append(own, r.integers(0, 1 << 62, size // 30).astype(np.uint64))))
    part = np.arange(len(sets)) % parts
    sizes = np.array([len(s) for s in sets])
    found = jaccard_join.may_have_partner(sizes, [jaccard_join.sketch(s) for s in sets], part, least)
    linked = {
        i for i, a in enumerate(sets) for j, b in enumerate(sets)
        if i != j and (parts == 1 or part[i] != part[j])
        and 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
    }
    assert linked and linked <= set(np.flatnonzero(found)) and not found.all()


def test_region_recursion_finds_every_link():
    r = np.random.default_rng(1)
    base = r.integers(0, 1 << 60, 60).astype(np.uint64)
    sets = []
    for _ in range(400):
        own = base.copy()
        changed = r.integers(0, 60, r.integers(0, 12))
        own[changed] = r.integers(0, 1 << 60, len(changed))
        sets.append(np.unique(own))
    region = jaccard_join.Region(sets, jaccard_join.Fraction("0.85"))
    region.join(np.arange(len(sets)))
    linked = []
    for a in range(len(sets)):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                linked.append((b, a))
    a, b = np.array(linked).T
    assert (region.labels == jaccard_join.join_labels(np.arange(len(sets)), a, b)).all()


def test_packing_round_trip(docs):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(docs, window=64).collect():
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id][r.offset] = r.length
        assert len(r.ids) == r.length
    for r in docs.collect():
        expected = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert [i for _, ids in sorted(pieces[r.doc_id].items()) for i in ids] == expected
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts.items())])
        assert sorted(parts) == [0, *ends[:-1]] and ends[-1] <= 64


@pytest.mark.parametrize("text", ["a  b", "a \n b", "a\n b", " a", "a ", "it's <|endoftext|> x", "\t\ta   b\n\n", "a  b", "é" * 50, ""])
def test_words_are_tokenized_as_in_their_text(text):
    import os

    import pyarrow as pa
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    ids = packing.Ids(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert [x.tolist() for x in ids.encode(pa.array([text, "b c"]))][0] == [*expected, 0]


def test_water_filling():
    assert source_mix.water_fill([5, 2, 1], [10, 100, 100], 40).tolist() == [10, 20, 10]
    assert source_mix.water_fill([1, 1], [3, 4], 100).tolist() == [3, 4]


def test_sources_meet_their_targets(docs):
    mixed = source_mix.mix_sources(docs, source_mix.weight_cycle([5, 2, 1]))
    rows = mixed.collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) <= 2 * own[0].source_size
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    written = Counter()
    for r in source_mix.repeat_documents(mixed).collect():
        written[r.doc_id] += len(r.text.encode().split())
    assert written == {r.doc_id: r.taken for r in rows if r.taken}


def test_languages(spark):
    r = random.Random(0)
    write = lambda letters: " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 5))) for _ in range(30))
    rows = [(i, write("abcd" if i % 2 else "cdef"), ("one", "two")[i % 2]) for i in range(200)] + [(900, None, "one"), (901, "12 !", "two"), (902, "½ ² Ⅷ", "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 100"))
    found = {x.doc_id: x for x in language_id.detect_language(docs, model).collect()}
    assert all(found[i].lang_pred == ("one", "two")[i % 2] for i in range(100, 200))
    assert (found[900].lang_pred, found[901].lang_pred, found[902].lang_pred, found[900].score) == ("und", "und", "und", 0.0)


def test_licence_names_and_notices(spark):
    notice = "Text. This work is licensed under the GNU General Public License, version 3. The MIT license, Apache\nLICENSE"
    found = license_scan.find_notices(spark.createDataFrame([(1, notice), (2, "cc by-nc"), (3, None), (4, "mit a license")], "doc_id long, text string"))
    places = {(r.doc_id, r.label, r.exact, r.first_word) for r in found.collect()}
    assert places == {(1, "gpl", True, 7), (1, "gpl-3", False, 1), (1, "mit", True, 14), (1, "apache", True, 16), (2, "cc-by", True, 0)}


def test_edited_licences_are_found(spark):
    """A licence without its name, with every eighth word changed, one left out and one put in."""
    permission = next(text for label, text in license_scan.NOTICES if label == "mit-permission").split()
    edited = ["changed" if i % 8 == 7 else word for i, word in enumerate(permission)]
    del edited[20]
    edited.insert(40, "more")
    shuffled = random.Random(1).sample(permission, len(permission))
    sharing = "Note: this work is licensed under CC BY-SA 4.0. " * 2
    texts = [" ".join(["before"] * 9 + edited + ["after"] * 9), " ".join(shuffled), " ".join(permission[:25]), sharing, None, "x " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.label, r.first_word) for r in license_scan.find_notices(docs.union(docs)).where("NOT exact").collect())
    assert found == [(0, "mit-permission", 9), (3, "cc-by-sa-4.0", 1), (3, "cc-by-sa-4.0", 12)]


def test_toxic_texts_score_higher(spark):
    r = random.Random(0)
    text = lambda toxic: " ".join(r.choice("qwertyuiopasdfghjkl") * 3 for _ in range(20)) + " rotten" * toxic
    rows = [(i, text(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (700, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {x.doc_id: x.score for x in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 600)) and scores[700] < 0.5


# The personal data below is made up for the test.
PERSONAL = ["Write to a.b@mail.example.com or +1 (314) 555-0132 4111111111111111 now", "from 10.0.0.7, +1 (415) 555-0101.", "300.1.2.3 x@y 12", "", None]


def test_personal_data_rules_and_field(spark):
    more = [f"word +1 ({n}) 555-01{n % 100:02} and card 4111111111111111 here" for n in range(200, 260)]
    docs = spark.createDataFrame(list(enumerate(PERSONAL + more)), "doc_id long, text string")
    tagged = personal_data.tag_personal_data(docs, personal_data.fit_field(docs))
    found = {r.doc_id: [(s.kind, (r.text or "")[s.start : s.end], s.rule) for s in r.spans] for r in tagged.collect()}
    assert found[0] == [("email", "a.b@mail.example.com", True), ("card", "4111111111111111", False), ("phone", "+1 (314) 555-0132", False)]
    assert found[1] == [("ip", "10.0.0.7", True), ("phone", "+1 (415) 555-0101", True)]
    assert found[2] == found[3] == found[4] == []
    clean = tagged.select("doc_id", personal_data.redacted().alias("text")).where("doc_id = 0").first().text
    assert clean == "Write to [EMAIL] or [PHONE] [CARD] now"


def test_field_finds_what_rules_miss(spark):
    """Made-up numbers, addresses and tokens, each in a form or place that no rule covers."""
    r = random.Random(5)
    token = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    usual = [f'call +1 (314) 555-{n:04} or a.{n}@mail.example.com from 10.0.0.{n} with 4111111111111111 token = "{token()}" in version {n % 9}' for n in range(200)]
    again = token()
    missed = {
        1000: ("email", "write to jörg@müller.example today", "jörg@müller.example"),
        1001: ("card", "pay 4111111111111111 5500005555555559 now", "5500005555555559"),
        1002: ("phone", "call +1 (314) 555-0132 at noon, or at night (314) 555-0132 again", "(314) 555-0132"),
        1003: ("secret", f'token = "{again}" and later {again} alone', again),
    }
    clean = {2000: "chapter 12 of 1999, page 3.14", 2001: "order 1234567812345678 and 42", 2002: "x@y " + "9a" * 50_000, 2003: None}
    docs = spark.createDataFrame([*enumerate(usual), *((i, t) for i, (_, t, _) in missed.items()), *clean.items()], "doc_id long, text string")
    tagged = personal_data.tag_personal_data(docs, personal_data.fit_field(docs)).where("doc_id >= 1000").collect()
    added = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.spans if not s.rule] for r in tagged}
    for i, (kind, _, span) in missed.items():
        assert (kind, span) in added[i], (i, added[i])
    assert not any(added[i] for i in (2000, 2001, 2003))


def _vectors(spark):
    r = np.random.default_rng(2)
    centres = r.normal(size=(30, 8))
    x = [(centres[i % 30] + 0.05 * r.normal(size=8)).tolist() for i in range(400)]
    odd = [None, [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, x[0], x[0]]
    rows = [(i, v, None if i == 5 else i % 3) for i, v in enumerate(x + odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), x + [None] * 4 + [x[0], x[0]]


def test_near_duplicate_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "INTERVAL", 40)
    table, x = _vectors(spark)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(x) if v is not None and i != 5}
    linked = [(a, b) for a in unit for b in unit if a < b and a % 3 == b % 3 and unit[a] @ unit[b] >= 0.98]
    group, degree = _components(range(len(x)), linked), Counter(i for pair in linked for i in pair)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_join.near_duplicates(table).collect()}
    assert linked and found == {i: (degree[i], group[i], group[i] == i) for i in range(len(x))}


def test_search_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 150)
    table, x = _vectors(spark)
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), count=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in found:
        scores = sorted((-float(np.dot(x[q], v)), i) for i, v in enumerate(x) if v is not None and i != q)
        hits += len(set(found[q]) & {i for _, i in scores[:10]})
    assert len(found) == 21 - (x[400] is None) and hits >= 0.9 * 10 * len(found)


def test_search_ties_and_odd_vectors(spark):
    """Equal vectors rank by id up to the cut-off; vectors of another length and rows without an id take no part."""
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(40, 0, -1)] + [(50, [2.0, 0.0, 0.0]), (51, [9.0, 9.0]), (52, [9.0] * 4), (None, [9.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id IN (3, 50, 51) OR vec_id IS NULL"), count=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        *((3, i, s) for i, s in [(50, 2.0), (1, 1.0), (2, 1.0), (4, 1.0), (5, 1.0)]), *((50, i, 2.0) for i in range(1, 6)),
    ]


def test_search_in_shards_equals_all_pairs(spark, monkeypatch):
    """Several shards, groups of queries and blocks; shards this small are searched in full."""
    monkeypatch.setattr(vector_search, "SHARD", 40)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    x = np.random.default_rng(4).integers(-9, 9, size=(300, 6)).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.nearest_vectors(table, table, count=3).collect()}
    for q in range(300):
        best = sorted((-float(x[q] @ v), i) for i, v in enumerate(x) if i != q)[:3]
        assert [found[q, k + 1] for k in range(3)] == [(i, -s) for s, i in best]


def test_close_intervals_are_all_found(spark):
    """Boxes that span many cells, touch at the edge or lie just apart, against all pairs."""
    r, reach = np.random.default_rng(6), 0.2
    low = np.round(r.uniform(-1, 1, size=(60, embedding_join.DIRECTIONS)), 1)
    high = low + np.round(r.exponential(0.2, size=low.shape), 1)
    names = [f"{side}{i}" for side in ("low", "high") for i in range(embedding_join.DIRECTIONS)]
    rows = [(k, k % 2, *a.tolist(), *b.tolist()) for k, (a, b) in enumerate(zip(low, high))]
    boxes = spark.createDataFrame(rows, f"interval long, label int, {', '.join(f'{n} double' for n in names)}")
    gap = lambda a, b: np.linalg.norm(np.maximum(0, np.maximum(low[a] - high[b], low[b] - high[a])))
    expected = sorted((a, b) for a in range(60) for b in range(a, 60) if a % 2 == b % 2 and gap(a, b) <= reach + 1e-9)
    assert sorted(map(tuple, embedding_join._close_intervals(boxes, reach).collect())) == expected


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    results = [
        substring_dedup.remove_repeats(empty), jaccard_join.similar_documents(empty), packing.pack_documents(empty),
        source_mix.mix_sources(empty, source_mix.weight_cycle([1])), license_scan.find_notices(empty),
        language_id.detect_language(empty, language_id.fit_languages(empty)), toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)),
        personal_data.tag_personal_data(empty, personal_data.fit_field(empty)), embedding_join.near_duplicates(vectors),
        vector_search.nearest_vectors(vectors, vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)
