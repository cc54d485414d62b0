"""Operators checked against plain-Python brute force on random small inputs."""

from collections import Counter
from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supporter_analytics.operators.ranking import earliest_per_key, latest_element
from supporter_analytics.operators.series import running_total, two_series_counts

DAYS = [date(2021, 1, 1) + timedelta(days=i) for i in range(4)]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(DAYS), st.one_of(st.none(), st.sampled_from(DAYS)),
              st.one_of(st.none(), st.booleans()), st.sampled_from(["a", "b"])),
    min_size=0, max_size=25,
)


@SETTINGS
@given(rows=rows_strategy)
def test_two_series_counts_match_full_outer_join(spark, rows):
    df = spark.createDataFrame(rows, "first date, second date, flag boolean, k string")
    got = two_series_counts(df, F.col("first"), F.col("second"), F.col("flag"), keys=("k",)).collect()
    firsts = Counter((k, a) for a, _, _, k in rows)
    seconds = Counter((k, b) for _, b, f, k in rows if f)
    expected = Counter()
    for key in set(firsts) | set(seconds):
        expected[(key[0], key[1], firsts.get(key, 0), seconds.get(key, 0))] += 1
    assert Counter((r["k"], r["date"], r["first_count"], r["second_count"]) for r in got) == expected


@SETTINGS
@given(values=st.lists(st.integers(-3, 3), min_size=1, max_size=10, unique=False))
def test_running_total_matches_prefix_sums(spark, values):
    rows = [(DAYS[0] + timedelta(days=i), v) for i, v in enumerate(values)]
    got = running_total(spark.createDataFrame(rows, "d date, v int"), F.col("v"), "d", "t").orderBy("d").collect()
    acc, expected = 0, []
    for v in values:
        acc += v
        expected.append(acc)
    assert [r["t"] for r in got] == expected


picks_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 50)),
    min_size=1, max_size=25,
)


@SETTINGS
@given(rows=picks_strategy)
def test_earliest_per_key_matches_brute_force(spark, rows):
    data = [(k, None if t is None else datetime(2021, 1, 1) + timedelta(hours=t), v) for k, t, v in rows]
    df = spark.createDataFrame(data, "k int, t timestamp_ntz, v int")
    first = {r["k"]: (r["t"], r["v"]) for r in earliest_per_key(df, "k", "t", ["v"]).collect()}
    last = {r["k"]: (r["t"], r["v"]) for r in earliest_per_key(df, "k", "t", ["v"], latest=True).collect()}
    for key in {k for k, _, _ in data}:
        mine = [(t, v) for k, t, v in data if k == key]
        dated = [p for p in mine if p[0] is not None]
        want_first = min(dated) if dated else min(mine, key=lambda p: p[1])
        want_last = max(dated) if dated else max(mine, key=lambda p: p[1])
        assert first[key] == want_first and last[key] == want_last


@SETTINGS
@given(entries=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.one_of(st.none(), st.integers(0, 3))),
                        min_size=0, max_size=6))
def test_latest_element_prefers_undated_then_newest(spark, entries):
    arr = [{"city": c, "datemodified": None if d is None else datetime(2020, 1, 1 + d)} for c, d in entries]
    df = spark.createDataFrame([(arr,)], "a array<struct<city:string, datemodified:timestamp_ntz>>")
    got = df.select(latest_element(F.col("a"), "datemodified").alias("e")).first()["e"]
    if not arr:
        assert got is None
        return
    undated = [e for e in arr if e["datemodified"] is None]
    pool = undated or [e for e in arr if e["datemodified"] == max(x["datemodified"] for x in arr)]
    assert got["datemodified"] == pool[0]["datemodified"] and got["city"] == max(e["city"] for e in pool)


def python_strict_bigint(text):
    """Plain-Python statement of the id rule: optional sign and ASCII digits,
    white space around allowed, within the bigint range."""
    if text is None:
        return None
    core = text.strip(" \t\n\r\f\v")
    body = core[1:] if core[:1] in "+-" else core
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(core)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


@SETTINGS
@given(texts=st.lists(st.one_of(
    st.none(),
    st.text(alphabet=" \t+-0123456789.a#/N", max_size=8),
    st.integers(-(2 ** 64), 2 ** 64).map(str),
), min_size=1, max_size=20))
def test_strict_bigint_matches_plain_python(spark, texts):
    from supporter_analytics.functions.rules import strict_bigint

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", strict_bigint("s").alias("v")).collect()}
    assert got == {i: python_strict_bigint(t) for i, t in enumerate(texts)}


@SETTINGS
@given(names=st.lists(st.one_of(st.none(), st.text(alphabet="abcXYZ éÉñÑöÖíÍ-'.019\t", max_size=12)),
                      min_size=1, max_size=15))
def test_proper_case_matches_plain_python_rule(spark, names):
    from supporter_analytics.functions.text import proper_case

    def rule(text):
        if text is None:
            return None
        out, run = [], ""
        for ch in text + "\0":
            if ch.isalnum():
                run += ch
                continue
            if run:
                out.append(run[0].upper() + run[1:].lower())
                run = ""
            if ch != "\0":
                out.append(ch)
        return "".join(out)

    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r["i"]: r["v"] for r in df.select("i", proper_case("n").alias("v")).collect()}
    assert got == {i: rule(n) for i, n in enumerate(names)}


@SETTINGS
@given(texts=st.lists(st.one_of(
    st.none(),
    st.dates(min_value=date(1900, 1, 1), max_value=date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.text(alphabet="0123456789-/ ", max_size=11),
), min_size=1, max_size=20))
def test_strict_iso_date_matches_python(spark, texts):
    import re

    from supporter_analytics.functions.dates import strict_iso_date

    def rule(text):
        if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return datetime.strptime(text, "%Y-%m-%d").date()
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", strict_iso_date("s").alias("v")).collect()}
    assert got == {i: rule(t) for i, t in enumerate(texts)}
