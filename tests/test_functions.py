from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from supporter_analytics.functions.dates import (
    first_monday_on_or_after,
    on_days,
    scheduled_run,
    strict_iso_date,
    week_start,
    week_start_time,
)
from supporter_analytics.functions.rules import delivery_failed, designation, strict_bigint
from supporter_analytics.functions.text import proper_case


@pytest.mark.parametrize("text,expected", [
    ("2021-08-01", date(2021, 8, 1)), ("2020-02-29", date(2020, 2, 29)), ("2021-02-29", None),
    ("2021-13-01", None), ("2021-8-3", None), ("08/14/2021", None), (" 2021-08-01", None),
    ("2021-08-01 ", None), ("", None), ("N/A", None), (None, None), ("20210-8-01", None),
    ("0000-01-01", None), ("0001-01-01", date(1, 1, 1)), ("9999-12-31", date(9999, 12, 31)),
])
def test_strict_iso_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "d string").select(strict_iso_date("d").alias("v")).first()
    assert row["v"] == expected


@pytest.mark.parametrize("text,expected", [
    ("42", 42), (" 42 ", 42), ("+6", 6), ("-7", -7), ("\t9\n", 9), ("42.0", None), ("12.5", None),
    ("abc", None), ("n/a", None), ("", None), ("1 2", None), ("99999999999999999999", None), (None, None),
])
def test_strict_bigint(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(strict_bigint("s").alias("v")).first()
    assert row["v"] == expected


def test_weeks_start_on_monday(spark):
    df = spark.createDataFrame([(datetime(2021, 1, 3, 23, 59),), (datetime(2021, 1, 4, 0, 0),)], "t timestamp_ntz")
    rows = df.select(week_start("t").alias("d"), week_start_time("t").alias("ts")).collect()
    assert [r["d"] for r in rows] == [date(2020, 12, 28), date(2021, 1, 4)]
    assert [r["ts"] for r in rows] == [datetime(2020, 12, 28), datetime(2021, 1, 4)]
    assert first_monday_on_or_after(date(2021, 1, 1)) == date(2021, 1, 4)
    assert first_monday_on_or_after(date(2021, 1, 4)) == date(2021, 1, 4)


def test_scheduled_run_boundaries(spark):
    first = datetime(2021, 8, 1, 4)
    times = [datetime(2021, 8, 1, 0, 0), datetime(2021, 8, 1, 0, 0, 0, 1), datetime(2021, 8, 1, 4),
             datetime(2021, 8, 1, 4, 0, 0, 1), datetime(2021, 8, 20, 23, 0)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    runs = [r["r"] for r in df.select(scheduled_run("t", first, timedelta(hours=4)).alias("r")).collect()]
    assert runs == [datetime(2021, 8, 1, 0), datetime(2021, 8, 1, 4), datetime(2021, 8, 1, 4),
                    datetime(2021, 8, 1, 8), datetime(2021, 8, 21, 0)]


def test_day_range_is_inclusive_and_pushable(spark):
    df = spark.createDataFrame([(datetime(2021, 6, 30, 23, 59),), (datetime(2021, 7, 1),),
                                (datetime(2021, 1, 1),), (None,)], "t timestamp_ntz")
    kept = df.where(on_days("t", date(2021, 1, 1), date(2021, 6, 30))).count()
    assert kept == 2


def test_rule_columns(spark):
    df = spark.createDataFrame([(74, "failed", None), (77, None, 30005), (5, "delivered", 1), (None, None, None)],
                               "p int, status string, error_code int")
    rows = df.select(designation("p").alias("d"), delivery_failed().alias("f")).collect()
    assert [(r["d"], r["f"]) for r in rows] == [("GALA", True), ("OFAC", True), (None, False), (None, False)]
    assert df.select(F.lit(1)).count() == 4


def test_name_casing_of_letters_with_other_capitals(spark):
    names = spark.createDataFrame([("DİNÇER",), ("İnci",), ("mary-jane o'NEIL",)], "name string")
    once = proper_case("name")
    for row in names.select("name", once.alias("once"), proper_case(once).alias("twice"), proper_case(F.upper("name")).alias("upper"),
                            proper_case(F.lower("name")).alias("lower")).collect():
        assert row.once == row.twice == row.upper == row.lower


@pytest.mark.parametrize("name,expected", [("Groß", "Groß"), ("gROß-ßa", "Groß-ßa"), ("GROẞ", "Groß"), ("ŉa", "ŉa")])
def test_letters_without_a_single_capital_stay(spark, name, expected):
    assert spark.createDataFrame([(name,)], "name string").select(proper_case("name").alias("n")).first().n == expected
