"""Jobs across systems, the replayed donor summary and the report pack."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supporter_analytics import cli
from supporter_analytics.functions.dates import ntz
from supporter_analytics.plans import giving, relationships, supporters
from supporter_analytics.schemas import TABLES
from supporter_analytics.sources.tables import read_table

from compare import assert_same_rows, duck_for, rows_of_spark


@pytest.mark.parametrize("module,job", [
    (supporters, "supporter_activity"), (relationships, "relationship_error_log_summary"),
])
def test_matches_duckdb_statement(spark, sf_dir, odd_dir, duck, module, job):
    run, sql = getattr(module, f"run_{job}"), getattr(module, f"{job.upper()}_SQL")
    assert_same_rows(run(spark, sf_dir), duck, sql)
    assert_same_rows(run(spark, odd_dir), duck_for(odd_dir), sql, nonempty=False)


def test_phones_match_whatever_their_format(spark, sf_dir):
    # Made-up numbers for the test.
    written = ["(415) 555-0123", "+14155550123", "415.555.01 23", "24155550123", "5550123", "", None]
    found = spark.createDataFrame([(p,) for p in written], "p string").select(supporters.phone_number("p")).collect()
    assert [r[0] for r in found] == ["4155550123"] * 3 + [None] * 4

    def number(text):
        digits = re.sub("[^0-9]", "", text or "")
        digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
        return digits if len(digits) == 10 else None

    owners = {}
    for r in read_table(spark, sf_dir, "contacts").select("vanid", "phone").collect():
        owners.setdefault(number(r.phone), []).append(r.vanid)
    owners.pop(None, None)
    expected = Counter()
    for r in read_table(spark, sf_dir, "text_members").select("id", "phone_number").collect():
        own = owners.get(number(r.phone_number), [])
        expected[(r.id, number(r.phone_number), len(own), own[0] if len(own) == 1 else None)] += 1
    assert Counter(rows_of_spark(supporters.run_text_list_contact_match(spark, sf_dir))) == expected


def test_history_equals_the_summary_of_each_date(spark, sf_dir):
    gifts, contacts = read_table(spark, sf_dir, "contributions"), read_table(spark, sf_dir, "contacts")
    history = giving.donor_summary_history(gifts, contacts).collect()
    assert len(giving.HISTORY_DATES) == 12 and giving.HISTORY_DATES[-1] == datetime(2021, 9, 1)
    first = {}
    for r in sorted(history, key=lambda r: r.as_of):
        assert r.first_as_of == first.setdefault(r.vanid, r.as_of)
    for as_of in giving.HISTORY_DATES[::4] + giving.HISTORY_DATES[-1:]:
        alone = giving.donor_summary(gifts.where(F.col("datereceived") <= ntz(as_of)), contacts, as_of=as_of)
        replay = [tuple(r[c] for c in giving.SUMMARY_COLUMNS) for r in history if r.as_of == as_of]
        assert Counter(replay) == Counter(map(tuple, alone.collect()))


def test_history_shuffles_narrow_rows_and_lists_donors_only_while_they_reach_the_threshold(spark, monkeypatch):
    def gift(number, donor, when, amount, program=74):
        return (number, donor, when, Decimal(amount), program, giving.SETTLED, "Settled", None, None)

    gifts = spark.createDataFrame([
        gift(1, 1, datetime(2018, 12, 1), "250"),  # on a date itself
        gift(2, 2, datetime(2018, 12, 1, 0, 0, 1), "250", None),
        gift(3, 3, datetime(2019, 1, 5), "300"), gift(4, 3, datetime(2019, 7, 1), "-100"),  # corrected later
        gift(5, 3, datetime(2021, 2, 1), "100"), gift(6, 3, datetime(2021, 2, 1), "150", 73),
        gift(7, 4, datetime(2021, 9, 1, 1), "900"),
    ], TABLES["contributions"])
    stored = []
    monkeypatch.setattr(giving, "write_report", lambda df, path: stored.append(df) or df)
    history = giving.donor_summary_history(gifts, spark.createDataFrame([], TABLES["contacts"]))
    found = {}
    for r in history.collect():
        found.setdefault((r.vanid, r.first_as_of), {})[r.as_of] = (r.amount_2019_TOTAL, r.amount_2021_GALU, r.amount_2021_TOTAL)
    dates = giving.HISTORY_DATES
    assert found == {
        (1, dates[0]): {d: (None, None, None) for d in dates},
        (2, dates[1]): {d: (None, None, None) for d in dates[1:]},
        (3, dates[1]): {d: (300, None, None) for d in dates[1:3]} | {d: (200, 150, 250) for d in dates[9:]},
    }

    def widths(plan):
        own = [plan.output().size()] if plan.nodeName() in ("Exchange", "Sort", "HashAggregate") else []
        return own + [w for i in range(plan.children().size()) for w in widths(plan.children().apply(i))]

    shuffled = widths(stored[0]._jdf.queryExecution().executedPlan().executedPlan())
    assert len(shuffled) > 4 and max(shuffled) <= 7


def test_command_line_runs_two_weeks(spark, sf_dir, tmp_path):
    weeks = []
    for day in ("2021-03-10", "2021-05-12"):
        out = str(tmp_path / day)
        assert cli.main(["first_time_donors", sf_dir, "--set", f"as_of={day} 12:00:00", "--output", out]) == 0
        weeks.append({r.week for r in spark.read.parquet(out).select("week").collect()})
    assert weeks == [{datetime(2021, 3, 8)}, {datetime(2021, 5, 10)}]
