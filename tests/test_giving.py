from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supporter_analytics.plans import giving
from supporter_analytics.schemas import CONTACTS, CONTRIBUTIONS

from compare import assert_same_rows


def D(s):
    return datetime.fromisoformat(s)


ORACLES = [
    ("run_valid_gifts", "VALID_GIFTS_SQL"),
    ("run_valid_soft_credits", "VALID_SOFT_CREDITS_SQL"),
    ("run_gift_ledger", "GIFT_LEDGER_SQL"),
    ("run_donor_period_totals", "DONOR_PERIOD_TOTALS_SQL"),
    ("run_donor_most_recent_gift", "DONOR_MOST_RECENT_GIFT_SQL"),
    ("run_contact_proper_names", "CONTACT_PROPER_NAMES_SQL"),
    ("run_donor_latest_address", "DONOR_LATEST_ADDRESS_SQL"),
    ("run_donor_code_flags", "DONOR_CODE_FLAGS_SQL"),
    ("run_donor_tier", "DONOR_TIER_SQL"),
    ("run_donor_summary", "DONOR_SUMMARY_SQL"),
    ("run_donor_summary_as_written", "DONOR_SUMMARY_AS_WRITTEN_SQL"),
    ("run_gift_designations", "GIFT_DESIGNATIONS_SQL"),
    ("run_first_gift_per_donor", "FIRST_GIFT_PER_DONOR_SQL"),
    ("run_first_gift_since", "FIRST_GIFT_SINCE_SQL"),
    ("run_major_donor_cohort", "MAJOR_DONOR_COHORT_SQL"),
    ("run_first_time_donors", "FIRST_TIME_DONORS_SQL"),
    ("run_first_time_donors_backfill", "FIRST_TIME_DONORS_BACKFILL_SQL"),
    ("run_renewing_donors", "RENEWING_DONORS_SQL"),
    ("run_renewing_donors_backfill", "RENEWING_DONORS_BACKFILL_SQL"),
    ("run_lapsed_major_donors", "LAPSED_MAJOR_DONORS_SQL"),
    ("run_donor_retention_by_year", "DONOR_RETENTION_BY_YEAR_SQL"),
]


@pytest.mark.parametrize("job,sql", ORACLES)
def test_matches_duckdb_statement(spark, sf_dir, duck, job, sql):
    assert_same_rows(getattr(giving, job)(spark, sf_dir), duck, getattr(giving, sql))


def gift(gid, vanid, when, amount, program=74, status=6, canceled=None, credits=None):
    name = {6: "Settled", 1: "Pending"}.get(status, "Other")
    return (gid, vanid, D(when), Decimal(amount), program, status, name, canceled, credits)


# Contacts built below are made up for the tests: invented names, ids and tags.
def contact(vanid, first="ann", last="lee", org=None, addresses=None, codes=()):
    return (vanid, first, last, org, None, None, D("2015-01-01"), addresses,
            [(c, D("2019-01-01")) for c in codes])


def summary(spark, gifts, contacts, as_written=False):
    g = spark.createDataFrame(gifts, CONTRIBUTIONS)
    c = spark.createDataFrame(contacts, CONTACTS)
    fn = giving.donor_summary_as_written if as_written else giving.donor_summary
    return fn(g, c, as_of=D("2021-09-01")).collect()


def test_identical_gifts_merge_in_ledger(spark):
    rows = summary(spark, [gift(1, 10, "2020-03-01", "150"), gift(2, 10, "2020-03-01", "150")], [contact(10)])
    assert rows == []


def test_flags_multiply_only_as_written(spark):
    gifts = [gift(1, 10, "2020-03-01", "50"), gift(2, 10, "2020-04-01", "40"), gift(3, 10, "2020-05-01", "30")]
    people = [contact(10, codes=["FB Moderator", "2020 Deep Canvasser"])]
    assert summary(spark, gifts, people) == []
    written = summary(spark, gifts, people, as_written=True)
    assert len(written) == 2
    assert all(r["amount_2020_TOTAL"] == Decimal("360.00") for r in written)
    assert {(r["moderator_status"], r["dc_2020_status"]) for r in written} == {("Y", None), (None, "Y")}


def test_open_first_bucket_and_new_year_eve(spark):
    rows = summary(spark, [gift(1, 10, "2015-06-01", "250"), gift(2, 10, "2020-12-31 10:00:00", "900")],
                   [contact(10)])
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["amount_2017_and_2018_total"] == Decimal("250.00")
    assert r["amount_2020_TOTAL"] is None and r["amount_2021_TOTAL"] is None


def test_threshold_is_per_period_and_orgs_drop(spark):
    gifts = [gift(1, 10, "2019-03-01", "200"), gift(2, 10, "2020-03-01", "200"),
             gift(3, 11, "2020-03-01", "300"), gift(4, 12, "2020-03-01", "300")]
    people = [contact(10), contact(11, org="Acme")]
    rows = summary(spark, gifts, people)
    assert [r["vanid"] for r in rows] == [12]  # no contact row passes the name test


def test_tier_exact_priority_and_address(spark):
    addresses = [("Old", "NY", "1", D("2018-01-01")), ("Undated", "CA", "2", None), ("New", "WA", "3", D("2020-01-01"))]
    people = [contact(10, first="mary-jane", last="o'NEIL", addresses=addresses,
                      codes=["LC Past", "Ambassador Current", "lc current"])]
    rows = summary(spark, [gift(1, 10, "2021-03-01", "300")], people)
    assert rows[0]["donor_tier"] == "Ambassador Current"
    assert rows[0]["city"] == "Undated"
    assert (rows[0]["firstname"], rows[0]["lastname"]) == ("Mary-Jane", "O'Neil")


def test_first_time_donors_this_calendar_week(spark):
    gifts = [gift(1, 1, "2021-03-07", "10"), gift(2, 2, "2021-03-08", "10"), gift(3, 3, "2021-03-12", "10"),
             gift(4, 4, "2021-03-09", "10"), gift(5, 4, "2020-01-01", "10", status=1)]
    g = spark.createDataFrame(gifts, CONTRIBUTIONS)
    c = spark.createDataFrame([contact(2)], CONTACTS)
    out = giving.first_time_donors(g, c, as_of=D("2021-03-10 12:00")).collect()
    assert sorted(r["vanid"] for r in out) == [2, 3]


def test_renewal_in_january_is_not_this_week(spark):
    gifts = [gift(1, 1, "2020-05-01", "250"), gift(2, 1, "2021-01-05", "5"), gift(3, 1, "2021-03-09", "5"),
             gift(4, 2, "2020-05-01", "250"), gift(5, 2, "2021-03-09", "5")]
    g = spark.createDataFrame(gifts, CONTRIBUTIONS)
    c = spark.createDataFrame([], CONTACTS)
    out = giving.renewing_donors(g, c, as_of=D("2021-03-10 12:00")).collect()
    assert [r["vanid"] for r in out] == [2]


def test_proper_case_laws(spark):
    names = ["mary-jane", "O'NEIL", "  sam lee", "élan", None, "ÍSHLU d'arc-2b"]
    df = spark.createDataFrame([(i, n, n) for i, n in enumerate(names)], "vanid long, firstname string, lastname string")
    once = giving.contact_proper_names(df)
    out = {r["vanid"]: r["firstname"] for r in once.collect()}
    assert out[0] == "Mary-Jane" and out[1] == "O'Neil" and out[2] == "  Sam Lee" and out[3] == "Élan"
    assert out[4] is None and out[5] == "Íshlu D'Arc-2b"
    twice = {r["vanid"]: r["firstname"] for r in giving.contact_proper_names(once).collect()}
    assert twice == out


def test_lapsed_is_complement_of_renewals(spark, sf_dir):
    gifts = spark.read.parquet(f"{sf_dir}/contributions.parquet")
    contacts = spark.read.parquet(f"{sf_dir}/contacts.parquet")
    cohort = {r["vanid"] for r in giving.major_donor_cohort(gifts).collect()}
    renewed = {r["vanid"] for r in giving.renewing_donors_backfill(gifts, contacts).collect()}
    lapsed = {r["vanid"] for r in giving.lapsed_major_donors(gifts, contacts).collect()}
    assert lapsed and renewed
    assert lapsed | renewed == cohort and not lapsed & renewed


def test_retention_counts(spark):
    gifts = [gift(1, 1, "2019-03-01", "10"), gift(2, 1, "2020-03-01", "10"), gift(3, 2, "2020-05-01", "10"),
             gift(4, 1, "2020-06-01", "10"), gift(5, 3, "2019-01-01", "10"), gift(6, 3, "2021-01-01", "10")]
    ledger = giving.gift_ledger(spark.createDataFrame(gifts, CONTRIBUTIONS))
    rows = {r["year"]: r.asDict() for r in giving.donor_retention_by_year(ledger).collect()}
    assert rows[2019] == {"year": 2019, "donors": 2, "retained": 0, "new_donors": 2, "retention_rate": None}
    assert rows[2020] == {"year": 2020, "donors": 2, "retained": 1, "new_donors": 1, "retention_rate": 0.5}
    assert rows[2021] == {"year": 2021, "donors": 1, "retained": 0, "new_donors": 0, "retention_rate": 0.0}


def python_proper_case(text):
    """The casing rule written out in plain Python, one character at a time."""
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


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_proper_case_matches_plain_python(spark, folder):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "contacts.parquet")
    raw = spark.read.parquet(path).select("vanid", "firstname", "lastname")
    cased = {r["vanid"]: (r["firstname"], r["lastname"]) for r in giving.contact_proper_names(raw).collect()}
    for r in raw.collect():
        assert cased[r["vanid"]] == (python_proper_case(r["firstname"]), python_proper_case(r["lastname"]))


def test_backfill_week_equals_weekly_report(spark, sf_dir):
    from datetime import timedelta

    from supporter_analytics.functions.dates import ntz

    gifts = spark.read.parquet(f"{sf_dir}/contributions.parquet")
    contacts = spark.read.parquet(f"{sf_dir}/contacts.parquet")
    backfill = giving.first_time_donors_backfill(gifts, contacts).cache()
    weeks = [r["week"] for r in backfill.groupBy("week").count().orderBy(F.desc("count")).limit(3).collect()]
    for monday in weeks:
        report = giving.first_time_donors(gifts, contacts, as_of=monday + timedelta(days=3, hours=12))
        one_week = backfill.where(F.col("week") == ntz(monday))
        assert sorted(map(repr, report.collect())) == sorted(map(repr, one_week.collect()))
    backfill.unpersist()
