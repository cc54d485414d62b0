from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from supporter_analytics.plans import growth
from supporter_analytics.schemas import EMAIL_SUBSCRIPTIONS, TEXT_MEMBERS
from supporter_analytics.sources.tables import read_table

from compare import assert_same_rows, duck_for


def D(s):
    return datetime.fromisoformat(s)


def email_series(subscriptions, committee=5120):
    """The daily series counted row by row."""
    joined, left = Counter(), Counter()
    for own, created, unsubscribed, resubscribed in subscriptions:
        if own == committee:
            joined[created.date()] += 1
            if unsubscribed and not resubscribed:
                left[unsubscribed.date()] += 1
    size, series = 0, []
    for day in sorted(joined | left):
        size += joined[day] - left[day]
        series.append((day, joined[day], left[day], size))
    return series


def sms_series(members, campaign=4101, group=None):
    """Opt-ins, opt-outs and net change of each day, counted row by row."""
    joined, left = Counter(), Counter()
    for own, created, opt_in, opted_out, updated, groups in members:
        if own == campaign and (group is None or group in (groups or [])):
            joined[created.date()] += 1
            if opt_in is False:
                day = opted_out or updated
                left[day and day.date()] += 1
    return {day: (joined[day], left[day], joined[day] - left[day]) for day in joined | left}


MEMBERS = "select campaign_id, created_at, opt_in, opt_out_date, updated_at, group_ids from text_members"


def by_day(df):
    rows = df.collect()
    assert len({r["date"] for r in rows}) == len(rows)
    return {r["date"]: (r["opt_ins"], r["opt_outs"], r["list_size"]) for r in rows}


def test_email_growth_by_day(spark, sf_dir, duck):
    df = growth.run_email_list_growth(spark, sf_dir)
    rows = duck.sql("select committeeid, datecreated, dateunsubscribed, dateresubscribed from email_subscriptions").fetchall()
    assert [tuple(r) for r in df.collect()] == email_series(rows)
    dates = [r["date"] for r in df.collect()]
    assert dates == sorted(dates)


def test_email_growth_of_every_committee(spark, sf_dir, duck):
    rows = duck.sql("select committeeid, datecreated, dateunsubscribed, dateresubscribed from email_subscriptions").fetchall()
    expected = [(committee, *day) for committee in {r[0] for r in rows} for day in email_series(rows, committee)]
    found = growth.run_email_list_growth_by_committee(spark, sf_dir).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_standing_unsubscribes_equal_last_list_size(spark, sf_dir, duck):
    standing = growth.run_email_standing_unsubscribes(spark, sf_dir)
    assert_same_rows(standing, duck, growth.EMAIL_STANDING_UNSUBSCRIBES_SQL)
    series = growth.run_email_list_growth_by_committee(spark, sf_dir)
    last = {r["committeeid"]: r["total_list_size"] for r in
            series.groupBy("committeeid").agg(F.max_by("total_list_size", "date").alias("total_list_size")).collect()}
    for row in standing.collect():
        assert last[row["committeeid"]] == row["list_size"]


def test_resubscribe_erases_unsubscribe(spark):
    # three subscribe on day 1; two leave on day 2 and one of them returns
    rows = [
        (1, 1, None, 5120, D("2021-03-01 09:00"), None, None),
        (2, 2, None, 5120, D("2021-03-01 10:00"), D("2021-03-02 08:00"), None),
        (3, 3, None, 5120, D("2021-03-01 11:00"), D("2021-03-02 09:00"), D("2021-03-05 00:00")),
        (4, 4, None, 999, D("2021-03-01 11:00"), D("2021-03-02 09:00"), None),
    ]
    df = spark.createDataFrame(rows, EMAIL_SUBSCRIPTIONS)
    out = [tuple(r) for r in growth.email_list_growth(df).orderBy("date").collect()]
    assert [(r[1], r[2], r[3]) for r in out] == [(3, 0, 3), (0, 1, 2)]


def test_sms_growth_by_day(spark, sf_dir, duck):
    df = growth.run_sms_list_growth(spark, sf_dir)
    assert by_day(df) == sms_series(duck.sql(MEMBERS).fetchall())
    for r in df.collect():
        assert (r["opted_in_date"], r["opted_in"]) == ((r["date"], r["opt_ins"]) if r["opt_ins"] else (None, None))
        assert (r["opt_out_date"], r["opted_out"]) == ((r["date"], r["opt_outs"]) if r["opt_outs"] else (None, None))


def test_sms_variants_match_sql(spark, sf_dir, duck):
    members, size = duck.sql(MEMBERS).fetchall(), 0
    assert by_day(growth.run_sms_list_growth_by_segment(spark, sf_dir)) == sms_series(members, group=11)
    running = {r["date"]: r["running_size"] for r in growth.run_sms_list_running_size(spark, sf_dir).collect()}
    for day, (_, _, change) in sorted((d, x) for d, x in sms_series(members).items() if d):
        size += change
        assert running.pop(day) == size
    assert not running
    every = growth.run_sms_list_growth_by_campaign(spark, sf_dir).collect()
    assert Counter(map(tuple, every)) == Counter(
        (campaign, day, *counts) for campaign in {m[0] for m in members} for day, counts in sms_series(members, campaign).items()
    )


def test_sms_daily_net_change_and_undated_opt_outs(spark):
    # three members join on day 1; one opts out on day 2; one opted out with no dates
    rows = [
        (1, 4101, "1", D("2021-01-01 09:00"), True, None, D("2021-01-01 09:00"), [11]),
        (2, 4101, "2", D("2021-01-01 10:00"), True, None, D("2021-01-01 10:00"), None),
        (3, 4101, "3", D("2021-01-01 11:00"), False, D("2021-01-02 12:00"), D("2021-01-02 12:00"), []),
        (4, 4101, "4", D("2021-01-03 11:00"), False, None, None, [11]),
        (5, 4101, "5", D("2021-01-03 12:00"), None, D("2020-01-01 00:00"), None, [11]),
    ]
    df = spark.createDataFrame(rows, TEXT_MEMBERS)
    out = {r["date"]: r for r in growth.sms_list_growth(df).collect()}
    assert out[D("2021-01-01").date()]["list_size"] == 3
    assert out[D("2021-01-02").date()]["list_size"] == -1
    assert out[D("2021-01-02").date()]["opted_in"] is None
    assert out[None]["opted_out"] == 1 and out[None]["opt_out_date"] is None
    running = growth.sms_list_running_size(df).orderBy("date").collect()
    assert [r["running_size"] for r in running] == [3, 2, 4]
    seg = {r["date"]: r for r in growth.sms_list_growth_by_segment(df).collect()}
    assert set(seg) == {D("2021-01-01").date(), D("2021-01-03").date(), None}


@pytest.mark.parametrize("table", ["email_subscriptions", "text_members"])
def test_odd_tables_run(spark, odd_dir, table):
    con = duck_for(odd_dir)
    if table == "email_subscriptions":
        rows = con.sql("select committeeid, datecreated, dateunsubscribed, dateresubscribed from email_subscriptions").fetchall()
        found = growth.email_list_growth(read_table(spark, odd_dir, table)).orderBy("date").collect()
        assert [tuple(r) for r in found] == email_series(rows)
    else:
        assert by_day(growth.sms_list_growth(read_table(spark, odd_dir, table))) == sms_series(con.sql(MEMBERS).fetchall())
