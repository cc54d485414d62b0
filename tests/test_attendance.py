from datetime import datetime

import pytest

from supporter_analytics.plans import attendance
from supporter_analytics.schemas import EVENT_SIGNUPS, ORG_EVENTS
from supporter_analytics.sources.tables import read_table

from compare import assert_same_rows, duck_for


def D(s):
    return datetime.fromisoformat(s)


@pytest.mark.parametrize("job,sql", [
    ("run_weekly_event_attendance", "WEEKLY_EVENT_ATTENDANCE_SQL"),
    ("run_completed_signups", "COMPLETED_SIGNUPS_SQL"),
    ("run_weekly_event_attendance_by_committee", "WEEKLY_EVENT_ATTENDANCE_BY_COMMITTEE_SQL"),
])
def test_matches_duckdb_statement(spark, sf_dir, duck, job, sql):
    assert_same_rows(getattr(attendance, job)(spark, sf_dir), duck, getattr(attendance, sql))


def test_odd_tables(spark, odd_dir):
    df = attendance.weekly_event_attendance(read_table(spark, odd_dir, "event_signups"),
                                            read_table(spark, odd_dir, "org_events"))
    assert_same_rows(df, duck_for(odd_dir), attendance.WEEKLY_EVENT_ATTENDANCE_SQL, nonempty=False)


def test_sorted_by_week(spark, sf_dir):
    weeks = [r["week"] for r in attendance.run_weekly_event_attendance(spark, sf_dir).collect()]
    assert weeks == sorted(weeks)


def test_status_rows_not_people(spark):
    done = ("Completed", D("2021-02-01"))
    signups = spark.createDataFrame([
        (1, 10, 100, "Attendee", D("2021-02-01"), None, [done, done]),
        (2, 10, None, "1:1 Attendee", D("2021-02-01"), None, [done]),
        (3, 11, 101, "Host", D("2021-02-01"), None, [done, ("completed", None)]),
        (4, 10, 102, "Attendee", D("2020-12-20"), None, [done]),
    ], EVENT_SIGNUPS)
    events = spark.createDataFrame([
        (10, "a", D("2021-02-03 18:00"), "Main Committee", None),
        (11, "b", D("2021-02-10 18:00"), "Main Committee", None),
    ], ORG_EVENTS)
    rows = {r["week"].isoformat(): (r["one_on_one"], r["event_attendee"])
            for r in attendance.weekly_event_attendance(signups, events).collect()}
    assert rows == {"2021-02-01": (0, 2), "2021-02-08": (0, 0)}
