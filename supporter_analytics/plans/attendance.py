"""Event attendance: completed signups per week and role.

A row is a ``Completed`` entry in a signup's status history (a signup with
two such entries counts twice), for live signups starting on or after a
floor date, at live events of the committee held on the chosen days. The
date range applies to the event's start; the floor applies to the signup's.

The weekly counts are pre-aggregated per event before the join with the
events table: each task reduces its signups to one partial row per event,
so an event holding a third of all signups costs nothing extra, and the
join sees one row per event instead of one per signup.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supporter_analytics.functions.dates import ntz, on_days, week_start
from supporter_analytics.session import new_run_dir
from supporter_analytics.sources.sinks import write_report
from supporter_analytics.sources.tables import read_table

COMMITTEE = "Main Committee"
FIRST_DAY = date(2020, 12, 15)
LAST_DAY = date(2021, 6, 30)
SIGNUPS_SINCE = datetime(2021, 1, 1)
COMPLETED = "Completed"

# Output column -> role name counted in it (exact match).
ROLE_COLUMNS = {"one_on_one": "1:1 Attendee", "event_attendee": "Attendee"}


def _live_signups(signups: DataFrame, since) -> DataFrame:
    return signups.where(F.col("datesuppressed").isNull() & (F.col("datetimeoffsetbegin") >= ntz(since)))


def completed_entries() -> Column:
    return F.filter(F.coalesce(F.col("statuses"), F.array()),
                    lambda s: s.isNotNull() & (s["eventstatusname"] == F.lit(COMPLETED)))


def _live_events(events: DataFrame, committee: str | None, first_day, last_day) -> DataFrame:
    chosen = events.where(F.col("datesuppressed").isNull() & on_days("dateoffsetbegin", first_day, last_day))
    if committee is not None:
        chosen = chosen.where(F.col("committeename") == committee)
    return chosen.select("eventid", "dateoffsetbegin", "committeename")


def completed_signups(signups: DataFrame, events: DataFrame, committee: str = COMMITTEE,
                      first_day=FIRST_DAY, last_day=LAST_DAY, since=SIGNUPS_SINCE) -> DataFrame:
    """One row per completed status entry of a live signup to a live event of the committee."""
    entries = _live_signups(signups, since).select(
        "eventsignupid", "eventid", "vanid", "eventrolename", F.explode(completed_entries()).alias("_s")
    ).drop("_s")
    live = _live_events(events, committee, first_day, last_day).drop("committeename")
    return entries.join(live, "eventid").select(
        "eventsignupid", "eventid", "vanid", "eventrolename", "dateoffsetbegin",
        week_start("dateoffsetbegin").alias("week"),
    )


def _per_event_counts(signups: DataFrame, since) -> DataFrame:
    completed = F.size(completed_entries())
    counted = {
        col: F.sum(F.when((F.col("eventrolename") == role) & F.col("vanid").isNotNull(), completed).otherwise(0))
        for col, role in ROLE_COLUMNS.items()
    }
    return (
        _live_signups(signups, since)
        .where(completed > 0)
        .groupBy("eventid")
        .agg(*[expr.cast("long").alias(col) for col, expr in counted.items()])
    )


def _weekly(signups: DataFrame, events: DataFrame, committee: str | None, first_day, last_day, since,
            keys: tuple[str, ...]) -> DataFrame:
    per_event = _per_event_counts(signups, since)
    live = _live_events(events, committee, first_day, last_day)
    joined = per_event.join(live, "eventid").withColumn("week", week_start("dateoffsetbegin"))
    return joined.groupBy(*keys, "week").agg(
        *[F.sum(col).cast("long").alias(col) for col in ROLE_COLUMNS]
    )


def weekly_event_attendance(signups: DataFrame, events: DataFrame, committee: str = COMMITTEE,
                            first_day=FIRST_DAY, last_day=LAST_DAY, since=SIGNUPS_SINCE) -> DataFrame:
    """Completed attendances per week for the one-on-one and attendee roles.

    A week with completed entries of other roles only shows 0 and 0.
    """
    return _weekly(signups, events, committee, first_day, last_day, since, ())


def weekly_event_attendance_by_committee(signups: DataFrame, events: DataFrame, first_day=FIRST_DAY,
                                         last_day=LAST_DAY, since=SIGNUPS_SINCE) -> DataFrame:
    """Weekly completed attendances by role for every committee name as stored."""
    return _weekly(signups, events, None, first_day, last_day, since, ("committeename",))


# ---------------------------------------------------------------- jobs

def _inputs(spark, d):
    return read_table(spark, d, "event_signups"), read_table(spark, d, "org_events")


def run_weekly_event_attendance(spark: SparkSession, tables_dir: str, output: str | None = None, **settings) -> DataFrame:
    """Write the committee's weekly attendance series sorted by week and return it."""
    report = weekly_event_attendance(*_inputs(spark, tables_dir), **settings)
    return write_report(report, output or new_run_dir(spark, "weekly_event_attendance"), ["week"])


def run_completed_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed status entries of the main committee's live signups and events, with role and week."""
    return completed_signups(*_inputs(spark, tables_dir))


def run_weekly_event_attendance_by_committee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly completed attendances by role for every committee name as stored."""
    return weekly_event_attendance_by_committee(*_inputs(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of the same results, over the input tables
# registered as views under their names. Tests compare the jobs with them.

_ROWS_SQL = """
with st as (
  select s.eventsignupid, s.eventid, s.vanid, s.eventrolename, unnest(s.statuses) as st
  from event_signups s
  where s.datesuppressed is null and s.datetimeoffsetbegin >= timestamp '2021-01-01'
), rows as (
  select st.eventsignupid, st.eventid, st.vanid, st.eventrolename, e.dateoffsetbegin, e.committeename,
    cast(date_trunc('week', cast(e.dateoffsetbegin as date)) as date) as week
  from st join org_events e on e.eventid = st.eventid
  where st.st.eventstatusname = 'Completed' and e.datesuppressed is null
    and e.dateoffsetbegin >= timestamp '2020-12-15' and e.dateoffsetbegin < timestamp '2021-07-01'
)"""

COMPLETED_SIGNUPS_SQL = f"""{_ROWS_SQL}
select eventsignupid, eventid, vanid, eventrolename, dateoffsetbegin, week from rows
where committeename = 'Main Committee'
"""

_COUNTS = """
  count(case when eventrolename = '1:1 Attendee' then vanid end) as one_on_one,
  count(case when eventrolename = 'Attendee' then vanid end) as event_attendee"""

WEEKLY_EVENT_ATTENDANCE_SQL = f"""{_ROWS_SQL}
select week, {_COUNTS} from rows where committeename = 'Main Committee' group by week order by week
"""

WEEKLY_EVENT_ATTENDANCE_BY_COMMITTEE_SQL = f"""{_ROWS_SQL}
select committeename, week, {_COUNTS} from rows group by committeename, week
"""
