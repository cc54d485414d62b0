"""List growth: daily e-mail and text-list joins and leaves.

E-mail: a subscription counts on the day it was created; a standing
unsubscribe (unsubscribed and not resubscribed) counts on the day it left.
A later resubscribe removes the unsubscribe from its day, so past rows of a
report change between runs: it is a full recomputation, not an append.

Text list: every member is an opt-in on the day it was created, whatever its
state now; a member now opted out is an opt-out on its opt-out day, or on
its last update day when that is missing. ``list_size`` in the daily text
report is that day's net change, not a size; ``sms_list_running_size`` adds
the running size.

Each series is counted in one pass over the table (see
``operators.series``); the per-committee and per-campaign variants group by
the scope column instead of filtering, so every scope is computed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supporter_analytics.functions.dates import day_of
from supporter_analytics.functions.rules import standing_unsubscribe
from supporter_analytics.operators.series import running_total, two_series_counts
from supporter_analytics.session import new_run_dir
from supporter_analytics.sources.sinks import write_report
from supporter_analytics.sources.tables import read_table

MAIN_COMMITTEE = 5120
MAIN_CAMPAIGN = 4101
SEGMENT_GROUP = 11


# ---------------------------------------------------------------- e-mail

def _email_daily(subscriptions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return two_series_counts(
        subscriptions,
        first_day=day_of("datecreated"),
        second_day=day_of("dateunsubscribed"),
        in_second=standing_unsubscribe(),
        keys=keys,
        first="subscribers",
        second="unsubscribers",
    )


def email_list_growth(subscriptions: DataFrame, committee: int = MAIN_COMMITTEE) -> DataFrame:
    """Daily subscribes, standing unsubscribes and running list size of one committee."""
    daily = _email_daily(subscriptions.where(F.col("committeeid") == committee), ())
    return running_total(
        daily, F.col("subscribers") - F.col("unsubscribers"), "date", "total_list_size"
    ).select("date", "subscribers", "unsubscribers", "total_list_size")


def email_list_growth_by_committee(subscriptions: DataFrame) -> DataFrame:
    """The daily e-mail growth series of every committee at once."""
    daily = _email_daily(subscriptions, ("committeeid",))
    return running_total(
        daily, F.col("subscribers") - F.col("unsubscribers"), "date", "total_list_size",
        partition=("committeeid",),
    ).select("committeeid", "date", "subscribers", "unsubscribers", "total_list_size")


def email_standing_unsubscribes(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions, standing unsubscribes and current list size per committee."""
    return subscriptions.groupBy("committeeid").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(standing_unsubscribe()).alias("standing_unsubscribes"),
    ).withColumn("list_size", F.col("subscriptions") - F.col("standing_unsubscribes"))


# ---------------------------------------------------------------- text list

def _opted_out() -> F.Column:
    # opt_in NULL is not an opt-out
    return F.col("opt_in") == F.lit(False)


def _opt_out_day() -> F.Column:
    return F.coalesce(day_of("opt_out_date"), day_of("updated_at"))


def _sms_daily(members: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return two_series_counts(
        members,
        first_day=day_of("created_at"),
        second_day=_opt_out_day(),
        in_second=_opted_out(),
        keys=keys,
        first="opt_ins",
        second="opt_outs",
    )


def in_segment(members: DataFrame, group_id: int) -> DataFrame:
    """Members whose ``group_ids`` contain ``group_id`` (NULL or empty lists are out)."""
    return members.where(F.coalesce(F.array_contains("group_ids", F.lit(group_id).cast("long")), F.lit(False)))


def sms_list_growth(members: DataFrame, campaign: int = MAIN_CAMPAIGN) -> DataFrame:
    """Daily opt-ins, opt-outs and net change of one campaign.

    Keeps the shape of a full outer join of the two series: ``opt_out_date``,
    ``opted_out``, ``opted_in_date`` and ``opted_in`` are NULL where a series
    has no row; opt-outs with no date at all form one row with a NULL date.
    """
    daily = _sms_daily(members.where(F.col("campaign_id") == campaign), ())
    has_in = F.col("opt_ins") > 0
    has_out = F.col("opt_outs") > 0
    return daily.select(
        F.when(has_out, F.col("date")).alias("opt_out_date"),
        F.when(has_out, F.col("opt_outs")).alias("opted_out"),
        F.when(has_in, F.col("date")).alias("opted_in_date"),
        F.when(has_in, F.col("opt_ins")).alias("opted_in"),
        "opt_ins",
        "opt_outs",
        "date",
        (F.col("opt_ins") - F.col("opt_outs")).alias("list_size"),
    )


def sms_list_growth_by_segment(members: DataFrame, campaign: int = MAIN_CAMPAIGN,
                               group_id: int = SEGMENT_GROUP) -> DataFrame:
    """The daily text-list report restricted to one member segment."""
    return sms_list_growth(in_segment(members, group_id), campaign)


def sms_list_running_size(members: DataFrame, campaign: int = MAIN_CAMPAIGN) -> DataFrame:
    """Daily change with the running list size; opt-outs without a date count nowhere."""
    daily = _sms_daily(members.where(F.col("campaign_id") == campaign), ()).where(F.col("date").isNotNull())
    daily = daily.withColumn("list_size", F.col("opt_ins") - F.col("opt_outs"))
    return running_total(daily, F.col("list_size"), "date", "running_size").select(
        "date", "opt_ins", "opt_outs", "list_size", "running_size"
    )


def sms_list_growth_by_campaign(members: DataFrame) -> DataFrame:
    """Daily opt-ins, opt-outs and net change of every campaign at once."""
    daily = _sms_daily(members, ("campaign_id",))
    return daily.select(
        "campaign_id", "date", "opt_ins", "opt_outs",
        (F.col("opt_ins") - F.col("opt_outs")).alias("list_size"),
    )


# ---------------------------------------------------------------- jobs

def run_email_list_growth(spark: SparkSession, tables_dir: str, output: str | None = None, **settings) -> DataFrame:
    """Write the main committee's daily e-mail series, sorted by date, and return it."""
    report = email_list_growth(read_table(spark, tables_dir, "email_subscriptions"), **settings)
    return write_report(report, output or new_run_dir(spark, "email_list_growth"), ["date"])


def run_email_list_growth_by_committee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily e-mail list growth and running size of every committee."""
    return email_list_growth_by_committee(read_table(spark, tables_dir, "email_subscriptions"))


def run_email_standing_unsubscribes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions, standing unsubscribes and list size per committee."""
    return email_standing_unsubscribes(read_table(spark, tables_dir, "email_subscriptions"))


def run_sms_list_growth(spark: SparkSession, tables_dir: str, output: str | None = None, **settings) -> DataFrame:
    """Write the main campaign's daily text-list series, sorted by date, and return it."""
    report = sms_list_growth(read_table(spark, tables_dir, "text_members"), **settings)
    return write_report(report, output or new_run_dir(spark, "sms_list_growth"),
                        [F.col("date").asc_nulls_last()])


def run_sms_list_running_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main campaign's daily text-list change with its running size."""
    return sms_list_running_size(read_table(spark, tables_dir, "text_members"))


def run_sms_list_growth_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main campaign's daily text-list series for members of segment 11."""
    return sms_list_growth_by_segment(read_table(spark, tables_dir, "text_members"))


def run_sms_list_growth_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily text-list opt-ins, opt-outs and net change of every campaign."""
    return sms_list_growth_by_campaign(read_table(spark, tables_dir, "text_members"))


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of the same results, over the input tables
# registered as views under their names. Tests compare the jobs with them.

EMAIL_STANDING_UNSUBSCRIBES_SQL = """
select committeeid, cast(count(*) as bigint) as subscriptions,
  cast(count(case when dateunsubscribed is not null and dateresubscribed is null then 1 end) as bigint)
    as standing_unsubscribes,
  cast(count(*) - count(case when dateunsubscribed is not null and dateresubscribed is null then 1 end) as bigint)
    as list_size
from email_subscriptions group by committeeid
"""
