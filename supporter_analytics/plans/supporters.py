"""Supporters across systems: one activity profile per contact, which contact a
text-list member is, and which contacts may be one person.

Each activity is reduced to one row per contact before it is joined, so the
activities never multiply each other's rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supporter_analytics.functions.rules import standing_unsubscribe
from supporter_analytics.operators.components import connected_components
from supporter_analytics.operators.joins import split_join
from supporter_analytics.plans.attendance import completed_entries
from supporter_analytics.plans.giving import gift_ledger
from supporter_analytics.session import new_run_dir
from supporter_analytics.sources.sinks import write_report
from supporter_analytics.sources.tables import read_table


def _giving(contributions: DataFrame) -> DataFrame:
    return gift_ledger(contributions).groupBy("vanid").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum("amount").alias("given"),
        F.max("datereceived").alias("last_gift_at"),
    )


def _attendance(signups: DataFrame, events: DataFrame) -> DataFrame:
    attended = signups.where(F.col("datesuppressed").isNull()).select(
        "vanid", "eventid", F.size(completed_entries()).alias("entries")
    ).where("entries > 0")
    live = events.where(F.col("datesuppressed").isNull()).select("eventid", "dateoffsetbegin")
    return attended.join(live, "eventid").groupBy("vanid").agg(
        F.sum("entries").cast("long").alias("attendances"),
        F.max("dateoffsetbegin").alias("last_attended_at"),
    )


def supporter_activity(contacts: DataFrame, contributions: DataFrame, signups: DataFrame, events: DataFrame,
                       subscriptions: DataFrame) -> DataFrame:
    """Giving, attendance and e-mail list membership of every contact, active or not.

    Gifts come from the ledger. Every completed entry of a live signup to a
    live event is an attendance, in any committee. A contact is on the e-mail
    list with at least one subscription that it has not left.
    """
    mailed = subscriptions.groupBy("vanid").agg(F.bool_or(~standing_unsubscribe()).alias("on_email_list"))
    joined = contacts.select("vanid")
    for activity in (_giving(contributions), _attendance(signups, events), mailed):
        joined = joined.join(activity, "vanid", "left")
    return joined.select(
        "vanid",
        F.coalesce("gifts", F.lit(0)).cast("long").alias("gifts"),
        F.coalesce("given", F.lit(0)).cast("decimal(28,2)").alias("given"),
        "last_gift_at",
        F.coalesce("attendances", F.lit(0)).cast("long").alias("attendances"),
        "last_attended_at",
        F.coalesce("on_email_list", F.lit(False)).alias("on_email_list"),
    )


def phone_number(col: Column | str) -> Column:
    """The ten digits of a phone, without punctuation and a leading 1; NULL for anything else."""
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.nullif(F.regexp_extract(digits, "^1?([0-9]{10})$", 1), F.lit(""))


def text_list_contact_match(members: DataFrame, contacts: DataFrame) -> DataFrame:
    """The contact with each text-list member's phone number.

    ``contacts`` counts those that share the number. ``vanid`` is given only
    when there is exactly one; an ambiguous number names nobody.
    """
    owners = contacts.select(phone_number("phone").alias("phone"), "vanid").where("phone IS NOT NULL").groupBy("phone").agg(
        F.count(F.lit(1)).alias("contacts"), F.min("vanid").alias("vanid")
    )
    listed = members.select(F.col("id").alias("member_id"), phone_number("phone_number").alias("phone"))
    return split_join(listed, owners, "phone", spread_by=["member_id"]).select(
        "member_id", "phone",
        F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"),
        F.when(F.col("contacts") == 1, F.col("vanid")).alias("vanid"),
    )


def email_address(col: Column | str) -> Column:
    """An e-mail address without outer spaces, A to Z in lower case; NULL without an at sign."""
    address = F.translate(F.trim(col), ascii_uppercase, ascii_lowercase)
    return F.when(F.contains(address, F.lit("@")), address)


def contact_duplicates(contacts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Contacts that share a phone number or an e-mail address, directly or through others.

    One row per contact in a group of two or more; the group is named by its
    smallest ``vanid``. Each number or address links its contacts to the
    smallest of them, so a number that very many contacts share costs one link
    for each, not one for each pair.
    """
    spark = contacts.sparkSession
    known = contacts.select("vanid").distinct()
    phones = contacts.select("vanid", phone_number("phone").alias("reached_at"))
    emails = subscriptions.select("vanid", email_address("email").alias("reached_at")).join(known, "vanid", "left_semi")
    reached = phones.union(emails).where("reached_at IS NOT NULL").distinct()
    shared = reached.groupBy("reached_at").agg(F.min("vanid").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = write_report(shared, new_run_dir(spark, "shared_addresses"))
    links = split_join(reached, shared, "reached_at", "inner", spread_by=["vanid"], weight="n")
    groups = connected_components(links.select(F.col("vanid").alias("a"), "b")).withColumnRenamed("component_id", "group_id")
    sizes = write_report(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), new_run_dir(spark, "group_sizes"))
    return split_join(groups, sizes, "group_id", "inner", spread_by=["id"], weight="group_size").select(
        F.col("id").alias("vanid"), "group_id", "group_size"
    )


# ---------------------------------------------------------------- jobs

def run_supporter_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Giving, attendance and e-mail list membership of every contact."""
    names = ("contacts", "contributions", "event_signups", "org_events", "email_subscriptions")
    return supporter_activity(*[read_table(spark, tables_dir, name) for name in names])


def run_text_list_contact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text-list member with the contact that has the same phone number."""
    return text_list_contact_match(read_table(spark, tables_dir, "text_members"), read_table(spark, tables_dir, "contacts"))


def run_contact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of contacts that may be one person, for staff to review and merge."""
    return contact_duplicates(read_table(spark, tables_dir, "contacts"), read_table(spark, tables_dir, "email_subscriptions"))


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of the same results, over the input tables
# registered as views under their names. Tests compare the jobs with them.

SUPPORTER_ACTIVITY_SQL = """
with parents as (
  select * from contributions where contributionstatusid = 6 and datecanceled is null
), credits as (select datereceived, financialprogramid, unnest(soft_credits) as c from parents),
ledger as (
  select vanid, datereceived, amount, financialprogramid from parents
  union
  select c.attributedvanid, datereceived, c.amountattributed, financialprogramid from credits
  where c is not null and c.datesuppressed is null
), entries as (
  select vanid, eventid, unnest(statuses) as s from event_signups where datesuppressed is null
)
select c.vanid,
  (select count(*) from ledger l where l.vanid = c.vanid) as gifts,
  cast(coalesce((select sum(amount) from ledger l where l.vanid = c.vanid), 0) as decimal(28, 2)) as given,
  (select max(datereceived) from ledger l where l.vanid = c.vanid) as last_gift_at,
  (select count(*) from entries n join org_events e on e.eventid = n.eventid
   where n.vanid = c.vanid and n.s.eventstatusname = 'Completed' and e.datesuppressed is null) as attendances,
  (select max(e.dateoffsetbegin) from entries n join org_events e on e.eventid = n.eventid
   where n.vanid = c.vanid and n.s.eventstatusname = 'Completed' and e.datesuppressed is null) as last_attended_at,
  exists (select 1 from email_subscriptions m
   where m.vanid = c.vanid and (m.dateunsubscribed is null or m.dateresubscribed is not null)) as on_email_list
from contacts c
"""
