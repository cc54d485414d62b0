"""Mass texts and what follows: who may get the next one, and the gifts that came in after one.

People are matched by phone number, because the texting service and the CRM have
no id in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supporter_analytics.functions.rules import delivery_failed, is_true
from supporter_analytics.plans.giving import valid_gifts
from supporter_analytics.plans.supporters import phone_number, text_list_contact_match
from supporter_analytics.sources.tables import read_table

CAMPAIGN = 4101
# A gift is credited to a text of the same day or of one of the six days before.
CREDIT_DAYS = 7


def next_broadcast_audience(members: DataFrame, texts: DataFrame, campaign: int = CAMPAIGN) -> DataFrame:
    """The phone numbers that may get the campaign's next mass text.

    All members with the number must be opted in, none may have written to opt out, and
    the latest text to any of them must have arrived. Texts are reduced to one row
    for each member before they meet the list.
    """
    sent = F.when(F.col("direction") == "outgoing", F.struct("sent_at", delivery_failed().alias("failed")))
    per_member = texts.where(F.col("campaign_id") == campaign).groupBy(F.col("member_id").alias("id")).agg(
        F.bool_or((F.col("direction") == "incoming") & is_true("is_opt_out")).alias("left"),
        # Of several texts at the latest time, a failed one counts.
        F.max(sent).alias("last"),
    )
    listed = members.where(F.col("campaign_id") == campaign).select("id", phone_number("phone_number").alias("phone"), is_true("opt_in").alias("joined"))
    per_number = listed.where("phone IS NOT NULL").join(per_member, "id", "left").groupBy("phone").agg(
        F.sort_array(F.collect_list("id")).alias("member_ids"),
        F.bool_and(F.col("joined") & ~is_true("left")).alias("willing"),
        F.max("last").alias("last"),
    )
    reached = ~F.coalesce(F.col("last.failed"), F.lit(False))
    return per_number.where(F.col("willing") & reached).select("phone", "member_ids", F.col("last.sent_at").alias("last_texted_at"))


def gifts_after_broadcasts(broadcasts: DataFrame, texts: DataFrame, members: DataFrame, contacts: DataFrame,
                           contributions: DataFrame) -> DataFrame:
    """Every broadcast with the contacts it reached and the gifts credited to it.

    A gift goes to the latest text that its donor got on that day or in the six days
    before; of texts at the same time, to the larger broadcast id. Each day's latest text is
    first spread over the days that it may be credited for. Gifts then meet at most one text by
    donor and day, instead of all texts of the week.
    """
    known = text_list_contact_match(members, contacts).where("vanid IS NOT NULL").select("member_id", "vanid")
    outgoing = texts.where((F.col("direction") == "outgoing") & F.col("broadcast_id").isNotNull()).select("member_id", "broadcast_id", "sent_at")
    reached = outgoing.join(broadcasts.select(F.col("id").alias("broadcast_id")), "broadcast_id", "left_semi").join(known, "member_id").groupBy(
        "broadcast_id", "vanid", F.to_date("sent_at").alias("day")
    ).agg(F.max("sent_at").alias("sent_at"))
    latest = reached.groupBy("vanid", "day").agg(F.max(F.struct("sent_at", "broadcast_id")).alias("text"))
    credited_days = F.explode(F.sequence(F.col("day"), F.date_add("day", CREDIT_DAYS - 1)))
    credit = latest.select("vanid", "text", credited_days.alias("day")).groupBy("vanid", "day").agg(F.max("text")["broadcast_id"].alias("broadcast_id"))
    gifts = valid_gifts(contributions).groupBy("vanid", F.to_date("datereceived").alias("day")).agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("amount")
    )
    by_donor = gifts.join(credit, ["vanid", "day"]).groupBy("broadcast_id", "vanid").agg(F.sum("gifts").alias("gifts"), F.sum("amount").alias("amount"))
    raised = by_donor.groupBy("broadcast_id").agg(F.count(F.lit(1)).alias("donors"), F.sum("gifts").alias("gifts"), F.sum("amount").alias("amount"))
    sizes = reached.select("broadcast_id", "vanid").distinct().groupBy("broadcast_id").agg(F.count(F.lit(1)).alias("matched_recipients"))
    named = broadcasts.select(F.col("id").alias("broadcast_id"), "name", "sent_at")
    whole = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return named.join(sizes, "broadcast_id", "left").join(raised, "broadcast_id", "left").select(
        "broadcast_id", "name", "sent_at", whole("matched_recipients"), whole("donors"), whole("gifts"),
        F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )


# ---------------------------------------------------------------- jobs

def run_next_broadcast_audience(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """The main campaign's phone numbers for its next mass text."""
    return next_broadcast_audience(read_table(spark, tables_dir, "text_members"), read_table(spark, tables_dir, "text_messages"), **settings)


def run_gifts_after_broadcasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gifts credited to each mass text within a week."""
    names = ("broadcasts", "text_messages", "text_members", "contacts", "contributions")
    return gifts_after_broadcasts(*[read_table(spark, tables_dir, name) for name in names])


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of the same results, over the input tables
# registered as views under their names. Tests compare the jobs with them.

_NUMBER = "regexp_extract(regexp_replace({column}, '[^0-9]', '', 'g'), '^1?([0-9]{{10}})$', 1)"

NEXT_BROADCAST_AUDIENCE_SQL = f"""
with numbers as (
  select *, {_NUMBER.format(column="phone_number")} as phone from text_members where campaign_id = 4101 and phone_number is not null
), texts as (
  select n.phone, t.* from numbers n join text_messages t on t.member_id = n.id and t.campaign_id = 4101
), last as (
  select phone, max(sent_at) as sent_at from texts where direction = 'outgoing' group by phone
)
select phone, list(id order by id) as member_ids, (select sent_at from last l where l.phone = n.phone) as last_texted_at
from numbers n
where phone <> ''
  and phone not in (select phone from texts where direction = 'incoming' and is_opt_out)
  and phone not in (
    select t.phone from texts t join last l on l.phone = t.phone and l.sent_at = t.sent_at
    where direction = 'outgoing' and (status in ('undelivered', 'failed') or error_code in (9, 17, 18, 345, 349, 350, 352, 21614, 30005)))
group by phone
having count(*) = count(case when opt_in then 1 end)
"""

GIFTS_AFTER_BROADCASTS_SQL = f"""
with owners as (
  select {_NUMBER.format(column="phone")} as phone, min(vanid) as vanid from contacts where phone is not null group by 1 having count(*) = 1
), texted as (
  select t.broadcast_id, o.vanid, t.sent_at
  from text_messages t join text_members m on m.id = t.member_id
  join owners o on o.phone <> '' and o.phone = {_NUMBER.format(column="m.phone_number")}
  where t.direction = 'outgoing' and t.broadcast_id in (select id from broadcasts)
), credited as (
  select g.vanid, g.amount, (
    select t.broadcast_id from texted t
    where t.vanid = g.vanid and t.sent_at::date between g.datereceived::date - 6 and g.datereceived::date
    order by t.sent_at desc, t.broadcast_id desc limit 1) as broadcast_id
  from contributions g where contributionstatusid = 6 and datecanceled is null
)
select b.id as broadcast_id, b.name, b.sent_at,
  (select count(distinct vanid) from texted t where t.broadcast_id = b.id) as matched_recipients,
  (select count(distinct vanid) from credited c where c.broadcast_id = b.id) as donors,
  (select count(*) from credited c where c.broadcast_id = b.id) as gifts,
  cast(coalesce((select sum(amount) from credited c where c.broadcast_id = b.id), 0) as decimal(28, 2)) as amount
from broadcasts b
"""
