"""Welcome feed: turn new, opted-in contacts into texting-service members.

A batch run looks at contacts changed in a trailing window before ``as_of``
(leaving out the job's own changes), keeps those created on ``as_of``'s day
with SMS opt-in status 1, and emits one payload per kept change: phone,
campaign, names (``Friend`` when missing), ``opt_in`` and one group. The
contact id travels beside the payload, not in it.

Creation dates come from an export as text and are parsed strictly
(``yyyy-MM-dd``); rows that do not parse are counted and can be quarantined.

Besides the single run, the module replays a whole schedule of runs at once
(each change maps to the one run whose window holds it, a computed key
rather than a join with a run calendar), finds contacts no scheduled run
would ever welcome, keeps a sent log so a contact is welcomed once, and
sends payloads through a caller's client while recording each answer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from supporter_analytics.functions.dates import (
    in_trailing_window,
    ntz,
    scheduled_run,
    strict_iso_date,
    to_datetime,
)
from supporter_analytics.functions.text import or_friend
from supporter_analytics.operators.outcomes import apply_with_outcome, store_outcomes
from supporter_analytics.operators.ranking import earliest_per_key
from supporter_analytics.session import new_run_dir
from supporter_analytics.sources.sinks import (
    append_log,
    latest_version,
    nothing_stored,
    publish_version,
    read_version,
    write_report,
)
from supporter_analytics.sources.tables import read_table

AS_OF = datetime(2021, 8, 20, 16)
LOOKBACK = timedelta(hours=4)
CAMPAIGN = "4101"
GROUP = "EA API Member"
OPTED_IN = 1.0
SCHEDULE_FIRST = datetime(2021, 8, 1, 4)
SCHEDULE_LAST = datetime(2021, 9, 1, 0)

PAYLOAD_FIELDS = ["phone_number", "campaign_id", "first_name", "last_name", "opt_in", "groups"]


# ---------------------------------------------------------------- selection

def changes_window(changes: DataFrame, as_of=AS_OF, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Changes in ``(as_of - lookback, as_of]`` not made by the job itself."""
    return changes.where(in_trailing_window("changed_at", as_of, lookback) & ~F.col("changed_by_self"))


def created_on(day: Column) -> Column:
    return strict_iso_date("DateCreated") == day


def opted_in() -> Column:
    return F.col("PhoneOptInStatus") == F.lit(OPTED_IN)


def new_opt_ins(changes: DataFrame, as_of=AS_OF) -> DataFrame:
    """Contacts created on ``as_of``'s day (strict date) with opt-in status 1."""
    day = F.lit(to_datetime(as_of).date())
    return changes.where(created_on(day) & opted_in())


def qualifying_changes(changes: DataFrame) -> DataFrame:
    """Changes that would be welcomed by a run on their own day: not by the
    job, opted in, created on the day of the change itself."""
    return changes.where(~F.col("changed_by_self") & opted_in() & created_on(F.to_date("changed_at")))


# ---------------------------------------------------------------- payloads

def payload_columns(campaign: str = CAMPAIGN, group: str = GROUP) -> list[Column]:
    return [
        F.col("Phone").alias("phone_number"),
        F.lit(campaign).alias("campaign_id"),
        or_friend("FirstName").alias("first_name"),
        or_friend("LastName").alias("last_name"),
        F.lit(True).alias("opt_in"),
        F.array(F.struct(F.lit(group).alias("name"))).alias("groups"),
    ]


def to_payloads(selected: DataFrame, campaign: str = CAMPAIGN, group: str = GROUP) -> DataFrame:
    """One payload row per selected change, with the contact id beside it."""
    return selected.select(
        F.col("VanID").alias("vanid"), "changed_at", *payload_columns(campaign, group)
    )


def welcome_outbox(changes: DataFrame, as_of=AS_OF, lookback: timedelta = LOOKBACK,
                   campaign: str = CAMPAIGN, group: str = GROUP) -> DataFrame:
    """Payloads for one run; a contact changed twice in the window gives two rows."""
    return to_payloads(new_opt_ins(changes_window(changes, as_of, lookback), as_of), campaign, group)


def payload_json(outbox: DataFrame) -> DataFrame:
    """Serialise each payload as one JSON object; a NULL phone stays ``null``."""
    return outbox.select("vanid", "changed_at", json_body().alias("payload"))


def json_body() -> Column:
    """The payload's fields as one JSON object; a NULL stays ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in PAYLOAD_FIELDS]), {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- counts and checks

def _funnel_counts(as_of) -> list[Column]:
    """Counts over the window of one run, by stage."""
    today = created_on(F.lit(to_datetime(as_of).date()))
    parsed = strict_iso_date("DateCreated")
    return [
        F.count(F.lit(1)).alias("changed"),
        F.count_if(F.coalesce(today, F.lit(False))).alias("created_today"),
        F.count_if(F.coalesce(today & opted_in(), F.lit(False))).alias("to_send"),
        F.count_if(F.col("DateCreated").isNotNull() & parsed.isNull()).alias("bad_dates"),
    ]


def welcome_funnel_counts(changes: DataFrame, as_of=AS_OF, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Rows at each stage of one run, in one pass over the window."""
    return changes_window(changes, as_of, lookback).agg(*_funnel_counts(as_of))


def write_outbox(changes: DataFrame, path: str, as_of=AS_OF, lookback: timedelta = LOOKBACK) -> tuple[DataFrame, dict[str, int]]:
    """Write one run's payloads and count its stages on the way, without reading the changes again."""
    counts = Observation("welcome_funnel")
    window = changes_window(changes, as_of, lookback).observe(counts, *_funnel_counts(as_of))
    outbox = write_report(to_payloads(new_opt_ins(window, as_of)), path)
    return outbox, counts.get


def contact_export_validation(changes: DataFrame) -> DataFrame:
    """Each change with its strictly parsed creation date and a status:
    ``ok``, ``missing`` (NULL) or ``malformed``."""
    parsed = strict_iso_date("DateCreated")
    return changes.select(
        "VanID", "changed_at", "DateCreated", parsed.alias("date_created"),
        F.when(parsed.isNotNull(), F.lit("ok"))
        .when(F.col("DateCreated").isNull(), F.lit("missing"))
        .otherwise(F.lit("malformed")).alias("status"),
    )


def malformed_rows(changes: DataFrame) -> DataFrame:
    """Whole rows whose creation date is present but does not parse."""
    return changes.where(F.col("DateCreated").isNotNull() & strict_iso_date("DateCreated").isNull())


# ---------------------------------------------------------------- once per contact

SENT_LOG = StructType([
    StructField("vanid", LongType(), True),
    StructField("first_sent_at", TimestampNTZType(), True),
    StructField("last_changed_at", TimestampNTZType(), True),
    StructField("phone_number", StringType(), True),
])


def _first_qualifying(changes: DataFrame) -> DataFrame:
    first = earliest_per_key(qualifying_changes(changes), "VanID", "changed_at", ["Phone", "FirstName", "LastName"])
    return first.select(
        F.col("VanID").alias("vanid"), "changed_at", F.col("Phone").alias("phone_number"),
        or_friend("FirstName").alias("first_name"), or_friend("LastName").alias("last_name"),
    )


def welcome_once_per_contact(changes: DataFrame, sent: DataFrame | None = None) -> DataFrame:
    """Each qualifying contact's earliest qualifying change, unless already sent.

    ``sent`` holds the contacts welcomed before (a ``vanid`` column); they
    are left out however often they change again.
    """
    first = _first_qualifying(changes)
    if sent is not None:
        first = first.join(sent.select("vanid"), "vanid", "left_anti")
    return first


def merge_sent_log(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert qualifying changes into a sent log keyed by contact.

    New contacts are inserted; known ones keep their first time and take the
    latest change time and its phone. Merging the same rows again changes
    nothing.
    """
    updates = qualifying_changes(changes).groupBy(F.col("VanID").alias("vanid")).agg(
        F.min("changed_at").alias("u_first"),
        F.max(F.struct("changed_at", "Phone")).alias("u_last"),
    )
    merged = log.join(updates, "vanid", "full")
    take_update = F.col("u_last.changed_at").isNotNull() & (
        F.col("last_changed_at").isNull() | (F.col("u_last.changed_at") > F.col("last_changed_at"))
    )
    return merged.select(
        "vanid",
        F.least("first_sent_at", "u_first").alias("first_sent_at"),
        F.when(take_update, F.col("u_last.changed_at")).otherwise(F.col("last_changed_at")).alias("last_changed_at"),
        F.when(take_update, F.col("u_last.Phone")).otherwise(F.col("phone_number")).alias("phone_number"),
    )


def upsert_sent_log(spark: SparkSession, changes: DataFrame, log_root: str) -> DataFrame:
    """Merge ``changes`` into the versioned sent log at ``log_root``; returns the new version.

    The merged rows become the next version next to the old ones, so readers
    always see a whole one. If another job publishes that version
    first, the changes are merged again into what it wrote. A rerun over the same rows
    leaves the log as it is.
    """
    while True:
        current = latest_version(spark, log_root)
        log = spark.createDataFrame([], SENT_LOG) if current is None else read_version(spark, log_root, current)
        merged = merge_sent_log(log, changes)
        if publish_version(merged, log_root, (current or 0) + 1, unless_same_as=None if current is None else log):
            return read_version(spark, log_root, latest_version(spark, log_root))


# ---------------------------------------------------------------- schedule replay

def welcome_batch_backfill(changes: DataFrame, first_run=SCHEDULE_FIRST, last_run=SCHEDULE_LAST,
                           step: timedelta = LOOKBACK) -> DataFrame:
    """Replay every scheduled run from ``first_run`` to ``last_run`` at once.

    Runs happen every ``step`` and each covers the ``step`` before it, so a
    change belongs to exactly one run: the first one at or after it. Each
    selected row is labelled with that run's time.
    """
    run_at = scheduled_run("changed_at", first_run, step)
    selected = changes.where(~F.col("changed_by_self") & opted_in()).withColumn("run_at", run_at).where(_seen_by_run(first_run, last_run))
    return selected.select(
        "run_at", F.col("VanID").alias("vanid"), "changed_at", F.col("Phone").alias("phone_number"),
        or_friend("FirstName").alias("first_name"), or_friend("LastName").alias("last_name"),
    )


def _seen_by_run(first_run, last_run) -> Column:
    """The change's run (``run_at``) takes place, and still sees the contact as created on its day."""
    return (F.col("run_at") >= ntz(first_run)) & (F.col("run_at") <= ntz(last_run)) & created_on(F.to_date("run_at"))


def welcome_batch_gaps(changes: DataFrame, first_run=SCHEDULE_FIRST, last_run=SCHEDULE_LAST,
                       step: timedelta = LOOKBACK) -> DataFrame:
    """Qualifying contacts that no scheduled run would ever select.

    A contact created late in the evening and not changed again falls in a
    run of the next day, which no longer sees it as created "today".
    """
    offered = changes.where(~F.col("changed_by_self") & opted_in()).withColumn("run_at", scheduled_run("changed_at", first_run, step))
    per_contact = offered.groupBy(F.col("VanID").alias("vanid")).agg(
        F.min(F.when(created_on(F.to_date("changed_at")), F.col("changed_at"))).alias("first_qualifying_at"),
        F.count_if(_seen_by_run(first_run, last_run)).alias("runs"),
    )
    return per_contact.where("first_qualifying_at IS NOT NULL AND runs = 0").drop("runs")


# ---------------------------------------------------------------- sending

Sender = Callable[[str], int]


def welcome_send_outcomes(outbox: DataFrame, send: Sender, partitions: int | None = None) -> DataFrame:
    """Send each payload's JSON with ``send`` and record the answer.

    ``send(payload_json) -> status`` returns the service's status code; 201
    means accepted. An exception is recorded as a failed send with no
    status, and its text as ``error``. A failure never stops the run.
    """
    payloads = outbox.select("vanid", "phone_number", json_body().alias("payload"))
    sent = apply_with_outcome(payloads, send, ["payload"], IntegerType(), partitions)
    return sent.select("vanid", "phone_number", F.col("result").alias("status"),
                       F.coalesce(F.col("result") == 201, F.lit(False)).alias("ok"), "error")


def run_welcome_send(spark: SparkSession, outbox: DataFrame, send: Sender, outcome_log: str,
                     run_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Send every payload of an outbox, store the answers once, append them to a log.

    The answers are written before the log is derived from them, so the log
    never causes a second send. Returns the stored answers.
    """
    run_dir = run_dir or new_run_dir(spark, "welcome_send")
    stored = store_outcomes(welcome_send_outcomes(outbox, send, partitions), f"{run_dir}/outcomes")
    append_log(stored, outcome_log)
    return stored


# ---------------------------------------------------------------- jobs

def _changes(spark, d):
    return read_table(spark, d, "contact_changes")


def run_welcome_changes_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the 4 hours before 2021-08-20 16:00, without the job's own."""
    return changes_window(_changes(spark, tables_dir))


def run_welcome_outbox(spark: SparkSession, tables_dir: str, output: str | None = None,
                       as_of=AS_OF, lookback: timedelta = LOOKBACK, counts_log: str | None = None) -> DataFrame:
    """Write one run's payloads to an outbox table and return it (empty when nothing qualifies).

    ``counts_log`` collects a row for each run: its time and how many contacts were left at each stage.
    """
    outbox, counts = write_outbox(_changes(spark, tables_dir), output or new_run_dir(spark, "welcome_outbox"), as_of, lookback)
    if counts_log:
        schema = "as_of timestamp_ntz, " + ", ".join(f"{name} long" for name in counts)
        append_log(spark.createDataFrame([(to_datetime(as_of), *counts.values())], schema), counts_log)
    return outbox


def run_welcome_payload_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON payloads of the run at 2021-08-20 16:00."""
    return payload_json(welcome_outbox(_changes(spark, tables_dir)))


def run_welcome_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of the run at 2021-08-20 16:00."""
    return welcome_funnel_counts(_changes(spark, tables_dir))


def run_contact_export_validation(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Validate creation dates, write malformed rows whole to a quarantine table, return the check."""
    changes = _changes(spark, tables_dir)
    run_dir = run_dir or new_run_dir(spark, "contact_export_validation")
    malformed_rows(changes).write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    return contact_export_validation(changes)


def run_welcome_once_per_contact(spark: SparkSession, tables_dir: str, sent_log: str | None = None) -> DataFrame:
    """Emit each not-yet-welcomed contact once and record it in the sent log.

    The batch is written once, into the sent log itself, and returned from
    there: a run that stops earlier has emitted nothing, and one that stops
    later has its contacts in the log. Pass the same ``sent_log`` to every run;
    without one, a new log starts and everybody is welcomed.
    """
    sent_log = sent_log or f"{new_run_dir(spark, 'welcome_once_per_contact')}/sent_log"
    return emit_once(spark, _changes(spark, tables_dir), sent_log)


def emit_once(spark: SparkSession, changes: DataFrame, sent_log: str) -> DataFrame:
    """Add the contacts of ``changes`` that were never welcomed to the sent log, and return them."""
    try:
        sent = spark.read.parquet(sent_log)
    except AnalysisException as exc:
        if not nothing_stored(exc):
            raise
        sent = None
    batch = uuid.uuid4().hex
    logged = welcome_once_per_contact(changes, sent).withColumn("batch", F.lit(batch))
    logged.write.mode("append").parquet(sent_log)
    return spark.read.schema(logged.schema).parquet(sent_log).where(F.col("batch") == batch).drop("batch")


def run_welcome_sent_log_upsert(spark: SparkSession, tables_dir: str, log_root: str | None = None) -> DataFrame:
    """Merge every qualifying change into a new sent log and return it."""
    log_root = log_root or f"{new_run_dir(spark, 'welcome_sent_log')}/log"
    return upsert_sent_log(spark, _changes(spark, tables_dir), log_root)


def run_welcome_batch_backfill(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write one outbox batch per scheduled run (a folder per ``run_at``) and return all rows."""
    output = output or new_run_dir(spark, "welcome_batch_backfill")
    rows = welcome_batch_backfill(_changes(spark, tables_dir))
    labelled = rows.withColumn("run", F.date_format("run_at", "yyyyMMdd'T'HHmm"))
    # Range-partition on the run first: small runs share a task (few files per
    # run folder) while a run holding a large share of all changes is split
    # across several tasks by the sampled range bounds.
    labelled.repartitionByRange("run_at", "vanid", "changed_at").write.partitionBy("run").parquet(output)
    return spark.read.schema(labelled.schema).parquet(output).drop("run")


def run_welcome_batch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New opted-in contacts that no scheduled 4-hourly run of August 2021 would welcome."""
    return welcome_batch_gaps(_changes(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of the same results, over the input tables
# registered as views under their names. Tests compare the jobs with them.

_STRICT_DATE = ("case when regexp_full_match(DateCreated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and left(DateCreated, 4) <> '0000' "
                "then try_strptime(DateCreated, '%Y-%m-%d')::date end")

_WINDOW = ("changed_at > timestamp '2021-08-20 12:00:00' and changed_at <= timestamp '2021-08-20 16:00:00' "
           "and not changed_by_self")

WELCOME_CHANGES_WINDOW_SQL = f"select * from contact_changes where {_WINDOW}"

WELCOME_OUTBOX_SQL = f"""
select VanID as vanid, changed_at, Phone as phone_number, '4101' as campaign_id,
  coalesce(FirstName, 'Friend') as first_name, coalesce(LastName, 'Friend') as last_name, true as opt_in,
  [{{'name': 'EA API Member'}}] as groups
from contact_changes
where {_WINDOW} and {_STRICT_DATE} = date '2021-08-20' and PhoneOptInStatus = 1
"""

WELCOME_PAYLOAD_JSON_SQL = f"""
select vanid, changed_at, to_json(struct_pack(phone_number := phone_number, campaign_id := campaign_id,
  first_name := first_name, last_name := last_name, opt_in := opt_in, groups := groups)) as payload
from ({WELCOME_OUTBOX_SQL})
"""

WELCOME_FUNNEL_COUNTS_SQL = f"""
select count(*) as changed,
  count(case when {_STRICT_DATE} = date '2021-08-20' then 1 end) as created_today,
  count(case when {_STRICT_DATE} = date '2021-08-20' and PhoneOptInStatus = 1 then 1 end) as to_send,
  count(case when DateCreated is not null and {_STRICT_DATE} is null then 1 end) as bad_dates
from contact_changes where {_WINDOW}
"""

CONTACT_EXPORT_VALIDATION_SQL = f"""
select VanID, changed_at, DateCreated, {_STRICT_DATE} as date_created,
  case when {_STRICT_DATE} is not null then 'ok' when DateCreated is null then 'missing' else 'malformed' end
    as status
from contact_changes
"""

_QUALIFYING = f"""
qualifying as (
  select * from contact_changes
  where not changed_by_self and PhoneOptInStatus = 1 and {_STRICT_DATE} = cast(changed_at as date)
)"""

WELCOME_ONCE_PER_CONTACT_SQL = f"""
with {_QUALIFYING}, ranked as (
  select *, row_number() over (partition by VanID order by changed_at, Phone nulls first,
    FirstName nulls first, LastName nulls first) as rn
  from qualifying
)
select VanID as vanid, changed_at, Phone as phone_number, coalesce(FirstName, 'Friend') as first_name,
  coalesce(LastName, 'Friend') as last_name
from ranked where rn = 1
"""

WELCOME_SENT_LOG_UPSERT_SQL = f"""
with {_QUALIFYING}, latest as (
  select VanID, Phone,
    row_number() over (partition by VanID order by changed_at desc, Phone desc nulls last) as rn
  from qualifying
)
select q.VanID as vanid, min(q.changed_at) as first_sent_at, max(q.changed_at) as last_changed_at,
  any_value(l.Phone) as phone_number
from qualifying q join latest l on l.VanID = q.VanID and l.rn = 1
group by q.VanID
"""

_RUNS = """
runs as (
  select *, timestamp '2021-08-01 04:00:00'
    + to_seconds(14400 * ceil(epoch_us(changed_at - timestamp '2021-08-01 04:00:00') / 14400000000.0)::bigint)
    as run_at
  from contact_changes where not changed_by_self and PhoneOptInStatus = 1
), selected as (
  select * from runs
  where run_at between timestamp '2021-08-01 04:00:00' and timestamp '2021-09-01 00:00:00'
    and {strict} = cast(run_at as date)
)""".replace("{strict}", _STRICT_DATE)

WELCOME_BATCH_BACKFILL_SQL = f"""
with {_RUNS}
select run_at, VanID as vanid, changed_at, Phone as phone_number, coalesce(FirstName, 'Friend') as first_name,
  coalesce(LastName, 'Friend') as last_name
from selected
"""

WELCOME_BATCH_GAPS_SQL = f"""
with {_QUALIFYING}, {_RUNS}
select VanID as vanid, min(changed_at) as first_qualifying_at from qualifying
where VanID not in (select VanID from selected)
group by VanID
"""
