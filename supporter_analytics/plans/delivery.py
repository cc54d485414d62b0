"""Scheduled welcome runs, from the CRM's export files to the texting service.

Every run finds its export in a folder of its own, ``<exports>/run=20210801T0400``.
The job takes all runs that are due and not done yet: usually one, after an outage
several, which are then read together. A ledger folder remembers what happened:

* ``runs``: the runs taken up so far, each with the name of its batch
* ``<batch>/due``, ``started`` and ``answers``: what the runs of a batch have to send, and each answer
* ``finished``: the batches that are through

A run counts as taken up once its rows are stored, so a job that dies earlier
reads its export again, and one that dies later goes on where it stopped. Nobody gets
a text twice. One job at a time may use a ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from supporter_analytics.functions.dates import to_datetime
from supporter_analytics.operators.outcomes import ERROR_LIMIT, apply_once, store_due
from supporter_analytics.plans.welcome import (
    LOOKBACK,
    SCHEDULE_FIRST,
    SCHEDULE_LAST,
    Sender,
    created_on,
    json_body,
    opted_in,
    payload_columns,
)
from supporter_analytics.sources.export import read_contact_export
from supporter_analytics.sources.sinks import read_log

ACCEPTED = 201
RUN_LABEL = "yyyyMMdd'T'HHmm"
# Tables of the ledger.
RUNS = "run_at timestamp_ntz, batch string"
BATCHES = "batch string"
SENT = ("run_at timestamp_ntz, vanid long, phone_number string, first_name string, last_name string, payload string, "
        "row_id string, result int, error string")
TRIED = ("vanid long, tries array<struct<run_at: timestamp_ntz, payload: string>>, row_id string, "
         "result array<struct<run_at: timestamp_ntz, status: int, error: string>>, error string")
ATTEMPTS = ArrayType(StructType([
    StructField("run_at", TimestampNTZType()), StructField("status", IntegerType()), StructField("error", StringType())
]))


def schedule(first_run=SCHEDULE_FIRST, last_run=SCHEDULE_LAST, step: timedelta = LOOKBACK) -> list[datetime]:
    """All run times from the first to the last."""
    first, last = to_datetime(first_run), to_datetime(last_run)
    return [first + i * step for i in range((last - first) // step + 1)]


def read_run_exports(spark: SparkSession, exports: str, runs: Sequence[datetime]) -> DataFrame:
    """The exported contacts of these runs, with ``run_at``. A run may have many files, or none."""
    labels = ",".join(f"{run:%Y%m%dT%H%M}" for run in runs)
    found = read_contact_export(spark, f"{exports.rstrip('/')}/run={{{labels}}}", base=exports, folder_column="run")
    return found.withColumn("run_at", F.to_timestamp_ntz("run", F.lit(RUN_LABEL))).drop("run")


def new_members(exported: DataFrame) -> DataFrame:
    """What each run sends: contacts created on its day that opted in, repeats kept, with their payload."""
    chosen = exported.where(created_on(F.to_date("run_at")) & opted_in())
    return chosen.select("run_at", F.col("VanID").alias("vanid"), *payload_columns()).select(
        "run_at", "vanid", "phone_number", "first_name", "last_name", json_body().alias("payload")
    )


def _note(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    # A single file appears at once or not at all.
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _work_off(spark: SparkSession, exports: str, runs: Sequence[datetime], ledger: str, plan: Callable[[DataFrame], DataFrame],
              action: Callable[..., object], args: Sequence[str], result_type: DataType) -> None:
    """Take up the runs that are new to the ledger, then finish every batch that is still open."""
    taken = {row.run_at: row.batch for row in read_log(spark, f"{ledger}/runs", RUNS).collect()}  # one row for each run
    if due := [run for run in runs if run not in taken]:
        batch = uuid.uuid4().hex
        store_due(plan(read_run_exports(spark, exports, due)), f"{ledger}/{batch}")
        _note(spark, [(run, batch) for run in due], RUNS, f"{ledger}/runs")
        taken |= dict.fromkeys(due, batch)
    finished = {row.batch for row in read_log(spark, f"{ledger}/finished", BATCHES).collect()}
    for batch in sorted(set(taken.values()) - finished):
        apply_once(spark, f"{ledger}/{batch}", action, args, result_type)
        _note(spark, [(batch,)], BATCHES, f"{ledger}/finished")


def export_to_send(spark: SparkSession, exports: str, runs: Sequence[datetime], send: Sender, ledger: str) -> DataFrame:
    """Send what the exports of these runs call for, and return the ledger's whole send log.

    ``send(payload_json) -> status`` posts one payload; 201 means accepted. A
    refusal or an exception is logged and never stops the run. One row for each
    sent row: ``run_at``, ``vanid``, ``phone_number``, the names, ``status``, ``ok`` and ``error``, the reason
    where the service could not be asked or its answer is unknown.
    """
    _work_off(spark, exports, runs, ledger, new_members, send, ["payload"], IntegerType())
    return read_log(spark, f"{ledger}/*/answers", SENT).select(
        "run_at", "vanid", "phone_number", "first_name", "last_name", F.col("result").alias("status"),
        F.coalesce(F.col("result") == ACCEPTED, F.lit(False)).alias("ok"), "error",
    )


# ---------------------------------------------------------------- retries

def tries_until_welcomed(exported: DataFrame, before: DataFrame) -> DataFrame:
    """For each contact still to be welcomed, its runs in order with a payload for each.

    A contact is new in the first run that sees it on the day of its creation. From then on every
    run with a change of it is one try. ``before`` holds the tries of earlier batches: contacts
    that were welcomed, or may have been, are left out, and failed ones stay new. The rows of one
    run are merged, and a row with a phone number goes before one without.
    """
    offered = exported.where(opted_in()).select(
        "run_at", F.col("VanID").alias("vanid"), F.coalesce(created_on(F.to_date("run_at")), F.lit(False)).alias("created"), *payload_columns()
    )
    by_run = offered.groupBy("vanid", "run_at").agg(
        F.bool_or("created").alias("created"),
        F.max(F.struct(F.col("phone_number").isNotNull(), json_body().alias("payload")))["payload"].alias("payload"),
    )
    # At most one entry for each run of the batch.
    contacts = by_run.groupBy("vanid").agg(
        F.min(F.when(F.col("created"), F.col("run_at"))).alias("first"),
        F.sort_array(F.collect_list(F.struct("run_at", "payload"))).alias("tries"),
    )
    settled = F.col("error").isNotNull() | F.exists("result", lambda a: a["status"] == ACCEPTED)
    known = before.groupBy("vanid").agg(F.bool_or(F.coalesce(settled, F.lit(False))).alias("settled"))
    still_open = contacts.join(known, "vanid", "left").where("settled IS NULL AND first IS NOT NULL OR NOT settled")
    return still_open.select("vanid", F.filter("tries", lambda t: F.col("settled").isNotNull() | (t["run_at"] >= F.col("first"))).alias("tries"))


def _until_accepted(send: Sender) -> Callable[[list], list]:
    def attempt(tries: list[dict]) -> list[dict]:
        answers = []
        for one in tries:
            try:
                status, error = send(one["payload"]), None
            except Exception as exc:
                status, error = None, str(exc)[:ERROR_LIMIT]
            answers.append({"run_at": one["run_at"], "status": status, "error": error})
            if status == ACCEPTED:
                break
        return answers

    return attempt


def retry_until_welcomed(spark: SparkSession, exports: str, runs: Sequence[datetime], send: Sender, ledger: str) -> DataFrame:
    """Welcome every new contact once, trying again in later runs after a failure.

    Runs are worked off in the order of time, also those that come late in one batch. The ledger
    keeps each attempt with its run, answer and error text. One row for each new contact:
    ``vanid``, ``first_run_at``, ``failed_attempts``, ``last_error`` and ``welcomed_at``.
    """
    before = read_log(spark, f"{ledger}/*/answers", TRIED)
    _work_off(spark, exports, sorted(runs), ledger, lambda exported: tries_until_welcomed(exported, before),
              _until_accepted(send), ["tries"], ATTEMPTS)
    attempts = read_log(spark, f"{ledger}/*/answers", TRIED).select("vanid", F.inline(
        F.coalesce("result", F.transform("tries", lambda t: F.struct(t["run_at"], F.lit(None).cast("int").alias("status"), F.col("error"))))
    ))
    accepted = F.coalesce(F.col("status") == ACCEPTED, F.lit(False))
    reason = F.coalesce("error", F.concat(F.lit("status "), F.col("status")))
    return attempts.groupBy("vanid").agg(
        F.min("run_at").alias("first_run_at"),
        F.count_if(~accepted).alias("failed_attempts"),
        F.max(F.when(~accepted, F.struct("run_at", reason.alias("reason"))))["reason"].alias("last_error"),
        F.max(F.when(accepted, F.col("run_at"))).alias("welcomed_at"),
    )
