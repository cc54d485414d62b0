import json
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from supporter_analytics.plans import welcome
from supporter_analytics.schemas import CONTACT_CHANGES
from supporter_analytics.sources.sinks import latest_version, publish_version, read_version
from supporter_analytics.sources.tables import read_table

from compare import assert_same_rows, duck_for, rows_of_duck


def D(s):
    return datetime.fromisoformat(s)


@pytest.mark.parametrize("job,sql", [
    ("run_welcome_changes_window", "WELCOME_CHANGES_WINDOW_SQL"),
    ("run_welcome_outbox", "WELCOME_OUTBOX_SQL"),
    ("run_welcome_payload_json", "WELCOME_PAYLOAD_JSON_SQL"),
    ("run_welcome_funnel_counts", "WELCOME_FUNNEL_COUNTS_SQL"),
    ("run_contact_export_validation", "CONTACT_EXPORT_VALIDATION_SQL"),
    ("run_welcome_once_per_contact", "WELCOME_ONCE_PER_CONTACT_SQL"),
    ("run_welcome_sent_log_upsert", "WELCOME_SENT_LOG_UPSERT_SQL"),
    ("run_welcome_batch_backfill", "WELCOME_BATCH_BACKFILL_SQL"),
    ("run_welcome_batch_gaps", "WELCOME_BATCH_GAPS_SQL"),
])
def test_matches_duckdb_statement(spark, sf_dir, duck, job, sql):
    assert_same_rows(getattr(welcome, job)(spark, sf_dir), duck, getattr(welcome, sql))


def test_odd_tables(spark, odd_dir):
    changes = read_table(spark, odd_dir, "contact_changes")
    con = duck_for(odd_dir)
    assert_same_rows(welcome.contact_export_validation(changes), con, welcome.CONTACT_EXPORT_VALIDATION_SQL)
    assert_same_rows(welcome.welcome_batch_backfill(changes), con, welcome.WELCOME_BATCH_BACKFILL_SQL)


def test_payload_json(spark, sf_dir, duck):
    rows = welcome.run_welcome_payload_json(spark, sf_dir).collect()
    expected = rows_of_duck(duck, welcome.WELCOME_OUTBOX_SQL)
    assert len(rows) == len(expected) > 0
    for r in rows:
        body = json.loads(r["payload"])
        assert set(body) == {"phone_number", "campaign_id", "first_name", "last_name", "opt_in", "groups"}
        assert body["campaign_id"] == "4101" and body["opt_in"] is True
        assert body["groups"] == [{"name": "EA API Member"}]


def change(vanid, when, first="Ann", last=None, phone="555", status=1.0, created=None, by_self=False):
    created = created if created is not None else when[:10]
    return (vanid, first, last, phone, status, created, D(when), by_self)


# made-up changes of invented contacts for the test
CHANGES = [
    change(1, "2021-08-20 13:00:00", first=None, phone=None),
    change(1, "2021-08-20 15:00:00"),
    change(2, "2021-08-20 12:00:00"),
    change(3, "2021-08-20 14:00:00", created="2021-8-20"),
    change(4, "2021-08-20 14:00:00", status=2.0),
    change(5, "2021-08-20 14:00:00", by_self=True),
    change(6, "2021-08-19 23:00:00"),
]


def test_outbox_rules(spark):
    df = spark.createDataFrame(CHANGES, CONTACT_CHANGES)
    rows = welcome.welcome_outbox(df, as_of=D("2021-08-20 16:00")).collect()
    assert sorted((r["vanid"], r["first_name"], r["last_name"], r["phone_number"]) for r in rows) == [
        (1, "Ann", "Friend", "555"), (1, "Friend", "Friend", None)]
    payload = json.loads(welcome.payload_json(welcome.welcome_outbox(df, as_of=D("2021-08-20 16:00")))
                         .where("vanid = 1 and changed_at < '2021-08-20 14:00:00'").first()["payload"])
    assert payload["phone_number"] is None
    counts = welcome.welcome_funnel_counts(df, as_of=D("2021-08-20 16:00")).first().asDict()
    assert counts == {"changed": 4, "created_today": 3, "to_send": 2, "bad_dates": 1}


def test_late_evening_contact_is_never_welcomed(spark):
    df = spark.createDataFrame(CHANGES, CONTACT_CHANGES)
    gaps = {r["vanid"] for r in welcome.welcome_batch_gaps(df).collect()}
    assert 6 in gaps and 1 not in gaps
    runs = {(r["vanid"], r["run_at"]) for r in welcome.welcome_batch_backfill(df).collect()}
    assert (1, D("2021-08-20 16:00")) in runs and (2, D("2021-08-20 12:00")) in runs


def test_sent_log_merge_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame(CHANGES, CONTACT_CHANGES)
    root = str(tmp_path / "log")
    first = sorted(map(tuple, welcome.upsert_sent_log(spark, df, root).collect()))
    again = sorted(map(tuple, welcome.upsert_sent_log(spark, df, root).collect()))
    assert first == again
    assert [p for p in os.listdir(root) if p.startswith("version=")] == ["version=1"]
    assert [r[0] for r in first] == [1, 2, 6]
    assert first[0][1:] == (D("2021-08-20 13:00"), D("2021-08-20 15:00"), "555")


def test_sent_log_ignores_a_half_written_version(spark, tmp_path):
    df, root = spark.createDataFrame(CHANGES, CONTACT_CHANGES), str(tmp_path / "log")
    first = welcome.upsert_sent_log(spark, df.where("VanID = 1"), root).collect()
    df.write.parquet(f"{root}/_new-stopped")  # what a job leaves that dies while it writes
    assert latest_version(spark, root) == 1 and read_version(spark, root, 1).collect() == first
    assert {r.vanid for r in welcome.upsert_sent_log(spark, df, root).collect()} == {1, 2, 6}


def test_two_writers_cannot_publish_one_version(spark, tmp_path, monkeypatch):
    df, root = spark.createDataFrame(CHANGES, CONTACT_CHANGES), str(tmp_path / "log")
    assert publish_version(spark.range(3), str(tmp_path / "ids"), 1) and not publish_version(spark.range(5), str(tmp_path / "ids"), 1)
    assert read_version(spark, str(tmp_path / "ids"), 1).count() == 3
    merge, late = welcome.merge_sent_log, [df.where("VanID = 2")]

    def merge_while_another_job_publishes(log, changes):
        if late:
            welcome.upsert_sent_log(spark, late.pop(), root)
        return merge(log, changes)

    monkeypatch.setattr(welcome, "merge_sent_log", merge_while_another_job_publishes)
    assert {r.vanid for r in welcome.upsert_sent_log(spark, df.where("VanID = 1"), root).collect()} == {1, 2}
    assert latest_version(spark, root) == 2


def test_once_per_contact_survives_restart(spark, tmp_path, sf_dir):
    log = str(tmp_path / "sent")
    emitted = welcome.run_welcome_once_per_contact(spark, sf_dir, sent_log=log)
    first = emitted.count()
    assert first > 0 and spark.read.parquet(log).select("vanid").exceptAll(emitted.select("vanid")).isEmpty()
    assert welcome.run_welcome_once_per_contact(spark, sf_dir, sent_log=log).count() == 0


def test_send_outcomes_keep_going(spark):
    df = spark.createDataFrame(CHANGES, CONTACT_CHANGES)
    outbox = welcome.welcome_outbox(df, as_of=D("2021-08-20 16:00"))

    def flaky_service(payload):
        if json.loads(payload)["phone_number"] is None:
            raise ConnectionError("timed out")
        return 201

    rows = welcome.welcome_send_outcomes(outbox, flaky_service).collect()
    assert {(r["status"], r["ok"], r["error"]) for r in rows} == {(None, False, "timed out"), (201, True, None)} and len(rows) == 2


def test_outbox_run_counts_its_stages_while_writing(spark, sf_dir, tmp_path):
    log = str(tmp_path / "counts")
    for as_of in (D("2021-08-20 16:00"), D("2021-08-20 20:00")):
        sent = welcome.run_welcome_outbox(spark, sf_dir, output=str(tmp_path / f"outbox{as_of.hour}"), as_of=as_of, counts_log=log)
        row = spark.read.parquet(log).where(F.col("as_of") == F.lit(as_of.isoformat()).cast("timestamp_ntz")).drop("as_of").first()
        assert row == welcome.welcome_funnel_counts(read_table(spark, sf_dir, "contact_changes"), as_of).first()
        assert row.to_send == sent.count()


def test_empty_window_gives_empty_outbox(spark, sf_dir, tmp_path):
    out = welcome.run_welcome_outbox(spark, sf_dir, output=str(tmp_path / "outbox"), as_of=D("2015-01-01 00:00"))
    assert out.count() == 0
    assert out.columns == ["vanid", "changed_at", "phone_number", "campaign_id", "first_name", "last_name",
                           "opt_in", "groups"]


def test_send_job_logs_each_answer_once(spark, tmp_path):
    df = spark.createDataFrame(CHANGES, CONTACT_CHANGES)
    outbox = welcome.welcome_outbox(df, as_of=D("2021-08-20 16:00"))

    def service(payload):
        return 422 if json.loads(payload)["phone_number"] is None else 201

    log = str(tmp_path / "log")
    stored = welcome.run_welcome_send(spark, outbox, service, log, run_dir=str(tmp_path / "run"))
    assert stored.count() == 2
    welcome.run_welcome_send(spark, outbox, service, log, run_dir=str(tmp_path / "run2"))
    assert sorted(r["status"] for r in spark.read.parquet(log).collect()) == [201, 201, 422, 422]


def test_sent_log_merged_in_parts_equals_one_merge(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    changes = read_table(spark, sf_dir, "contact_changes")
    cut = F.lit("2021-08-15 00:00:00").cast("timestamp_ntz")
    parts = str(tmp_path / "parts")
    welcome.upsert_sent_log(spark, changes.where(F.col("changed_at") < cut), parts)
    in_parts = welcome.upsert_sent_log(spark, changes.where(F.col("changed_at") >= cut), parts)
    at_once = welcome.upsert_sent_log(spark, changes, str(tmp_path / "once"))
    assert sorted(map(repr, in_parts.collect())) == sorted(map(repr, at_once.collect()))
    assert in_parts.count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schedule_replay_matches_run_by_run_brute_force(spark, folder):
    import re
    from datetime import timedelta

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    changes = read_table(spark, path, "contact_changes")
    got = Counter(tuple(r) for r in welcome.welcome_batch_backfill(changes).collect())

    def strict(text):
        if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or text.startswith("0000"):
            return None
        try:
            return datetime.strptime(text, "%Y-%m-%d").date()
        except ValueError:
            return None

    rows = changes.collect()
    expected = Counter()
    run = D("2021-08-01 04:00")
    while run <= D("2021-09-01 00:00"):
        for r in rows:
            if (run - timedelta(hours=4) < r["changed_at"] <= run and not r["changed_by_self"]
                    and r["PhoneOptInStatus"] == 1.0 and strict(r["DateCreated"]) == run.date()):
                expected[(run, r["VanID"], r["changed_at"], r["Phone"], r["FirstName"] or "Friend",
                          r["LastName"] or "Friend")] += 1
        run += timedelta(hours=4)
    assert got == expected and sum(got.values()) > 0

    qualifying = {}
    for r in rows:
        if (not r["changed_by_self"] and r["PhoneOptInStatus"] == 1.0
                and strict(r["DateCreated"]) == r["changed_at"].date()):
            first = qualifying.get(r["VanID"])
            qualifying[r["VanID"]] = r["changed_at"] if first is None else min(first, r["changed_at"])
    selected = {key[1] for key in expected}
    gaps = {v: t for v, t in qualifying.items() if v not in selected}
    assert {r["vanid"]: r["first_qualifying_at"] for r in welcome.welcome_batch_gaps(changes).collect()} == gaps
