"""Scheduled welcome runs from export files to sending, also when a run is cut off."""

import json
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.types import LongType

from supporter_analytics.operators import outcomes
from supporter_analytics.plans import delivery

HEADER = "Phone,VanID,FirstName,LastName,PhoneOptInStatus,DateCreated\n"
RUNS = [datetime(2021, 8, 2, 4), datetime(2021, 8, 2, 8), datetime(2021, 8, 2, 12), datetime(2021, 8, 3, 4)]


# The contacts in these exports are made up for the tests.
@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    texts = {
        "run=20210802T0400/a.csv": HEADER + ',1,"Ann ""A"" ","Lee\nRoe",1.0,2021-08-02\n555,2,,,1.0,2021-08-02\n555,3,Bo,,2.0,2021-08-02\n',
        "run=20210802T0400/b.csv": "VanID,DateCreated,FirstName,LastName,Phone,PhoneOptInStatus\n4,2021-08-02,Cy,,556,1.0\n4,2021-08-02,Cy,,556,1.0\n5,2021-08-01,Di,,557,1.0\n",
        "run=20210802T1200/a.csv": HEADER + ",1,Ann,,1.0,2021-08-02\n558,2,,,1.0,2021-08-02\n",
        "run=20210803T0400/a.csv": HEADER + "559,1,Ann,,1.0,2021-08-02\n560,6,Ed,,1.0,2021-08-03\n",
    }
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def service(calls: str, stop_at: str = ""):
    """A stand-in that writes down each call, refuses missing phones, and can take its worker down."""

    def post(payload: str) -> int:
        with open(calls, "a") as log:
            log.write(payload + "\n")
        body = json.loads(payload)
        if stop_at and stop_at == body["first_name"]:
            os._exit(1)
        if body["phone_number"] is None:
            raise ValueError("phone_number missing")
        return 201

    return post


def test_every_run_is_sent_and_logged(spark, exports, tmp_path):
    calls, ledger = str(tmp_path / "calls"), str(tmp_path / "ledger")
    rows = delivery.export_to_send(spark, exports, RUNS, service(calls), ledger).collect()
    assert Counter((r.run_at, r.vanid, r.first_name, r.last_name, r.status, r.ok, r.error) for r in rows) == Counter([
        (RUNS[0], 1, 'Ann "A" ', "Lee\nRoe", None, False, "phone_number missing"),
        (RUNS[0], 2, "Friend", "Friend", 201, True, None),
        (RUNS[0], 4, "Cy", "Friend", 201, True, None), (RUNS[0], 4, "Cy", "Friend", 201, True, None),
        (RUNS[2], 1, "Ann", "Friend", None, False, "phone_number missing"), (RUNS[2], 2, "Friend", "Friend", 201, True, None),
        (RUNS[3], 6, "Ed", "Friend", 201, True, None),
    ])
    again = delivery.export_to_send(spark, exports, RUNS, service(calls), ledger)
    assert again.count() == len(rows) == len(open(calls).readlines())


def test_a_run_that_dies_halfway_sends_nothing_twice(spark, exports, tmp_path):
    calls, ledger = str(tmp_path / "calls"), str(tmp_path / "ledger")
    with pytest.raises(Exception, match="."):
        delivery.export_to_send(spark, exports, RUNS[:3], service(calls, stop_at="Cy"), ledger)
    before = open(calls).readlines()
    assert any('"Cy"' in line for line in before)
    rows = delivery.export_to_send(spark, exports, RUNS, service(calls), ledger).collect()
    sent = Counter(open(calls).readlines())
    due = Counter(r.vanid for r in rows)
    assert due == {1: 2, 2: 2, 4: 2, 6: 1}  # every due row is in the log, once
    unknown = [r for r in rows if r.error == outcomes.NO_ANSWER]
    assert unknown and all(not r.ok for r in unknown)
    assert max(sent[line] for line in sent if '"Cy"' in line) <= 2 and sum(sent.values()) <= len(rows)


def test_portions_cover_all_rows_once(spark, tmp_path):
    folder = str(tmp_path / "work")
    outcomes.store_due(spark.range(50), folder)
    answers = outcomes.apply_once(spark, folder, lambda i: i * 2, ["id"], LongType(), rows_at_once=20)
    assert sorted((r.id, r.result) for r in answers.collect()) == [(i, 2 * i) for i in range(50)]


@pytest.mark.parametrize("together", [True, False])
def test_failed_welcomes_are_tried_again(spark, exports, tmp_path, together):
    calls, ledger = str(tmp_path / "calls"), str(tmp_path / "ledger")
    for runs in [RUNS] if together else [[run] for run in RUNS]:
        found = delivery.retry_until_welcomed(spark, exports, runs, service(calls), ledger)
    assert {tuple(r) for r in found.collect()} == {
        (1, RUNS[0], 2, "phone_number missing", RUNS[3]),
        (2, RUNS[0], 0, None, RUNS[0]),
        (4, RUNS[0], 0, None, RUNS[0]),
        (6, RUNS[3], 0, None, RUNS[3]),
    }
    assert len(open(calls).readlines()) == 6


def test_runs_without_exports(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = delivery.export_to_send(spark, str(tmp_path / "none"), RUNS, service(str(tmp_path / "calls")), ledger)
    assert rows.count() == 0 and not os.path.exists(tmp_path / "calls")
