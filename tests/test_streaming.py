import os
import time
from datetime import datetime
from supporter_analytics.schemas import CONTACT_CHANGES, TEXT_MESSAGES
from supporter_analytics.streaming import replies, sinks, volume, welcome
from supporter_analytics.streaming.sinks import file_stream

from compare import  rows_of_spark


def D(s):
    return datetime.fromisoformat(s)


def text(i, direction, b, member, when, opt=None):
    return (i, direction, b, 1, member, 4101, None, "received", None, opt, D(when), None)


BATCHES = [
    [text(1, "incoming", 9, 1, "2021-02-01 10:00", True), text(2, "outgoing", 9, 1, "2021-02-01 09:00")],
    [text(3, "incoming", 9, 1, "2021-02-02 10:00"), text(2, "outgoing", 9, 1, "2021-02-01 09:00")],
    # a late reply from a week already seen, and a repeated outgoing id
    [text(4, "incoming", 9, 2, "2021-01-26 10:00"), text(2, "outgoing", 9, 1, "2021-02-01 09:00")],
    [text(5, "incoming", 8, 3, "2021-02-09 10:00", False)],
]


def write_batch(spark, folder, n, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{n:03d}"))


def test_welcome_stream_restart_emits_nothing_twice(spark, tmp_path):
    feed = str(tmp_path / "changes")
    os.makedirs(feed)
    # made-up changes of invented contacts
    rows = [(1, "A", None, "555", 1.0, "2021-08-02", D("2021-08-02 10:00"), False),
            (2, None, "B", None, 1.0, "2021-08-02", D("2021-08-02 23:00"), False),
            (3, "C", "D", "556", 1.0, "08/02/2021", D("2021-08-02 11:00"), False),
            (4, "E", "F", "557", 1.0, "2021-08-01", D("2021-08-01 09:00"), False)]
    write_batch(spark, feed, 0, rows[:2], CONTACT_CHANGES)

    def source():
        return spark.readStream.schema(CONTACT_CHANGES).option("recursiveFileLookup", "true").parquet(feed)

    out, ckpt = str(tmp_path / "outbox"), str(tmp_path / "ckpt")
    welcome.start_welcome_stream(source(), out, ckpt)
    welcome.start_welcome_stream(source(), out, ckpt)
    write_batch(spark, feed, 1, rows[2:], CONTACT_CHANGES)  # arrives late, out of time order
    welcome.start_welcome_stream(source(), out, ckpt)
    got = sorted((r["vanid"], r["first_name"], r["last_name"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "A", "Friend"), (2, "Friend", "B"), (4, "E", "F")]


def test_file_stream_reads_named_table(spark, sf_dir):
    stream = file_stream(spark, sf_dir, TEXT_MESSAGES, glob="text_messages.parquet")
    assert stream.isStreaming and stream.columns == TEXT_MESSAGES.fieldNames()


def test_welcome_once_stream_never_repeats_a_contact(spark, tmp_path):
    feed = str(tmp_path / "changes")
    os.makedirs(feed)
    # made-up changes of invented contacts: contact 1 qualifies three times
    first = [(1, "A", None, "555", 1.0, "2021-08-02", D("2021-08-02 10:00"), False),
             (1, "A", None, "556", 1.0, "2021-08-02", D("2021-08-02 11:00"), False),
             (2, None, "B", None, 1.0, "2021-08-02", D("2021-08-02 12:00"), False)]
    later = [(1, "A", "C", "557", 1.0, "2021-08-03", D("2021-08-03 09:00"), False),
             (3, "D", "E", "558", 1.0, "2021-08-03", D("2021-08-03 10:00"), False)]
    write_batch(spark, feed, 0, first, CONTACT_CHANGES)

    def source():
        return spark.readStream.schema(CONTACT_CHANGES).option("recursiveFileLookup", "true").parquet(feed)

    out, ckpt = str(tmp_path / "outbox"), str(tmp_path / "ckpt")
    welcome.start_welcome_once_stream(source(), out, ckpt)
    write_batch(spark, feed, 1, later, CONTACT_CHANGES)
    welcome.start_welcome_once_stream(source(), out, ckpt)
    welcome.start_welcome_once_stream(source(), out, ckpt)
    got = sorted(r["vanid"] for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]


def test_streams_read_tables_of_several_files(spark, sf_dir, tmp_path):
    for table in ("text_messages", "contact_changes"):
        spark.read.parquet(f"{sf_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (replies.run_broadcast_replies_stream, volume.run_weekly_message_volume_stream, welcome.run_welcome_stream):
        one, several = (sorted(map(str, job(spark, str(folder)).collect())) for folder in (sf_dir, tmp_path))
        assert one and one == several


def test_streams_of_empty_tables(spark, sf_dir, tmp_path):
    for table in ("text_messages", "contact_changes"):
        spark.read.parquet(f"{sf_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (replies.run_broadcast_replies_stream, volume.run_weekly_message_volume_stream, welcome.run_welcome_stream):
        found = job(spark, str(tmp_path))
        assert found.columns == job(spark, sf_dir).columns and found.count() == 0


def test_a_second_run_reads_only_new_files(spark, tmp_path):
    feed, log, marks = (str(tmp_path / name) for name in ("changes", "sent", "marks"))
    os.makedirs(feed)
    # made-up changes of invented contacts; contact 3's change is older than all others and arrives last
    change = lambda vanid, day: (vanid, "A", None, "555", 1.0, day, D(f"{day} 10:00"), False)
    source = lambda: spark.readStream.schema(CONTACT_CHANGES).option("recursiveFileLookup", "true").parquet(feed)
    read = lambda: sum(p.numInputRows for p in welcome.welcome_new_files(source(), log, marks).recentProgress)
    write_batch(spark, feed, 0, [change(1, "2021-08-02"), change(2, "2021-08-03")], CONTACT_CHANGES)
    assert read() > 0
    write_batch(spark, feed, 1, [change(1, "2021-08-04"), change(3, "2021-07-01")], CONTACT_CHANGES)
    seen = []
    emit = welcome.emit_once
    welcome.emit_once = lambda session, batch, path: (seen.extend(r.VanID for r in batch.collect()), emit(session, batch, path))
    try:
        read()
    finally:
        welcome.emit_once = emit
    assert sorted(seen) == [1, 3]
    assert read() == 0
    assert sorted(r.vanid for r in spark.read.parquet(log).collect()) == [1, 2, 3]


def test_readers_open_few_files_after_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_TOGETHER", 3)
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    os.makedirs(feed)
    for n in range(10):
        write_batch(spark, feed, n, [text(n, "incoming", n % 2, n % 3, "2021-02-01 10:00")], TEXT_MESSAGES)
    source = spark.readStream.schema(TEXT_MESSAGES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(feed)
    found = replies.run_reply_stream(spark, source, state)
    assert {r.broadcast_id: (r.responses, r.unique_respondents) for r in found.collect()} == {0: (5, 3), 1: (5, 3)}
    assert len(sinks.read_partials(spark, f"{state}/replies", replies.REPLY_INCREMENTS).inputFiles()) <= 4


def test_continuous_streams_hand_over_their_queries(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    os.makedirs(feed)
    write_batch(spark, feed, 0, BATCHES[0], TEXT_MESSAGES)
    source = spark.readStream.schema(TEXT_MESSAGES).option("recursiveFileLookup", "true").parquet(feed)
    queries = replies.start_reply_stream(source, state, until_drained=False)
    try:
        for query in queries:
            assert query.isActive
            while not query.recentProgress:
                time.sleep(0.2)
        assert [(r.broadcast_id, r.responses) for r in replies.stored_reply_counts(spark, state).collect()] == [(9, 1)]
    finally:
        for query in queries:
            query.stop()
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
