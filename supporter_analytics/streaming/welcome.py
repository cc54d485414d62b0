"""Welcome payloads produced continuously from the change feed.

The streaming version judges each change on its own day (created on the day
of the change), so a missed or late run loses nobody, and it appends the
payloads to an outbox through Spark's file sink, whose commit log together
with the checkpoint makes a restart emit nothing twice and lose nothing.
Late changes are kept: the selection is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supporter_analytics.plans.welcome import CAMPAIGN, GROUP, emit_once, qualifying_changes, to_payloads
from supporter_analytics.schemas import CONTACT_CHANGES
from supporter_analytics.session import new_run_dir
from supporter_analytics.streaming.sinks import table_stream


def welcome_payload_stream(changes: DataFrame, campaign: str = CAMPAIGN, group: str = GROUP) -> DataFrame:
    """The payload rows of a stream (or batch) of changes."""
    return to_payloads(qualifying_changes(changes), campaign, group)


def start_welcome_stream(changes: DataFrame, outbox: str, checkpoint: str,
                         until_drained: bool = True) -> StreamingQuery:
    writer = (welcome_payload_stream(changes).writeStream.format("parquet").outputMode("append")
              .option("path", outbox).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_drained:
        query.awaitTermination()
    return query


def start_welcome_once_stream(changes: DataFrame, outbox: str, checkpoint: str,
                              until_drained: bool = True) -> StreamingQuery:
    """Like ``start_welcome_stream``, but each contact is emitted at most once.

    The stream deduplicates qualifying changes on the contact id in Spark's
    state store (checkpointed with the query), so later changes of a
    contact already welcomed, in the same or any later batch, and after a
    restart, emit nothing. The state holds one key per welcomed contact and
    is kept without a watermark, because a welcome must never repeat.
    """
    first_seen = qualifying_changes(changes).dropDuplicates(["VanID"])
    writer = (to_payloads(first_seen).writeStream.format("parquet").outputMode("append")
              .option("path", outbox).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_drained:
        query.awaitTermination()
    return query


def welcome_new_files(changes: DataFrame, sent_log: str, checkpoint: str) -> StreamingQuery:
    """One run over the change files that no earlier run has read; each contact is welcomed once.

    The checkpoint remembers the files, so a run's work depends on what has arrived since
    the last one and not on the length of the history. A change that arrives late is
    in a new file and found, whatever its time. The files are marked as
    read after their contacts are in the sent log: a run that stops in between reads
    them again and finds the contacts already there.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        emit_once(batch.sparkSession, batch, sent_log)

    query = changes.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_welcome_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the change table into an outbox, drain it and return the outbox."""
    state_dir = state_dir or new_run_dir(spark, "welcome_stream")
    source = table_stream(spark, tables_dir, "contact_changes", CONTACT_CHANGES)
    start_welcome_stream(source, f"{state_dir}/outbox", f"{state_dir}/checkpoint")
    return spark.read.schema(welcome_payload_stream(source).schema).parquet(f"{state_dir}/outbox")


# Independent DuckDB statement of the drained outbox, over the change table
# registered as a view under its name. Tests compare the stream with it.
WELCOME_STREAM_SQL = """
select VanID as vanid, changed_at, Phone as phone_number, '4101' as campaign_id,
  coalesce(FirstName, 'Friend') as first_name, coalesce(LastName, 'Friend') as last_name, true as opt_in,
  [{'name': 'EA API Member'}] as groups
from contact_changes
where not changed_by_self and PhoneOptInStatus = 1
  and case when regexp_full_match(DateCreated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and left(DateCreated, 4) <> '0000'
      then try_strptime(DateCreated, '%Y-%m-%d')::date end = cast(changed_at as date)
"""
