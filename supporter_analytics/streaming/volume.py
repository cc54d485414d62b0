"""Weekly distinct text volume kept up to date over the text feed as a stream.

The stream deduplicates (week, direction, id) in Spark's state store, so a
repeated id counts once even when its copies arrive in different batches.
Each micro-batch then adds only its first-seen ids to per-week counts,
which are tiny. There is no watermark: a late text counts in its own week,
and the deduplication state is kept for every id seen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from supporter_analytics.functions.dates import first_monday_on_or_after, ntz, week_start
from supporter_analytics.schemas import TEXT_MESSAGES
from supporter_analytics.session import new_run_dir
from supporter_analytics.streaming.sinks import table_stream, read_partials, write_partials

SINCE = date(2021, 1, 1)

PARTIALS = StructType([
    StructField("week", DateType(), True),
    StructField("direction", StringType(), True),
    StructField("n", LongType(), True),
])


def first_seen_ids(texts: DataFrame, since=SINCE) -> DataFrame:
    """(week, direction, id) of texts in weeks starting on or after ``since``, deduplicated."""
    rows = texts.where(F.col("sent_at") >= ntz(first_monday_on_or_after(since))).select(
        week_start("sent_at").alias("week"), "direction", "id"
    )
    return rows.dropDuplicates(["week", "direction", "id"])


def weekly_partials(first_seen: DataFrame) -> DataFrame:
    return first_seen.groupBy("week", "direction").agg(F.count(F.lit(1)).alias("n"))


def weekly_volume(partials: DataFrame) -> DataFrame:
    """Sum the partial counts; weeks with no incoming text are absent."""
    totals = partials.groupBy("week", "direction").agg(F.sum("n").cast("long").alias("n"))
    return (
        totals.groupBy("week")
        .agg(F.max(F.when(F.col("direction") == "outgoing", F.col("n"))).alias("total_outgoing"),
             F.max(F.when(F.col("direction") == "incoming", F.col("n"))).alias("total_incoming"))
        .where(F.col("total_incoming").isNotNull())
    )


def start_volume_stream(source: DataFrame, state_dir: str, since=SINCE, until_drained: bool = True) -> StreamingQuery:
    """Count the feed into ``state_dir``. With ``until_drained=False`` the returned query keeps running."""
    return write_partials(first_seen_ids(source, since), weekly_partials, ["week", "direction"], f"{state_dir}/partials",
                          f"{state_dir}/checkpoint", until_drained)


def stored_weekly_volume(spark: SparkSession, state_dir: str) -> DataFrame:
    """The weekly volume of all batches written to ``state_dir`` so far."""
    return weekly_volume(read_partials(spark, f"{state_dir}/partials", PARTIALS))


def run_volume_stream(spark: SparkSession, source: DataFrame, state_dir: str, since=SINCE) -> DataFrame:
    """Process what the feed holds now and return the weekly volume."""
    start_volume_stream(source, state_dir, since)
    return stored_weekly_volume(spark, state_dir)


def run_weekly_message_volume_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Read the text table as a stream, drain it and return the weekly volume."""
    source = table_stream(spark, tables_dir, "text_messages", TEXT_MESSAGES)
    return run_volume_stream(spark, source, state_dir or new_run_dir(spark, "weekly_message_volume_stream"))
