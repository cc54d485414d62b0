"""Running reply counts per broadcast over the text feed read as a stream.

Two checkpointed streaming queries over the same feed each add small
per-broadcast increments per micro-batch:

* replies and opt-out replies: every reply counts, so each batch's counts
  are simply added (no state);
* distinct repliers: Spark's streaming deduplication keeps each
  (broadcast, member) pair seen so far in its state store, so a batch adds
  only members new to that broadcast, even across batches.

The running report is the sum of the increments, cheap to read at any time.
There is no watermark: late replies count and nothing is dropped; the
deduplication state grows with the distinct pairs and lies on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from supporter_analytics.functions.rules import is_true
from supporter_analytics.schemas import TEXT_MESSAGES
from supporter_analytics.session import new_run_dir
from supporter_analytics.streaming.sinks import table_stream, read_partials, write_partials

CAMPAIGN = 4101

REPLY_INCREMENTS = StructType([
    StructField("broadcast_id", LongType(), True),
    StructField("responses", LongType(), True),
    StructField("opt_out_replies", LongType(), True),
])

MEMBER_INCREMENTS = StructType([
    StructField("broadcast_id", LongType(), True),
    StructField("new_respondents", LongType(), True),
])


def campaign_replies(texts: DataFrame, campaign: int = CAMPAIGN) -> DataFrame:
    return texts.where((F.col("direction") == "incoming") & (F.col("campaign_id") == campaign)
                       & F.col("broadcast_id").isNotNull())


def reply_increments(batch: DataFrame) -> DataFrame:
    return batch.groupBy("broadcast_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(is_true("is_opt_out")).alias("opt_out_replies"),
    )


def member_increments(first_seen: DataFrame) -> DataFrame:
    return first_seen.groupBy("broadcast_id").agg(F.count(F.lit(1)).alias("new_respondents"))


def reply_counts(replies: DataFrame, members: DataFrame) -> DataFrame:
    """Add up the stored increments into the running counts per broadcast."""
    totals = replies.groupBy("broadcast_id").agg(
        F.sum("responses").cast("long").alias("responses"),
        F.sum("opt_out_replies").cast("long").alias("opt_out_replies"),
    )
    respondents = members.groupBy("broadcast_id").agg(F.sum("new_respondents").cast("long").alias("unique_respondents"))
    return totals.join(respondents, "broadcast_id", "left").select(
        "broadcast_id", "responses", F.coalesce("unique_respondents", F.lit(0).cast("long")).alias("unique_respondents"),
        "opt_out_replies",
    )


def start_reply_stream(source: DataFrame, state_dir: str, campaign: int = CAMPAIGN, until_drained: bool = True) -> list[StreamingQuery]:
    """Count the feed into ``state_dir``. With ``until_drained=False`` the returned queries keep running."""
    replies = campaign_replies(source, campaign)
    first_seen = replies.select("broadcast_id", "member_id").dropDuplicates(["broadcast_id", "member_id"])
    return [
        write_partials(rows, count, ["broadcast_id"], f"{state_dir}/{name}", f"{state_dir}/checkpoints/{name}", until_drained)
        for name, rows, count in (("replies", replies, reply_increments), ("members", first_seen, member_increments))
    ]


def stored_reply_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running counts of all batches written to ``state_dir`` so far."""
    return reply_counts(read_partials(spark, f"{state_dir}/replies", REPLY_INCREMENTS),
                        read_partials(spark, f"{state_dir}/members", MEMBER_INCREMENTS))


def run_reply_stream(spark: SparkSession, source: DataFrame, state_dir: str, campaign: int = CAMPAIGN) -> DataFrame:
    """Process what the feed holds now and return the running counts."""
    start_reply_stream(source, state_dir, campaign)
    return stored_reply_counts(spark, state_dir)


def run_broadcast_replies_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Read the text table as a stream, drain it and return the reply counts."""
    source = table_stream(spark, tables_dir, "text_messages", TEXT_MESSAGES)
    return run_reply_stream(spark, source, state_dir or new_run_dir(spark, "broadcast_replies_stream"))
