"""Running a stream to completion with an idempotent per-batch sink.

Each micro-batch writes its partial counts into a folder of its own. If a run
stops after writing a batch but before committing it, the restart replays the
same batch id and overwrites the same folder, so rows are neither lost nor counted twice.
The final result is a batch aggregation over the stored counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from supporter_analytics.sources.sinks import latest_version, publish_version, read_log, read_version

BATCHES_TOGETHER = 100


def table_stream(spark: SparkSession, tables_dir: str, table: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """``<tables_dir>/<table>.parquet`` as a stream, stored as one file or as a folder that files arrive in."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        return file_stream(spark, tables_dir, schema, f"{table}.parquet", files_per_batch)
    return file_stream(spark, path, schema, files_per_batch=files_per_batch)


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, read in arrival order.

    ``files_per_batch`` caps the files in one micro-batch (None takes every
    new file); the jobs here give the same result for any batching.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_partials(source: DataFrame, partial: Callable[[DataFrame], DataFrame], keys: Sequence[str], table: str,
                   checkpoint: str, until_drained: bool = True) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to ``table``: counts by ``keys``.

    After every ``BATCHES_TOGETHER`` batches, all counts so far are added up into one small
    table, so a reader opens a limited number of files however long the stream has run.

    With ``until_drained`` the query processes what is available now and
    stops; otherwise it keeps running and the caller owns the query.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, group = batch.sparkSession, batch_id // BATCHES_TOGETHER
        counts = partial(batch)
        if group and batch_id % BATCHES_TOGETHER == 0:
            # Earlier batches are complete, so a replay of this one finds the same sums already published.
            before = read_partials(spark, table, counts.schema)
            sums = [F.sum(name).cast(counts.schema[name].dataType).alias(name) for name in counts.columns if name not in keys]
            publish_version(before.groupBy(*keys).agg(*sums).coalesce(1), f"{table}/sums", group)
        counts.write.mode("overwrite").parquet(f"{table}/group={group}/batch_id={batch_id}")

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_drained:
        query.awaitTermination()
    return query


def read_partials(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest sums and the counts of all batches since, or no rows before the first batch."""
    group = latest_version(spark, f"{table}/sums") or 0
    since = read_log(spark, f"{table}/group={group}", schema).select(schema.names)
    return since.union(read_version(spark, f"{table}/sums", group).select(schema.names)) if group else since
