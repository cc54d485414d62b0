"""Apply an outside action to every row and keep going after a rejection.

The action (a CRM call, a texting-service request) runs inside the tasks,
batch by batch through ``mapInArrow``; a failing row becomes an error
record instead of stopping the run. This is the one place where rows go
through Python, because the work is a call to another system.

Spark may run a task more than once (a lost executor, a speculative copy),
so the action is applied at least once per row: actions must be
idempotent. Callers store the outcomes once (``store_outcomes``) before
deriving anything from them, so later steps never re-run the action.

Where a second call does harm (nobody wants a second welcome text),
``apply_once`` keeps a journal next to the rows and calls at most once, even
if the whole job dies and starts again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from supporter_analytics.sources.sinks import append_log, read_log

ERROR_LIMIT = 999
NO_ANSWER = "unknown: the run stopped before the answer was stored"


def apply_with_outcome(
    df: DataFrame,
    action: Callable[..., object],
    args: Sequence[str],
    result_type: DataType,
    partitions: int | None = None,
    once: bool = False,
) -> DataFrame:
    """Call ``action(*row[args])`` for each row; add ``result`` and ``error``.

    ``result`` is what the action returned (NULL when it raised); ``error``
    is the exception text cut to 999 characters (NULL when it returned).
    ``partitions`` sets how many tasks call the outside system at once; by
    default one for each core, however the rows are stored. With ``once``, rows are
    read as they are stored, and a task that Spark starts again calls nothing:
    its rows get no result and the error ``NO_ANSWER``.
    """
    arg_names = list(args)
    limit = ERROR_LIMIT
    schema = StructType(
        list(df.schema.fields)
        + [StructField("result", result_type, True), StructField("error", StringType(), True)]
    )
    result_arrow = to_arrow_type(result_type)

    def run(batches):
        import pyarrow as pa

        started_again = once and TaskContext.get().attemptNumber() > 0
        for batch in batches:
            results, errors = [], []
            if started_again:
                results, errors = [None] * len(batch), [NO_ANSWER] * len(batch)
            columns = [batch.column(name).to_pylist() for name in arg_names]
            for values in () if started_again else zip(*columns):
                try:
                    results.append(action(*values))
                    errors.append(None)
                except Exception as exc:
                    results.append(None)
                    errors.append(str(exc)[:limit])
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(results, result_arrow), pa.array(errors, pa.string())],
                names=list(batch.schema.names) + ["result", "error"],
            )

    source = df if once else df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism)
    return source.mapInArrow(run, schema)


def store_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Write outcomes once and return them as stored, so nothing re-runs the action."""
    outcomes.write.mode("errorifexists").parquet(path)
    return outcomes.sparkSession.read.parquet(path)


def store_due(rows: DataFrame, folder: str) -> None:
    """Store the rows that ``apply_once`` will work on, each with its own ``row_id``."""
    rows.withColumn("row_id", F.uuid()).write.parquet(f"{folder}/due")


def apply_once(spark: SparkSession, folder: str, action: Callable[..., object], args: Sequence[str],
               result_type: DataType, rows_at_once: int = 10_000) -> DataFrame:
    """Call ``action`` at most once for each row of ``<folder>/due``, whatever stops the job.

    Rows go in portions of about ``rows_at_once``. A portion is first stored in
    ``<folder>/started`` and then worked on; every task adds its answers to
    ``<folder>/answers`` as soon as it ends, not when the whole portion is through. A job that
    starts again leaves out all started rows. Those without a stored answer may
    or may not have gone out: they are logged with the error ``NO_ANSWER``, for people to decide.

    Returns the answers: the due rows with ``result`` and ``error``, exactly one for each.
    """
    if spark.sparkContext.getConf().get("spark.speculation", "false") == "true":
        raise ValueError("a speculative copy of a task would take the place of the one that calls; set spark.speculation to false")
    due = spark.read.parquet(f"{folder}/due")
    answered = StructType([*due.schema.fields, StructField("result", result_type), StructField("error", StringType())])
    answers = f"{folder}/answers"
    waiting = due.join(read_log(spark, f"{folder}/started", due.schema).select("row_id"), "row_id", "left_anti").select(due.columns)
    portions = -(-waiting.count() // rows_at_once)
    for number in range(portions):
        portion = f"{folder}/started/portion=p{uuid.uuid4().hex}"
        chosen = waiting.where(F.pmod(F.xxhash64("row_id"), F.lit(portions)) == number)
        chosen.repartition(spark.sparkContext.defaultParallelism).write.parquet(portion)
        outcomes = apply_with_outcome(spark.read.schema(due.schema).parquet(portion), action, args, result_type, once=True)
        # Version 2 of the commit puts a task's file in place when the task ends.
        outcomes.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(answers)
    lost = read_log(spark, f"{folder}/started", due.schema).select(due.columns).join(
        read_log(spark, answers, answered).select("row_id"), "row_id", "left_anti"
    )
    unknown = lost.select(*due.columns, F.lit(None).cast(result_type).alias("result"), F.lit(NO_ANSWER).alias("error"))
    append_log(unknown, answers)
    return read_log(spark, answers, answered)


def outcome_counts(outcomes: DataFrame, ok: F.Column) -> DataFrame:
    """One row: rows found, successes and errors (found = successes + errors)."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("errors"),
    )
