"""Sinks: report tables, append-only logs, outboxes and versioned tables.

Nothing here deletes or overwrites what an earlier run wrote: reports go to a fresh
folder, logs are appended to, and a merged table is published as a new version
next to the old ones.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION_DIR = re.compile(r"version=(\d+)")


_NOTHING_STORED = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def nothing_stored(exc: Exception) -> bool:
    """The read failed because nothing has been written at the path yet."""
    return isinstance(exc, AnalysisException) and exc.getCondition() in _NOTHING_STORED


def write_report(df: DataFrame, path: str, order: Sequence | None = None) -> DataFrame:
    """Write a report table (sorted when ``order`` is given) and return it as stored.

    Returning the stored table cuts the lineage: later use reads the written
    files instead of recomputing the plan.
    """
    out = df.orderBy(*order) if order else df
    out.write.mode("errorifexists").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.orderBy(*order) if order else stored


def append_log(df: DataFrame, path: str) -> bool:
    """Append rows to a log table; an empty batch writes nothing.

    Logs may gain columns over time: new files carry the wider schema and
    ``read_log`` merges them. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    df.write.mode("append").parquet(path)
    return True


def read_log(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a log written by ``append_log``, merging schemas across appends."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as exc:
        if schema is not None and nothing_stored(exc):
            return spark.createDataFrame([], schema)
        raise


def _file_system(spark: SparkSession, path: str):
    """Hadoop's view of a path: the path, and what lists and renames on its file system."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    place = hadoop.Path(path)
    return hadoop, place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def publish_version(df: DataFrame, root: str, version: int, unless_same_as: DataFrame | None = None) -> bool:
    """Store one full version of a table as ``root/version=<n>``, all at once or not at all.

    The rows are written to a hidden folder, which then takes the version's
    name. A job that dies while it writes leaves no version behind. Of two writers of the same number
    the first one wins; the other gets False and has to start from the new
    version. This needs a file system that renames folders in one step, such as HDFS.
    Rows that equal those of ``unless_same_as`` are not published, which counts as done.
    """
    spark = df.sparkSession
    hidden = f"{root}/_new-{uuid.uuid4().hex}"
    df.write.parquet(hidden)
    hadoop, source, files = _file_system(spark, hidden)
    if unless_same_as is not None:
        written = spark.read.schema(df.schema).parquet(hidden)
        if written.count() == unless_same_as.count() and written.exceptAll(unless_same_as).isEmpty():
            files.delete(source, True)
            return True
    target = hadoop.Path(f"{root}/version={version}")
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(source), files.makeQualified(target), no_overwrite)
    except Py4JJavaError as exc:
        if not files.exists(target):
            raise exc
        files.delete(source, True)
        return False
    return True


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest published version number, or None when the table has none yet.

    Only the names of the version folders are listed, no data files.
    """
    _, place, files = _file_system(spark, root)
    if not files.exists(place):
        return None
    found = [_VERSION_DIR.fullmatch(status.getPath().getName()) for status in files.listStatus(place)]
    return max((int(name.group(1)) for name in found if name), default=None)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """One published version."""
    return spark.read.parquet(f"{root}/version={version}")
