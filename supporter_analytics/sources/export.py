"""The CRM's changed-contacts export, delivered as CSV files with a header.

Every file of the export is read (not only the first), columns are bound by
their header names rather than by position, and the declared types are
restored by casting. An empty field, like an empty string, reads as NULL;
surrounding spaces in values are kept. An export with no files yields no
rows with the usual columns, so a quiet window is not a failure.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from supporter_analytics.schemas import CONTACT_CHANGES
from supporter_analytics.sources.sinks import nothing_stored
from supporter_analytics.sources.tables import conform


def _files_by_header(spark: SparkSession, path: str, glob: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` with their columns, from all first lines in one job."""
    try:
        lines = spark.read.option("pathGlobFilter", glob).text(path)
    except AnalysisException as exc:
        if nothing_stored(exc):
            return {}
        raise
    first = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place")
    ).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    files: dict[tuple[str, ...], list[str]] = {}
    for row in first.collect():  # one line for each file
        if row.header:
            files.setdefault(tuple(next(csv.reader([row.header.removeprefix("\ufeff")]))), []).append(row.file)
    return files


def read_csv_export(spark: SparkSession, path: str, schema: StructType, glob: str = "*.csv",
                    optional: Sequence[str] = (), base: str | None = None, folder_column: str | None = None) -> DataFrame:
    """Read all CSV files under ``path`` by header and cast them to ``schema``.

    Files whose headers differ in order are read apart, so each value lands in
    the column that its own file names. Values may hold line breaks, and
    quotes written twice. Columns in ``optional`` may be missing: they are NULL.
    ``folder_column`` adds the text after ``<folder_column>=`` in the names of the folders below ``base``.
    """
    reader = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    if base:
        reader = reader.option("basePath", base)
    folders = [StructField(folder_column, StringType())] if folder_column else []
    wanted = StructType([*schema.fields, *folders])
    result = spark.createDataFrame([], wanted)
    for header, own in _files_by_header(spark, path, glob).items():
        raw = reader.schema(StructType([*[StructField(c, StringType()) for c in header], *folders])).csv(own)
        blanked = raw.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in header})
        missing = {c: F.lit(None).cast("string") for c in optional if c not in header}
        result = result.unionByName(conform(blanked.withColumns(missing), wanted))
    return result


def read_contact_export(spark: SparkSession, path: str, base: str | None = None, folder_column: str | None = None) -> DataFrame:
    """The changed-contacts export with its declared column types.

    The CRM delivers six fields; the time and the author of a change are read
    where an export has them.
    """
    return read_csv_export(spark, path, CONTACT_CHANGES, optional=("changed_at", "changed_by_self"), base=base, folder_column=folder_column)
