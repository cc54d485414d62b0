"""Relationship loads: apply a spreadsheet of contact relationships to the CRM.

The edge list arrives as text (ids typed or looked up in a spreadsheet).
Rows with a missing field or the spreadsheet's ``#N/A`` marker are dropped;
every other row is either applied or logged as an error. An id that is not
a whole number is an error row (``invalid id``), not a crash, so one bad
row never stops the run and the edges already applied are always logged.

Edges are not deduplicated: a repeated row is applied again, and so is a
whole rerun. The action must therefore be idempotent on the CRM side.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from supporter_analytics.functions.rules import NOT_AVAILABLE, strict_bigint
from supporter_analytics.operators.outcomes import apply_with_outcome, outcome_counts, store_outcomes
from supporter_analytics.session import new_run_dir
from supporter_analytics.sources.jdbc import read_query
from supporter_analytics.schemas import RELATIONSHIP_ERRORS
from supporter_analytics.sources.sinks import append_log, read_log
from supporter_analytics.sources.tables import read_table, table_path

INVALID_ID = "invalid id"
STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
FIELDS = ("primary_contact_vanid", "secondary_contact_vanid", "relationship_type_id")

# The source filter, also sent to a database as its predicate (read_relationship_input).
SOURCE_PREDICATE = (
    "primary_contact_vanid is not null and secondary_contact_vanid is not null "
    "and relationship_type_id is not null and relationship_type_id <> '#N/A'"
)

EdgeHandler = Callable[[int, int, int], None]


def source_rows(edges: DataFrame) -> DataFrame:
    """Rows with all three fields present and a type other than ``#N/A``; repeats kept."""
    return edges.where(
        F.col(FIELDS[0]).isNotNull() & F.col(FIELDS[1]).isNotNull() & F.col(FIELDS[2]).isNotNull()
        & (F.col(FIELDS[2]) != NOT_AVAILABLE)
    )


def clean_relationship_edges(edges: DataFrame) -> DataFrame:
    """Kept rows with their ids converted to bigint (NULL when not a whole number)."""
    converted = source_rows(edges).select(
        strict_bigint(FIELDS[0]).alias("primary_vanid"),
        strict_bigint(FIELDS[1]).alias("secondary_vanid"),
        strict_bigint(FIELDS[2]).alias("relationship_id"),
    )
    return converted.withColumn(
        "valid",
        F.col("primary_vanid").isNotNull() & F.col("secondary_vanid").isNotNull()
        & F.col("relationship_id").isNotNull(),
    )


def apply_relationships(edges: DataFrame, handler: EdgeHandler, as_of: datetime,
                        partitions: int | None = None) -> DataFrame:
    """Apply each valid edge with ``handler``; one outcome row per kept row.

    ``handler(primary, secondary, relationship_type)`` raises to reject an
    edge. Every row of a run carries the same whole-second stamp, ``as_of``.
    """
    stamp = as_of.strftime(STAMP_FORMAT)
    cleaned = clean_relationship_edges(edges)

    def apply_edge(primary, secondary, relationship, valid):
        if not valid:
            raise ValueError(INVALID_ID)
        handler(primary, secondary, relationship)
        return "success"

    applied = apply_with_outcome(
        cleaned, apply_edge, ["primary_vanid", "secondary_vanid", "relationship_id", "valid"],
        StringType(), partitions,
    )
    return applied.select(
        "primary_vanid", "secondary_vanid", "relationship_id",
        F.when(F.col("error").isNull(), F.lit("success")).otherwise(F.lit("error")).alias("outcome"),
        F.lit(stamp).alias("stamped_at"),
        "error",
    )


def success_log_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "success").select(
        "primary_vanid", "secondary_vanid", "relationship_id", F.col("stamped_at").alias("applied_at")
    )


def error_log_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "error").select(
        "primary_vanid", "secondary_vanid", "relationship_id", F.col("stamped_at").alias("errored_at"), "error"
    )


def relationship_run_counts(outcomes: DataFrame) -> DataFrame:
    """Edges found, applied and failed in one run."""
    return outcome_counts(outcomes, F.col("outcome") == "success")


def relationship_error_log_summary(error_log: DataFrame) -> DataFrame:
    """How often each error was logged, in how many runs, and when first and last.

    Messages are compared exactly as stored; NULL is a message of its own.
    All rows of a run carry the same stamp, whose text order is time order.
    """
    return error_log.groupBy("error").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("errored_at").alias("runs"),
        F.min("errored_at").alias("first_errored_at"),
        F.max("errored_at").alias("last_errored_at"),
    )


def run_relationship_load(spark: SparkSession, edges: DataFrame, handler: EdgeHandler, as_of: datetime,
                          success_log: str, error_log: str, run_dir: str | None = None,
                          partitions: int | None = None) -> DataFrame:
    """One run: apply the edges, store the outcomes once, append both logs.

    Returns the stored outcomes. A log with no rows for this run is not
    written; logs accept added columns (``sources.sinks.read_log``).
    """
    run_dir = run_dir or new_run_dir(spark, "relationship_load")
    outcomes = store_outcomes(apply_relationships(edges, handler, as_of, partitions), f"{run_dir}/outcomes")
    append_log(success_log_rows(outcomes), success_log)
    append_log(error_log_rows(outcomes), error_log)
    return outcomes


def read_relationship_input(spark: SparkSession, url: str, table: str, row_id: str,
                            lower_bound: int, upper_bound: int, num_partitions: int,
                            properties: dict[str, str] | None = None) -> DataFrame:
    """The edge list read from a database with the source filter applied there.

    ``row_id`` is a numeric column of the stored table used only to split the
    read into parallel ranges; the three text fields come back exactly as
    stored, repeats kept.
    """
    query = f"(select {row_id}, {', '.join(FIELDS)} from {table} where {SOURCE_PREDICATE}) edges"
    rows = read_query(spark, url, query, properties, row_id, lower_bound, upper_bound, num_partitions)
    return rows.select(*FIELDS)


def run_clean_relationship_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spreadsheet edge list filtered and converted to integer ids."""
    return clean_relationship_edges(read_table(spark, tables_dir, "relationship_input"))


def run_relationship_error_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of all past relationship runs, grouped by message."""
    return relationship_error_log_summary(
        read_log(spark, table_path(tables_dir, "relationship_errors"), RELATIONSHIP_ERRORS)
    )


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statement of the cleaned edge list, over the input
# table registered as a view under its name. Tests compare the job with it.

_STRICT = ("case when regexp_full_match({c}, '[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+[ \\t\\n\\r\\f\\v]*') "
           "then try_cast(trim({c}, ' \t\n\r\f\v') as bigint) end")

CLEAN_RELATIONSHIP_EDGES_SQL = f"""
select p as primary_vanid, s as secondary_vanid, r as relationship_id,
  p is not null and s is not null and r is not null as valid
from (
  select {_STRICT.format(c="primary_contact_vanid")} as p, {_STRICT.format(c="secondary_contact_vanid")} as s,
    {_STRICT.format(c="relationship_type_id")} as r
  from relationship_input where {SOURCE_PREDICATE}
)
"""

RELATIONSHIP_ERROR_LOG_SUMMARY_SQL = """
select error, count(*) as errors, count(distinct errored_at) as runs, min(errored_at) as first_errored_at,
  max(errored_at) as last_errored_at
from relationship_errors group by error
"""
