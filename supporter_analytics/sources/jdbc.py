"""Read an input table from a database through JDBC.

The source filter travels to the database as a query, so only matching rows
leave it, and the read is split into parallel ranges of a numeric column so
that several tasks pull from the database at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query_table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ``query_table`` (a table name or a parenthesised, aliased query).

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query_table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()
