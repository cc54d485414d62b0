"""Table scans (parquet folders or catalog tables), cast to the declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supporter_analytics.schemas import TABLES


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, casting where the stored type differs.

    Casts that are no-ops are removed by the optimizer, so filters and column
    pruning still reach the parquet scan.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            raise ValueError(f"input is missing column {field.name!r}")
        col = F.col(field.name)
        if stored[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), TABLES[name])


def read_catalog_table(spark: SparkSession, qualified_name: str, name: str) -> DataFrame:
    """Read an input registered in the catalog (for example ``crm.contacts``)."""
    return conform(spark.read.table(qualified_name), TABLES[name])
