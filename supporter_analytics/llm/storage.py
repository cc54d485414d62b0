"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from supporter_analytics.session import new_run_dir

ASIDE = "_aside"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and read it back.

    The result no longer depends on how it was computed: an executor that is
    lost later costs only the tasks that were running on it.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(fields: StructType | StructField, more: str) -> StructType:
    """A schema of these fields, then those that ``more`` names with their types."""
    known = [fields] if isinstance(fields, StructField) else fields.fields
    return StructType([*known, *StructType.fromDDL(more).fields])


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """Keep the ``needed`` columns and pack all others into one, where no operator's own columns can clash with them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in needed]
    return docs.select(*needed, *([F.struct(*others).alias(ASIDE)] if others else []))


def put_back(result: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Unpack what ``set_aside`` packed.

    By default, columns that the operator added replace packed ones of the same name. With
    ``columns``, exactly these are returned, and packed ones stay as they were.
    """
    packed = result.schema[ASIDE].dataType.names if ASIDE in result.columns else []
    from_aside = {name: F.col(ASIDE)[name].alias(name) for name in packed}
    if columns is not None:
        return result.select(*[from_aside.get(name, F.col(f"`{name}`")) for name in columns])
    added = {name.lower() for name in result.columns if name != ASIDE}
    return result.select(*[name for name in result.columns if name != ASIDE], *[c for name, c in from_aside.items() if name.lower() not in added])
