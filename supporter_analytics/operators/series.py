"""Daily or weekly count series.

Two counts per day (joins and leaves, subscribes and unsubscribes) are
computed in one pass: every input row emits one tagged event per series it
belongs to and a single aggregate counts both tags per day. That reads the
table once and shuffles only map-side partial counts, where a pair of
separate aggregates joined with a full outer join would read it twice.
The result is the same as that full outer join on equal days: a NULL day
matches nothing and forms its own row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def two_series_counts(
    df: DataFrame,
    first_day: Column,
    second_day: Column,
    in_second: Column,
    keys: Sequence[str] = (),
    day: str = "date",
    first: str = "first_count",
    second: str = "second_count",
) -> DataFrame:
    """Count rows per ``(keys, day)`` in two series.

    Every row is in the first series on ``first_day``; rows where
    ``in_second`` holds are also in the second series on ``second_day``.
    Counts are 0 where a day has no rows of a series.
    """
    events = F.array_compact(
        F.array(
            F.struct(first_day.alias("d"), F.lit(1).alias("a"), F.lit(0).alias("b")),
            F.when(F.coalesce(in_second, F.lit(False)),
                   F.struct(second_day.alias("d"), F.lit(0).alias("a"), F.lit(1).alias("b"))),
        )
    )
    exploded = df.select(*keys, F.explode(events).alias("e"))
    return exploded.groupBy(*keys, F.col("e.d").alias(day)).agg(
        F.sum("e.a").cast("long").alias(first),
        F.sum("e.b").cast("long").alias(second),
    )


def running_total(df: DataFrame, value: Column, order: str, out: str,
                  partition: Sequence[str] = ()) -> DataFrame:
    """Add the cumulative sum of ``value`` up to and including each row.

    Without ``partition`` the window is global and runs in one task; use it
    only on aggregated series (one row per day), never on raw rows.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(out, F.sum(value).over(w))
