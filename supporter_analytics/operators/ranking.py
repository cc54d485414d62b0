"""Pick one row or element per key.

Per-key "first" and "latest" choices are written as aggregates over a struct
(``min``/``max`` compare structs field by field) rather than as
``row_number`` windows. An aggregate combines map-side before the shuffle,
so a donor with millions of gifts costs one partial row per task instead of
sending every row of that donor to a single task. The trailing struct fields
make ties resolve the same way on every run and every partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def earliest_per_key(
    df: DataFrame,
    key: Sequence[str] | str,
    order: str,
    carry: Sequence[str],
    latest: bool = False,
) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``latest``, the
    largest) ``order`` value, with ``carry`` columns from that same row.

    Ties on ``order`` pick the row with the smallest (largest) ``carry`` values.
    Rows whose ``order`` is NULL lose to any dated row.
    """
    keys = _names(key)
    carry = [c for c in carry if c != order and c not in keys]
    packed = F.struct(F.col(order).isNotNull().alias("_has") if latest else F.col(order).isNull().alias("_none"),
                      F.col(order).alias(order), *[F.col(c) for c in carry])
    pick = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(
        *keys, F.col(f"_pick.{order}").alias(order), *[F.col(f"_pick.{c}").alias(c) for c in carry]
    )


def latest_element(arr: Column, order_field: str, undated_newest: bool = True) -> Column:
    """The element of an array of structs with the latest ``order_field``.

    NULL elements are skipped. An element whose ``order_field`` is NULL counts
    as newest when ``undated_newest`` (as in a descending sort with NULLs
    first), else as oldest. Ties are broken on the remaining fields, so the
    choice is deterministic. NULL for an empty or NULL array.
    """
    present = F.filter(arr, lambda e: e.isNotNull())
    rank_undated = (lambda e: e[order_field].isNull()) if undated_newest else (lambda e: e[order_field].isNotNull())
    keyed = F.transform(present, lambda e: F.struct(rank_undated(e).alias("_r"), e[order_field].alias("_o"), e.alias("_e")))
    return F.array_max(keyed)["_e"]


def holds_value(arr: Column, field: str, value: str) -> Column:
    """The array of structs has an element whose ``field`` equals ``value`` exactly."""
    return F.coalesce(F.exists(arr, lambda e: e[field] == F.lit(value)), F.lit(False))


def count_value(arr: Column, field: str, value: str) -> Column:
    """How many elements of the array of structs have ``field`` equal to ``value``."""
    return F.coalesce(F.size(F.filter(arr, lambda e: e[field] == F.lit(value))), F.lit(0))


def first_by_priority(arr: Column, field: str, ranking: Sequence[str]) -> Column:
    """The highest-priority value of ``field`` held in an array of structs.

    ``ranking`` lists the values from highest to lowest priority; values not in
    it are ignored (exact, case-sensitive match). NULL when none is held.
    """
    order = F.array(*[F.lit(v) for v in ranking])
    ranks = F.transform(arr, lambda e: F.array_position(order, e[field]))
    best = F.array_min(F.filter(ranks, lambda r: r > 0))
    return F.when(best.isNotNull(), F.element_at(order, best.cast("int")))
