"""Joins for two uneven cases: a key that holds very many rows, and a few keys in a very large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many keys at most get their rows dealt out; only these can hold more than a thousandth of all rows.
HEAVY_KEYS = 1000


def split_join(rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "left", parts: int = 64,
               spread_by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Join ``rows`` with ``lookup`` on ``key`` so that no task gets all rows of a frequent key.

    Spark deals a join's rows out by key, and cannot split a frequent key
    afterwards where the other side is an aggregate on it. Here the most frequent keys are found
    first. Their rows are spread over ``parts`` tasks by the values of ``spread_by`` (all columns,
    unless given), and their few lookup rows are copied to each of these. Rows with a NULL key
    match nothing and are spread as well. ``how`` is ``left`` or ``inner``.

    ``weight`` names a column of a stored ``lookup`` that tells how many rows each key has;
    without it, the rows are counted.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how is 'left' or 'inner', not {how!r}")
    keys = [key] if isinstance(key, str) else list(key)
    if weight:
        counted = lookup.select(*keys, F.col(weight).alias("_n"))
    else:
        counted = rows.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    most = counted.where(F.col("_n") > parts).orderBy(F.desc("_n")).limit(HEAVY_KEYS)
    heavy = F.broadcast(most.select(*keys, F.lit(True).alias("_heavy")))
    spread = F.pmod(F.xxhash64(*(spread_by or rows.columns)), F.lit(parts)).cast("int")
    no_match = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    dealt = rows.join(heavy, keys, "left").withColumn("_part", F.when(F.col("_heavy") | no_match, spread).otherwise(0))
    copies = F.when(F.col("_heavy"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    copied = lookup.join(heavy, keys, "left").withColumn("_part", F.explode(copies)).drop("_heavy")
    return dealt.drop("_heavy").join(copied, [*keys, "_part"], how).drop("_part")


def rows_of(table: DataFrame, chosen: DataFrame, key: str, most: int = 1_000_000) -> DataFrame:
    """The rows of a large table whose ``key`` occurs in ``chosen``, a stored table.

    Up to ``most`` chosen keys go to every task, and ``table`` is cut where it
    is read, without a shuffle. More keys than that are joined as usual.
    """
    keys = chosen.select(key)
    few = keys.limit(most + 1).count() <= most
    return table.join(F.broadcast(keys) if few else keys, key, "left_semi")
