"""Connected components of links across a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supporter_analytics.operators.joins import split_join
from supporter_analytics.session import new_run_dir
from supporter_analytics.sources.sinks import write_report


def _kept(df: DataFrame) -> DataFrame:
    return write_report(df, new_run_dir(df.sparkSession, "components"))


def _with_lowest(links: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``b`` of each ``a``. The links of a centre are spread over many tasks."""
    lowest = _kept(links.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")))
    return split_join(links, lowest, "a", "inner", spread_by=["b"], weight="n").drop("n")


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in the links (``a``, ``b``), the smallest id it is connected to.

    Returns ``id`` and ``component_id``. In each round, every id hands its larger
    neighbours, then its smaller ones, on to the smallest neighbour it knows.
    Groups turn into stars within a few rounds, also long chains. Smallest
    neighbours are found by aggregation, and the joins split a centre with
    very many neighbours, so no task needs all links of an id. Ids linked only
    with themselves or with NULL are left out.
    """
    links = _kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = _with_lowest(larger).select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = _kept(smaller.where("a <> b").distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())
