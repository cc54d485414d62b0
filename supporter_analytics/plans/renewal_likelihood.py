"""How likely last year's donors are to give again, for calling the right ones first.

The model looks at each donor as of a New Year's Day: how recently, how often
and how much they had given by then. It learns from the year before, whose
outcome is known, and scores the donors of the year that has just ended.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supporter_analytics.plans.giving import valid_gifts
from supporter_analytics.sources.tables import read_table

FEATURES = ("days_since_gift", "gifts_last_year", "months_last_year", "given_last_year", "years_before", "gave_in_season")
# What is said of donors when there is no earlier year to learn from.
UNKNOWN = 0.5


def donor_history(gifts: DataFrame, year: int, months: int = 8) -> DataFrame:
    """Donors of the year before ``year``, with features from gifts before it.

    ``again`` tells whether they gave in the first ``months`` months of ``year``, as far as ``gifts`` reach.
    """
    new_year, season = datetime(year, 1, 1), datetime(year, months + 1, 1) if months < 12 else datetime(year + 1, 1, 1)
    received = F.col("datereceived")
    before, last_year = received < new_year, (received < new_year) & (received >= datetime(year - 1, 1, 1))
    amount = F.greatest(F.col("amount").cast("double"), F.lit(0.0))
    bits = lambda when, place: F.bit_count(F.coalesce(F.bit_or(F.when(when, F.expr(f"shiftleft(1L, {place})"))), F.lit(0).cast("long")))
    return (
        gifts.where(received < season)
        .groupBy("vanid")
        .agg(
            F.log1p(F.datediff(F.lit(new_year), F.max(F.when(before, received)))).alias("days_since_gift"),
            F.log1p(F.count_if(last_year)).alias("gifts_last_year"),
            bits(last_year, "month(datereceived)").cast("double").alias("months_last_year"),
            F.log1p(F.sum(F.when(last_year, amount).otherwise(0.0))).alias("given_last_year"),
            F.log1p(bits(received < datetime(year - 1, 1, 1), f"least({year} - year(datereceived), 62)")).alias("years_before"),
            F.max((last_year & (F.month(received) <= months)).cast("double")).alias("gave_in_season"),
            F.max((~before).cast("double")).alias("again"),
        )
        .where("gifts_last_year > 0")
    )


def renewal_likelihood(gifts: DataFrame, year: int = 2021, months: int = 8) -> DataFrame:
    """Each donor of the year before ``year``, with the chance of a gift in the first ``months`` months of ``year``.

    Gifts received in ``year`` or later are never read. Without donors two years
    back there is nothing to learn from, and every donor gets one half.
    """
    known = gifts.where(F.col("datereceived") < datetime(year, 1, 1))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = vectors.transform(donor_history(known, year - 1, months)).select("features", F.col("again").alias("label"))
    donors = donor_history(known, year, months)
    if past.isEmpty():
        return donors.select("vanid", F.lit(UNKNOWN).alias("likelihood"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(past)
    return model.transform(vectors.transform(donors)).select("vanid", vector_to_array("probability")[1].alias("likelihood"))


# ---------------------------------------------------------------- jobs

def run_renewal_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each donor of 2020 gives again by the end of August 2021."""
    return renewal_likelihood(valid_gifts(read_table(spark, tables_dir, "contributions")))
