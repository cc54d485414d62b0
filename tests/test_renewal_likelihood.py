"""The chance of another gift: what it may look at, and how well it ranks donors."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from supporter_analytics.plans.giving import valid_gifts
from supporter_analytics.plans.renewal_likelihood import renewal_likelihood, run_renewal_likelihood
from supporter_analytics.sources.tables import read_table

from conftest import DATA_ROOT

GIFT = "vanid long, datereceived timestamp_ntz, amount decimal(18,2)"


def _scores(df) -> dict:
    return {r.vanid: r.likelihood for r in df.collect()}


def test_ranks_and_calibrates_donors(spark):
    folder = os.path.join(DATA_ROOT, "sf0.1")
    scores = _scores(run_renewal_likelihood(spark, folder))
    gifts = valid_gifts(read_table(spark, folder, "contributions"))
    year = F.year("datereceived")
    assert scores.keys() == {r.vanid for r in gifts.where(year == 2020).select("vanid").distinct().collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    later = {r.vanid for r in gifts.where((year == 2021) & (F.month("datereceived") < 9)).select("vanid").distinct().collect()}
    ordered = sorted(scores, key=scores.get)
    gave = [v in later for v in ordered]
    # Pairs in the right order; equal scores are too rare here to matter.
    right, without = 0, 0
    for g in gave:
        right, without = (right + without, without) if g else (right, without + 1)
    assert right / (sum(gave) * without) >= 0.58
    assert abs(sum(scores.values()) / len(scores) - sum(gave) / len(gave)) < 0.1


def test_later_gifts_change_nothing(spark, sf_dir):
    gifts = valid_gifts(read_table(spark, sf_dir, "contributions"))
    before = _scores(renewal_likelihood(gifts))
    after = _scores(renewal_likelihood(gifts.where(F.col("datereceived") < datetime(2021, 1, 1))))
    assert before.keys() == after.keys() and all(abs(after[v] - s) < 1e-3 for v, s in before.items())


def test_nothing_to_learn_from(spark):
    new = spark.createDataFrame([(1, datetime(2020, 5, 1), 10), (1, datetime(2021, 5, 1), 10), (2, datetime(2021, 5, 1), 10)],
                                "vanid long, datereceived timestamp_ntz, amount int")
    assert _scores(renewal_likelihood(new)) == {1: 0.5}
    assert _scores(renewal_likelihood(new.limit(0))) == {}


def test_all_or_none_gave_again(spark):
    """With one outcome only, the chances go to that side."""
    rows = [(i, datetime(y, 3, 1 + i), None) for i in range(5) for y in (2019, 2020)]
    assert all(s > 0.9 for s in _scores(renewal_likelihood(spark.createDataFrame(rows, GIFT))).values())
    rows = [(i + 10 * (y == 2020), datetime(y, 3, 1 + i), None) for i in range(5) for y in (2019, 2020)]
    assert all(s < 0.1 for s in _scores(renewal_likelihood(spark.createDataFrame(rows, GIFT))).values())
