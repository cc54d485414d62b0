"""Joins with a frequent key, and of few donors with all contacts."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from supporter_analytics.operators.joins import rows_of, split_join
from supporter_analytics.plans import giving, supporters
from supporter_analytics.sources.tables import read_table


@contextmanager
def settings(spark, **values):
    """Plan without broadcasting by size, and with as many tasks as partitions."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_no_task_gets_a_whole_frequent_key(spark, how):
    rows = [(i, None if i % 3 == 0 else "hot" if i % 3 == 1 else f"k{i % 50}") for i in range(6000)]
    table = spark.createDataFrame(rows, "id long, key string")
    lookup = table.where("key <> 'k5'").groupBy("key").agg(F.count("*").alias("n"))
    with settings(spark):
        found = split_join(table, lookup, "key", how).withColumn("task", F.spark_partition_id()).collect()
        plain = table.join(lookup, "key", how).withColumn("task", F.spark_partition_id()).collect()
    assert Counter((r.id, r.key, r.n) for r in found) == Counter((r.id, r.key, r.n) for r in plain)
    largest = lambda joined, key: max(Counter(r.task for r in joined if r.key == key).values(), default=0)
    assert largest(plain, "hot") == 2000 and largest(found, "hot") < 600
    assert largest(found, None) < 600


def test_members_without_a_phone_are_spread(spark, sf_dir):
    members = read_table(spark, sf_dir, "text_members").withColumn("phone_number", F.when(F.col("id") % 3 > 0, F.col("phone_number")))
    with settings(spark):
        matched = supporters.text_list_contact_match(members, read_table(spark, sf_dir, "contacts"))
        tasks = Counter(r.task for r in matched.where("phone IS NULL").select(F.spark_partition_id().alias("task")).collect())
    assert max(tasks.values()) < sum(tasks.values()) / 3


@pytest.mark.parametrize("most", [2, 100])
def test_rows_of_chosen_keys(spark, most):
    table, chosen = spark.range(50), spark.createDataFrame([(3,), (3,), (7,), (99,)], "id long")
    assert sorted(r.id for r in rows_of(table, chosen, "id", most).collect()) == [3, 7]


@pytest.mark.parametrize("report", [
    lambda gifts, contacts: giving.donor_summary(gifts, contacts),
    lambda gifts, contacts: giving.first_time_donors(gifts, contacts, datetime(2021, 8, 18, 12)),
    lambda gifts, contacts: giving.renewing_donors(gifts, contacts),
    lambda gifts, contacts: giving.lapsed_major_donors(gifts, contacts),
])
def test_contacts_are_cut_before_they_are_shuffled(spark, sf_dir, report):
    with settings(spark):
        found = report(read_table(spark, sf_dir, "contributions"), read_table(spark, sf_dir, "contacts"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    # From the scan upwards: the cut by the chosen donors comes first, then the shuffle.
    above = plan[: plan.index("contacts.parquet")].splitlines()
    steps = [re.sub(r"^[\s:+*()\d-]*", "", line).split()[0] for line in reversed(above[:-1])]
    assert steps.index("BroadcastHashJoin") < next(i for i, s in enumerate(steps) if s == "Exchange")
