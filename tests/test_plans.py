"""Plan properties: filters reach the scans, no Cartesian products, Python
only where an outside call needs it, and results independent of partitioning."""

import io
from contextlib import redirect_stdout

import pytest

from supporter_analytics.plans import attendance, giving, growth, welcome
from supporter_analytics.sources.tables import read_table

from compare import rows_of_spark


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def inputs(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


@pytest.mark.parametrize("build", [
    lambda s, d: giving.donor_summary(*inputs(s, d, "contributions", "contacts")),
    lambda s, d: giving.first_time_donors_backfill(*inputs(s, d, "contributions", "contacts")),
    lambda s, d: attendance.weekly_event_attendance(*inputs(s, d, "event_signups", "org_events")),
    lambda s, d: growth.sms_list_growth(*inputs(s, d, "text_members")),
    lambda s, d: welcome.welcome_batch_gaps(*inputs(s, d, "contact_changes")),
])
def test_no_cartesian_and_no_python(spark, sf_dir, build):
    plan = plan_text(build(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "MapInArrow" not in plan


def test_per_key_picks_use_no_window(spark, sf_dir):
    plan = plan_text(giving.first_gift_per_donor(*inputs(spark, sf_dir, "contributions")))
    assert "Window" not in plan


@pytest.mark.parametrize("build", [
    lambda s, d: giving.donor_summary(*inputs(s, d, "contributions", "contacts")),
    lambda s, d: giving.first_gift_per_donor(*inputs(s, d, "contributions")),
    lambda s, d: growth.email_list_growth_by_committee(*inputs(s, d, "email_subscriptions")),
])
def test_results_do_not_depend_on_partitioning(spark, sf_dir, build):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(repr, rows_of_spark(build(spark, sf_dir))))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = sorted(map(repr, rows_of_spark(build(spark, sf_dir).repartition(5))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == many and one


@pytest.mark.parametrize("job", [
    lambda s, d: welcome.welcome_batch_backfill(*inputs(s, d, "contact_changes")),
    lambda s, d: giving.first_gift_per_donor(*inputs(s, d, "contributions")),
])
def test_results_do_not_depend_on_session_time_zone(spark, sf_dir, job):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(repr, rows_of_spark(job(spark, sf_dir))))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = sorted(map(repr, rows_of_spark(job(spark, sf_dir))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == local and utc


def test_command_line_runs_a_job(spark, sf_dir, tmp_path, capsys):
    from supporter_analytics import cli

    assert "donor_summary" in cli.job_names() and "relationship_load" not in cli.job_names()
    assert "welcome_stream" in cli.job_names() and "reply_stream" not in cli.job_names()
    out = str(tmp_path / "out")
    assert cli.main(["email_standing_unsubscribes", sf_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", sf_dir])
