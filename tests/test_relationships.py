from datetime import datetime

from supporter_analytics.plans import relationships
from supporter_analytics.schemas import RELATIONSHIP_INPUT
from supporter_analytics.sources.sinks import read_log

from compare import assert_same_rows


def test_clean_edges_match_sql(spark, sf_dir, duck):
    assert_same_rows(relationships.run_clean_relationship_edges(spark, sf_dir), duck,
                     relationships.CLEAN_RELATIONSHIP_EDGES_SQL)


def recording_handler(reject_divisor):
    def handler(primary, secondary, relationship):
        if secondary % reject_divisor == 0:
            raise RuntimeError("rejected " + "x" * 2000)
    return handler


def test_run_logs_every_edge_and_keeps_going(spark, tmp_path):
    rows = [("1", "2", "7"), ("1", "3", "#N/A"), ("1", None, "7"), ("1", "4", "abc"), (" 5 ", "+6", "7"),
            ("1", "34", "7"), ("1", "2", "7"), ("12.5", "2", "7"), ("", "2", "7")]
    edges = spark.createDataFrame(rows, RELATIONSHIP_INPUT)
    out = relationships.run_relationship_load(
        spark, edges, recording_handler(17), datetime(2021, 9, 1, 8, 30, 15, 999),
        success_log=str(tmp_path / "ok"), error_log=str(tmp_path / "err"), run_dir=str(tmp_path / "run"),
    ).collect()
    assert len(out) == 7
    assert {r["stamped_at"] for r in out} == {"2021-09-01 08:30:15"}
    outcomes = sorted((r["primary_vanid"], r["secondary_vanid"], r["relationship_id"], r["outcome"]) for r in out
                      if r["outcome"] == "success")
    assert outcomes == [(1, 2, 7, "success"), (1, 2, 7, "success"), (5, 6, 7, "success")]
    errors = [r for r in out if r["outcome"] == "error"]
    assert sorted(r["error"][:10] for r in errors) == ["invalid id"] * 3 + ["rejected x"]
    assert all(len(r["error"]) <= 999 for r in errors)
    assert read_log(spark, str(tmp_path / "ok")).count() == 3
    assert read_log(spark, str(tmp_path / "err")).count() == 4
    counts = relationships.relationship_run_counts(spark.read.parquet(str(tmp_path / "run" / "outcomes"))).first()
    assert (counts["found"], counts["successes"], counts["errors"]) == (7, 3, 4)


def test_empty_error_log_is_not_written(spark, tmp_path):
    edges = spark.createDataFrame([("1", "2", "7")], RELATIONSHIP_INPUT)
    relationships.run_relationship_load(spark, edges, recording_handler(17), datetime(2021, 9, 1),
                                        str(tmp_path / "ok"), str(tmp_path / "err"), str(tmp_path / "run"))
    assert (tmp_path / "ok").exists() and not (tmp_path / "err").exists()


def test_logs_accept_added_columns(spark, tmp_path):
    from pyspark.sql import functions as F

    from supporter_analytics.sources.sinks import append_log

    log = str(tmp_path / "log")
    first = spark.createDataFrame([(1, 2, 7, "2021-09-01 00:00:00")],
                                  "primary_vanid long, secondary_vanid long, relationship_id long, applied_at string")
    assert append_log(first, log)
    assert append_log(first.withColumn("run_id", F.lit("r2")), log)
    assert not append_log(first.limit(0), log)
    rows = read_log(spark, log).collect()
    assert len(rows) == 2 and sorted(str(r["run_id"]) for r in rows) == ["None", "r2"]
