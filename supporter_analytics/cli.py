"""Run one batch job from the command line.

    python -m supporter_analytics.cli donor_summary /data/tables --output /data/out/donor_summary
    spark-submit --py-files supporter_analytics.whl supporter_analytics/cli.py donor_summary ...

The job name is the name of a ``run_<job>`` function in one of the plan or
streaming modules (streams run until the available input is drained); it
reads the input tables from the given folder. ``--set as_of=2021-05-12``
(repeatable) passes a report another week, campaign, committee or range of
days, under the names of its transform's parameters. With ``--output``
the result is written there as parquet, otherwise its row count is printed.
"""

from __future__ import annotations

import argparse
import sys

from supporter_analytics.plans import attendance, giving, growth, messaging, outreach, relationships, report_pack, supporters, welcome
from supporter_analytics.session import build_session
from supporter_analytics.streaming import replies, volume
from supporter_analytics.streaming import welcome as welcome_stream

JOB_MODULES = (attendance, giving, growth, messaging, outreach, relationships, report_pack, supporters, welcome, replies, volume, welcome_stream)


# Jobs that need more than a tables folder (a client, logs or a stream source).
EXCLUDED = ("run_relationship_load", "run_welcome_send", "run_reply_stream", "run_volume_stream")


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, f"run_{name}", None)
        if callable(job):
            return job
    return None


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for m in JOB_MODULES for n in dir(m)
                  if n.startswith("run_") and n not in EXCLUDED)


def setting(text: str) -> tuple[str, str | int]:
    """``name=value``; a whole number becomes an int."""
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, int(value) if value.isdecimal() else value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="one of: " + ", ".join(job_names()))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as parquet (must not exist)")
    parser.add_argument("--set", action="append", type=setting, default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, e.g. as_of=2021-05-12")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None or args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(app_name=f"supporter-analytics-{args.job}", master=args.master)
    result = job(spark, args.tables, **dict(args.set))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
