"""Supporter analytics on Spark.

Reports and sync jobs for a fundraising and organising group, written as
DataFrame transforms so that Catalyst plans them and the cluster runs them:

* ``plans``      - the reports and jobs (giving, texting, list growth,
                   attendance, relationship loads, welcome feed)
* ``operators``  - reusable multi-step operators (earliest row per key,
                   daily series, running totals, outcome capture)
* ``functions``  - column expressions that carry a business rule
* ``sources``    - table readers, the CSV export reader, JDBC, and sinks
* ``streaming``  - Structured Streaming versions of the incremental jobs

Every transform takes and returns DataFrames; none collects data to the
driver or reads the wall clock. Times are passed in explicitly (``as_of``).
"""

__version__ = "0.1.0"
