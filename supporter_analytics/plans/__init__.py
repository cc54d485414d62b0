"""Reports and jobs, one module per domain.

Each module holds the transforms (DataFrames in, DataFrame out, every
parameter explicit), ``run_*`` jobs that read the input tables from a folder
and apply the transforms with the standard parameters, and independent
DuckDB statements of the same results (``*_SQL``) used by the tests.
"""
