"""marketlens: daily review of mobile-network field tests on Spark.

Drive teams carry paired kits of phones through a market and every phone
runs calls and data tests.  The reports in this package compare each
market with its previous period, flag regressions and differences between
paired kits, compute daily success rates and speed percentiles, find runs
of consecutive failures and summarise exclusions and data-quality checks.

Every report is a plain function from DataFrames to a DataFrame.  The
collection set id is a column, never a loop, so one job reviews every
market at once.  Sub-packages:

* ``sources``   - declared schemas, table readers, latest-version selection,
  partitioned sinks.
* ``functions`` - Column expressions shared by the reports (rates, rounding,
  local days, outcome flags).
* ``operators`` - the report operators themselves.
* ``plans``     - jobs that chain operators, read inputs by path and write
  partitioned outputs.
* ``streaming`` - Structured Streaming versions of the incremental reports.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
