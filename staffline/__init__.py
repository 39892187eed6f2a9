"""Spark-native analytics for dated history tables.

The package reduces type-2 history tables (department assignments, manager
terms, pay periods) to current snapshots, joins them into one wide employee
table, computes exact statistics for any grouping and formats the results as
currency and percentage reports.  Every job is a plain DataFrame plan: the
work runs on Spark executors and nothing is gathered on the driver.

Sub-packages:

* ``sources``   - reading the history tables, loading delimited statement files,
                  writing tables (overwrite, keyed layout, partitioned export).
* ``functions`` - Column-level helpers: age at hire, formatters, percentages.
* ``operators`` - DataFrame operators: snapshots, statistics, audits, chains.
* ``plans``     - the reports and jobs composed from the operators.
* ``streaming`` - Structured Streaming and batch-merge versions of the snapshots.
"""

__version__ = "0.1.0"
