"""ledgerwise: lending finance and compliance reports as Spark DataFrame jobs.

Every report is a function from DataFrames (and keyword parameters) to a
DataFrame, built only from Spark's built-in expressions so Catalyst can push
filters into the Parquet scans, prune columns and plan the shuffles.  Each
report also has a job function ``(spark, source_dir) -> DataFrame`` that reads
the input tables with declared schemas and, where the report is a stored
table, commits it as a new version of that table.
"""

__version__ = "0.1.0"
