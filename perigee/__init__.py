"""perigee: asteroid close-approach data on Spark.

Flattens the daily close-approach JSON feed into typed rows, lands them as
Parquet partitioned by feed day, loads them into an append-only versioned
table partitioned by approach month, resolves the current version of every
(object, approach date) key, and answers the reports and data-quality checks
built on that view. Everything is DataFrame and Spark SQL work, so one job
covers one day or a backfill of years.
"""

__version__ = "0.1.0"
