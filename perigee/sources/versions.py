"""The versioned warehouse table on Parquet.

Append-only, partitioned by ``approach_month`` (``yyyyMM`` of the approach
date) and sorted by key within each file. Corrections arrive as new rows with
a higher ``_version``; readers resolve the current row (see
``perigee.operators.versions``). Range reads add the month bounds implied by
the date bounds, because Spark does not derive partition filters on
``approach_month`` from a filter on ``close_approach_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.functions.dates import as_date
from perigee.schemas import VERSIONED, VERSIONED_COLUMNS


def month_of(day) -> int:
    d = as_date(day)
    return d.year * 100 + d.month


def read_versions(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every stored version whose approach date lies in the inclusive range."""
    df = spark.read.schema(VERSIONED).parquet(root).select(*VERSIONED_COLUMNS)
    return restrict_dates(df, start, end)


def restrict_dates(df: DataFrame, start=None, end=None) -> DataFrame:
    """Filter a versioned frame to an approach-date range, month partitions first."""
    if start is not None:
        df = df.where(F.col("approach_month") >= F.lit(month_of(start)))
        df = df.where(F.col("close_approach_date") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("approach_month") <= F.lit(month_of(end)))
        df = df.where(F.col("close_approach_date") <= F.lit(as_date(end)))
    return df


def append_versions(df: DataFrame, root: str) -> None:
    """Append rows to the table at ``root``: partitioned by month, sorted by key.

    The batch is rebalanced on the month (adaptive execution splits a large
    month across tasks) and each task sorts its rows by key, so row-group
    statistics on ``neo_id`` and ``close_approach_date`` stay tight.
    """
    (
        df.select(*VERSIONED_COLUMNS)
        .hint("rebalance", "approach_month")
        .sortWithinPartitions("approach_month", "neo_id", "close_approach_date")
        .write.mode("append")
        .partitionBy("approach_month")
        .parquet(root)
    )


def replace_months(df: DataFrame, root: str) -> None:
    """Overwrite the month partitions present in ``df``, leaving all others untouched."""
    (
        df.select(*VERSIONED_COLUMNS)
        .hint("rebalance", "approach_month")
        .sortWithinPartitions("approach_month", "neo_id", "close_approach_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("approach_month")
        .parquet(root)
    )
