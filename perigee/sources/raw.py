"""The raw landing zone: rows as flattened from the feed, one partition per feed day.

Landing a day replaces that day and no other (dynamic partition overwrite);
an empty write changes nothing, so a day whose feed held no objects keeps any
earlier copy. Reads prune to the requested feed days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perigee.fs import path_exists
from perigee.functions.dates import as_date
from perigee.schemas import RAW, RAW_COLUMNS


def read_raw_days(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Raw rows of feed days ``start`` to ``end`` inclusive (either bound optional).

    On a dataset partitioned by ``feed_date`` the bounds prune partitions; on a
    single file they become Parquet row-group filters.
    """
    df = spark.read.schema(RAW).parquet(root).select(*RAW_COLUMNS)
    return filter_days(df, "feed_date", start, end)


def day_file(root: str, day) -> str:
    """``root/yyyy/MM/dd/yyyy-MM-dd.parquet``: where the one-file-per-day layout keeps a day."""
    d = as_date(day)
    return f"{root.rstrip('/')}/{d:%Y/%m/%d}/{d.isoformat()}.parquet"


def read_day_files(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Raw rows of the inclusive range from the one-file-per-day layout.

    Only the files of the requested days are opened; days without a file are
    skipped. The day is not stored in such files, so ``feed_date`` comes from
    each file's path. A day that Spark wrote is a folder of that name.
    """
    first, last = as_date(start), as_date(end)
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    paths = [day_file(root, d) for d in days]
    present = [p for p in paths if path_exists(spark, p)]
    columns = [f for f in RAW.fields if f.name != "feed_date"]
    if not present:
        return spark.createDataFrame([], RAW)
    df = spark.read.schema(StructType(columns)).parquet(*present)
    day = F.regexp_extract(F.input_file_name(), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet(?:/[^/]*)?$", 1)
    return df.withColumn("feed_date", F.to_date(day, "yyyy-MM-dd")).select(*RAW_COLUMNS)


def filter_days(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep rows whose DATE ``column`` lies in the inclusive range."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(as_date(end)))
    return df


def write_raw_days(df: DataFrame, root: str) -> None:
    """Land raw rows under ``root`` partitioned by ``feed_date``, replacing only the days written.

    Rows are rebalanced on the feed day before the write: adaptive execution
    splits a large day over several tasks and packs small days together, so
    files stay near the advisory size whatever the skew between days.
    """
    (
        df.select(*RAW_COLUMNS)
        .hint("rebalance", "feed_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed_date")
        .parquet(root)
    )
