"""Cleaning a load batch of raw rows into warehouse rows.

The load drops rows without a key, keeps one row per key, stamps the load time
as the version and converts the raw types to the warehouse types. A batch can
cover many feed days; a key found on two of them keeps the later day's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.functions.dates import epoch_seconds, month_key, now_whole_seconds, parse_day, utc_timestamp
from perigee.functions.ordering import BATCH_ORDER
from perigee.operators.versions import latest_versions
from perigee.schemas import KEY, VERSIONED_COLUMNS


def drop_null_keys(df: DataFrame, keys=KEY) -> DataFrame:
    """Rows whose key columns are all non-NULL; empty strings stay."""
    return df.na.drop(how="any", subset=list(keys))


def dedup_keys(df: DataFrame, keys=KEY, order=None) -> DataFrame:
    """One row per key; the later ``feed_date`` and then the greater payload survive."""
    return latest_versions(df, keys, BATCH_ORDER if order is None else order)


def valid_key(df: DataFrame) -> DataFrame:
    """Rows with a non-NULL id and an approach date that is a real ``yyyy-MM-dd`` date."""
    return df.where(F.col("neo_id").isNotNull() & parse_day(F.col("close_approach_date")).isNotNull())


def stamp_version(df: DataFrame, at=None) -> DataFrame:
    """Add ``updated_at`` and ``_version``: the load time and its epoch seconds.

    ``at`` fixes the load time (text read as UTC, or a datetime); by default it
    is the query's start, truncated to the second.
    """
    loaded = now_whole_seconds() if at is None else utc_timestamp(at)
    return df.withColumn("updated_at", loaded).withColumn("_version", epoch_seconds(F.col("updated_at")))


def conform_warehouse(df: DataFrame) -> DataFrame:
    """Raw types to warehouse types: a DATE approach date, a SMALLINT flag, the month key.

    Rows whose approach date is not a valid ``yyyy-MM-dd`` date are dropped.
    A frame without ``updated_at`` gets the current time.
    """
    if "updated_at" not in df.columns:
        df = stamp_version(df)
    day = parse_day(F.col("close_approach_date"))
    return (
        df.withColumn("close_approach_date", day)
        .where(F.col("close_approach_date").isNotNull())
        .withColumn("is_potentially_hazardous", F.col("is_potentially_hazardous").cast("smallint"))
        .withColumn("approach_month", month_key(F.col("close_approach_date")))
        .select(*VERSIONED_COLUMNS)
    )


def conform_raw(df: DataFrame, at=None) -> DataFrame:
    """Stamp raw rows with a load time and convert them to warehouse rows, repeats kept."""
    return conform_warehouse(stamp_version(drop_null_keys(df, ["neo_id"]), at))


def load_batch(raw: DataFrame, at=None) -> DataFrame:
    """The rows a load appends: valid keys, one row per key, stamped and typed."""
    cleaned = valid_key(raw)
    survivors = dedup_keys(cleaned)
    return conform_raw(survivors, at)


def load_counts(raw: DataFrame) -> DataFrame:
    """Per feed day: rows a load reads and distinct valid keys it writes."""
    valid = F.col("neo_id").isNotNull() & parse_day(F.col("close_approach_date")).isNotNull()
    return raw.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct(F.when(valid, F.col("neo_id")), F.col("close_approach_date")).alias("rows_written"),
    )
