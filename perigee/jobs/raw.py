"""Jobs over the raw landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perigee.operators import audits, batch
from perigee.schemas import RAW_COLUMNS, VERSIONED_COLUMNS
from perigee.session import work_folder
from perigee.sources.raw import filter_days, read_raw_days, write_raw_days
from perigee.sources.tables import raw_approaches, table_path

LOAD_TIME = "2027-01-10 05:00:00"


def read_raw_range(spark: SparkSession, data_dir: str, start="2025-01-01", end="2025-03-31") -> DataFrame:
    """Raw rows of a range of feed days, exactly as stored, reading no other days."""
    return read_raw_days(spark, table_path(data_dir, "raw_approaches"), start, end)


def land_raw_days(
    spark: SparkSession, data_dir: str, rewrite_start="2025-01-01", rewrite_end="2025-01-31", out_root: str | None = None
) -> DataFrame:
    """Land every raw row by feed day, then land a range of days again; return the landing zone.

    The second write replaces only the rewritten days, so the zone ends up
    holding each raw row once.
    """
    root = out_root or work_folder(spark, "raw-landing") + "/raw"
    raw = raw_approaches(spark, data_dir)
    write_raw_days(raw, root)
    write_raw_days(filter_days(raw, "feed_date", rewrite_start, rewrite_end), root)
    return read_raw_days(spark, root)


def drop_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that have both parts of the key."""
    return batch.drop_null_keys(raw_approaches(spark, data_dir)).select(*RAW_COLUMNS)


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per key over the whole raw table as one load batch."""
    raw = batch.drop_null_keys(raw_approaches(spark, data_dir))
    return batch.dedup_keys(raw).select(*RAW_COLUMNS)


def conform_rows(spark: SparkSession, data_dir: str, at=LOAD_TIME) -> DataFrame:
    """Raw rows stamped with a load time and converted to warehouse types, repeats kept."""
    return batch.conform_raw(raw_approaches(spark, data_dir), at).select(*VERSIONED_COLUMNS)


def load_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed day: rows a load reads and rows it writes."""
    return batch.load_counts(raw_approaches(spark, data_dir)).select("feed_date", "rows_read", "rows_written")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated within one feed day, with copies and distinct variants."""
    return audits.raw_duplicate_keys(raw_approaches(spark, data_dir)).select(
        "feed_date", "neo_id", "close_approach_date", "copies", "variants"
    )


def null_keys_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed day: rows dropped for a missing id or date."""
    return audits.raw_null_keys(raw_approaches(spark, data_dir)).select("feed_date", "null_id", "null_date", "dropped")


def off_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed day: rows dated on another day, and in another month."""
    return audits.off_day_approaches(raw_approaches(spark, data_dir)).select("feed_date", "off_day", "off_month")


def keys_on_several_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys reported by more than one feed day."""
    return audits.multi_day_keys(raw_approaches(spark, data_dir)).select(
        "neo_id", "close_approach_date", "feed_days", "first_feed_date", "last_feed_date"
    )


def day_file_paths(spark: SparkSession, data_dir: str, root: str = "s3a://raw-data/asteroids") -> DataFrame:
    """The one-file-per-day object-store path of every landed feed day."""
    return audits.raw_day_paths(raw_approaches(spark, data_dir), root)


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose raw rows disagree on name or diameter."""
    return audits.attribute_conflicts(raw_approaches(spark, data_dir)).select("neo_id", "names", "diameters")
