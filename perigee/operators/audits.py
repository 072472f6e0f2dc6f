"""Data-quality audits of raw rows and of the versioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.functions.dates import day_path, day_text, epoch_seconds, hours_since_day_start, month_key
from perigee.schemas import KEY


def _with_key(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("neo_id").isNotNull() & F.col("close_approach_date").isNotNull())


def raw_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys that occur more than once within one feed day, with copies and distinct variants."""
    day_key = ["feed_date", *KEY]
    rows = _with_key(raw)
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy(*day_key).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("copies") >= 2)


def raw_null_keys(raw: DataFrame) -> DataFrame:
    """Per feed day, rows a load drops for a NULL id or a NULL approach date."""
    null_id = F.col("neo_id").isNull()
    null_date = F.col("close_approach_date").isNull()
    return (
        raw.where(null_id | null_date)
        .groupBy("feed_date")
        .agg(
            F.count(F.when(null_id, True)).alias("null_id"),
            F.count(F.when(null_date, True)).alias("null_date"),
            F.count(F.lit(1)).alias("dropped"),
        )
    )


def off_day_approaches(raw: DataFrame) -> DataFrame:
    """Per feed day, rows whose approach date is another day, and those in another month."""
    date = F.col("close_approach_date")
    off_day = date.isNotNull() & (date != day_text(F.col("feed_date")))
    off_month = F.substring(date, 1, 7) != F.date_format("feed_date", "yyyy-MM")
    return (
        raw.where(off_day)
        .groupBy("feed_date")
        .agg(F.count(F.lit(1)).alias("off_day"), F.count(F.when(off_month, True)).alias("off_month"))
    )


def multi_day_keys(raw: DataFrame) -> DataFrame:
    """Keys reported by two or more feed days, with the first and last of them."""
    per_day = _with_key(raw).select(*KEY, "feed_date").distinct()
    return (
        per_day.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("feed_days"),
            F.min("feed_date").alias("first_feed_date"),
            F.max("feed_date").alias("last_feed_date"),
        )
        .where(F.col("feed_days") >= 2)
    )


def raw_day_paths(raw: DataFrame, root: str) -> DataFrame:
    """The one-file-per-day path of every landed feed day."""
    return raw.select("feed_date").distinct().select("feed_date", day_path(F.col("feed_date"), root).alias("path"))


def attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Objects whose raw rows disagree on name or on the diameter pair."""
    rows = raw.where(F.col("neo_id").isNotNull())
    return (
        rows.groupBy("neo_id")
        .agg(
            F.count_distinct("name").alias("names"),
            F.count_distinct("diameter_min_km", "diameter_max_km").alias("diameters"),
        )
        .where((F.col("names") > 1) | (F.col("diameters") > 1))
    )


def partition_month_audit(versions: DataFrame) -> DataFrame:
    """Stored rows filed under a month that is not their approach date's month."""
    return versions.where(F.col("approach_month") != month_key(F.col("close_approach_date")))


def version_stamp_audit(versions: DataFrame) -> DataFrame:
    """Stored rows whose version is not their load time in whole epoch seconds."""
    seconds = epoch_seconds(F.col("updated_at"))
    fraction = F.unix_micros("updated_at") != seconds * 1_000_000
    return versions.where((F.col("_version") != seconds) | fraction).select(
        *KEY, "updated_at", "_version", (F.col("_version") - seconds).alias("diff_seconds")
    )


def load_latency(versions: DataFrame) -> DataFrame:
    """Per feed day: first and last load times, hours to the first load, distinct loads."""
    per_day = versions.groupBy("feed_date").agg(
        F.min("updated_at").alias("first_loaded_at"),
        F.max("updated_at").alias("last_loaded_at"),
        F.count_distinct("_version").alias("loads"),
    )
    return per_day.select(
        "feed_date",
        "first_loaded_at",
        "last_loaded_at",
        hours_since_day_start(F.col("first_loaded_at"), F.col("feed_date")).alias("hours_to_first_load"),
        "loads",
    )


def superseded_by_month(versions: DataFrame) -> DataFrame:
    """Per month partition: stored rows, current rows (distinct keys) and the superseded rest."""
    per_key = versions.groupBy("approach_month", *KEY).agg(F.count(F.lit(1)).alias("n"))
    per_month = per_key.groupBy("approach_month").agg(
        F.sum("n").alias("stored_rows"), F.count(F.lit(1)).alias("current_rows")
    )
    return per_month.withColumn("superseded_rows", F.col("stored_rows") - F.col("current_rows"))
