"""Jobs over the history of the versioned table: records, past states, restated months and stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perigee.functions.dates import as_date
from perigee.operators import extremes, history
from perigee.plans import summaries
from perigee.session import work_folder
from perigee.sources.tables import approach_versions, feed_fetches
from perigee.streaming.lag import follow_lag, response_lags


def busiest_seven_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven successive days of each year with the most current approaches."""
    return extremes.busiest_days(approach_versions(spark, data_dir))


def unbeaten_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approaches that no other beats in closeness, size and speed together."""
    return extremes.unbeaten_approaches(approach_versions(spark, data_dir))


def object_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object's successive names, sizes and flags with their periods of validity."""
    return history.object_history(approach_versions(spark, data_dir))


def restated_months(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored report of monthly restatements up to date with all loads, and return it."""
    root = root or work_folder(spark, "monthly-report") + "/restatements"
    summaries.update_restatements(spark, approach_versions(spark, data_dir), root)
    return summaries.read_restatements(spark, root)


def summarised_periods(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store a summary of each month, and answer every period between two months from these alone."""
    root = root or work_folder(spark, "month-summaries") + "/months"
    summaries.summarise_months(approach_versions(spark, data_dir), root)
    return summaries.periods(spark, root)


def headline_changes(spark: SparkSession, data_dir: str, start="2025-05-19", end="2026-12-31") -> DataFrame:
    """On which day approaches entered or left the list of the ten closest hazardous ones of a period."""
    return history.headline_changes(approach_versions(spark, data_dir), as_date(start), as_date(end))


def response_load_lag(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """How long each sound feed response took to be loaded, from streams of the request log and the loads.

    Both tables are first laid out in several files, as a fetcher and a loader would leave them.
    """
    work = work or work_folder(spark, "load-lag")
    feed_fetches(spark, data_dir).repartition(8).write.mode("overwrite").parquet(f"{work}/log")
    approach_versions(spark, data_dir).repartition(8).write.mode("overwrite").parquet(f"{work}/versions")
    follow_lag(spark, f"{work}/log", f"{work}/versions", f"{work}/lag", max_files_per_trigger=4)
    return response_lags(spark, f"{work}/lag")
