"""Reports and audits over the versioned table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from perigee.operators import audits, quality, reports, versions
from perigee.schemas import VERSIONED_COLUMNS
from perigee.sources.tables import approach_versions, raw_approaches, table_path
from perigee.sources.versions import read_versions

log = logging.getLogger(__name__)

REPORT_START = "2025-05-19"
REPORT_END = "2026-12-31"
AS_OF = "2026-07-01 00:00:00"


def _versions(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return read_versions(spark, table_path(data_dir, "approach_versions"), start, end)


def _current(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return versions.latest_versions(_versions(spark, data_dir, start, end))


def current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every key: the view every report starts from."""
    return _current(spark, data_dir)


def closest_hazardous_report(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Current hazardous approaches of a period, nearest miss distance first."""
    return reports.closest_hazardous(_current(spark, data_dir, start, end), start, end)


def approaches_on_day(spark: SparkSession, data_dir: str, day="2026-05-19") -> DataFrame:
    """All columns of the current approaches on one date."""
    return reports.approaches_on(_current(spark, data_dir, day, day), day)


def hazardous_in_range(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Current hazardous approaches of an inclusive date range, unordered."""
    return reports.hazardous_between(_current(spark, data_dir, start, end), start, end)


def closest_hazardous_top10(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The ten nearest current hazardous approaches of a period, ranked."""
    return reports.closest_hazardous_top(_current(spark, data_dir, start, end), start, end, 10)


def closest_per_day(spark: SparkSession, data_dir: str, start="2026-01-01", end="2026-12-31") -> DataFrame:
    """Per approach date, the current approach with the smallest miss distance."""
    return reports.closest_approach_per_day(_current(spark, data_dir, start, end), start, end)


def current_count_per_day(spark: SparkSession, data_dir: str, start="2026-01-01", end="2026-12-31") -> DataFrame:
    """Current approaches per approach date of a range."""
    return reports.count_by_day(_versions(spark, data_dir, start, end), start, end)


def current_count_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: current approaches, current hazardous approaches and distinct objects."""
    return reports.count_by_month(_current(spark, data_dir)).select(
        "approach_month", "current_rows", "hazardous_rows", "objects"
    )


def object_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: approaches, hazardous ones, closest miss and first and last dates."""
    return reports.object_summary(_current(spark, data_dir))


def hazardous_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hazardous approaches per month and diameter class, with the closest miss."""
    return reports.hazardous_by_size(_current(spark, data_dir))


def approaches_per_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current approaches per month and orbiting body."""
    return reports.count_by_orbiting_body(_current(spark, data_dir))


def approx_objects_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct objects per month, from mergeable sketches."""
    return reports.approx_objects_by_month(_versions(spark, data_dir))


def miss_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current miss distances per month."""
    return reports.miss_distance_quantiles(_current(spark, data_dir))


def versions_in_range(spark: SparkSession, data_dir: str, start="2025-01-01", end="2025-03-31") -> DataFrame:
    """Every stored version of the approaches in a date range, reading only the months that hold them."""
    return _versions(spark, data_dir, start, end)


def current_as_of(spark: SparkSession, data_dir: str, moment=AS_OF) -> DataFrame:
    """The current view as it stood at a past moment."""
    return versions.current_as_of(_versions(spark, data_dir), moment).select(*VERSIONED_COLUMNS)


def changed_since(spark: SparkSession, data_dir: str, moment=AS_OF) -> DataFrame:
    """Keys whose current row was loaded after a moment, with flag and distance before and after."""
    return versions.keys_changed_since(_versions(spark, data_dir), moment)


def tied_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose highest version is carried by several distinct rows."""
    return versions.version_ties(_versions(spark, data_dir))


def flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approaches whose hazard flag a later version withdrew or raised."""
    return versions.hazard_flag_changes(_versions(spark, data_dir))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: stored rows, versions, load-time span and feed days."""
    return versions.key_version_history(_versions(spark, data_dir))


def superseded_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month partition: stored, current and superseded rows."""
    return audits.superseded_by_month(_versions(spark, data_dir)).select(
        "approach_month", "stored_rows", "current_rows", "superseded_rows"
    )


def misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose month partition does not match their approach date."""
    return audits.partition_month_audit(_versions(spark, data_dir))


def bad_version_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose version is not their load time in epoch seconds."""
    return audits.version_stamp_audit(_versions(spark, data_dir))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed day: first and last load and hours to the first load."""
    return audits.load_latency(_versions(spark, data_dir))


def pending(spark: SparkSession, data_dir: str, start="2023-12-01", end="2027-01-31") -> DataFrame:
    """Per day: missing, landed but not loaded, or loaded."""
    return quality.pending_days(spark, raw_approaches(spark, data_dir), approach_versions(spark, data_dir), start, end)


def verify_days(
    spark: SparkSession,
    data_dir: str,
    start="2024-01-01",
    end="2027-01-31",
    min_rows: int = 1,
    strict: bool = False,
    table_name: str = "approach_versions",
) -> DataFrame:
    """Per day: current rows on that date against the minimum.

    The table, day, count and minimum of every day that did not pass are logged;
    with ``strict`` the job then raises ``VerificationError`` with the same text.
    """
    report = quality.verify_min_rows(spark, _versions(spark, data_dir, start, end), start, end, min_rows)
    days = report.collect()  # one row per day of the range
    report = spark.createDataFrame(days, report.schema)
    if failures := quality.failed_checks(report, table_name):
        log.warning("verify: %s", "; ".join(failures))
        if strict:
            raise quality.VerificationError("; ".join(failures))
    return report


def returning_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current approach with the days since the object's previous one and the change in distance."""
    return reports.approach_returns(current_view(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str, start="2026-01-01", end="2026-12-31", min_rows: int = 1) -> DataFrame:
    """Per landed feed day: rows read, rows written, current rows on the day, pass or fail."""
    return quality.daily_load_report(
        raw_approaches(spark, data_dir), _versions(spark, data_dir, start, end), start, end, min_rows
    )


def unloaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys the versioned table does not hold at all."""
    return quality.raw_vs_current_gaps(raw_approaches(spark, data_dir), approach_versions(spark, data_dir)).select(
        "neo_id", "close_approach_date", "last_feed_date", "raw_rows"
    )
