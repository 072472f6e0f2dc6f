"""Jobs over fetched feed pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from perigee.operators import feed, structure
from perigee.operators.versions import latest_versions
from perigee.plans.ingest import ingest_days, quarantine, read_quarantine
from perigee.fs import path_exists
from perigee.plans.runs import run_requests, withdrawn_approaches
from perigee.schemas import RAW, RAW_COLUMNS, VERSIONED
from perigee.session import work_folder
from perigee.sources.raw import read_raw_days
from perigee.sources.responses import read_feed
from perigee.sources.tables import feed_fetches, feed_pages, table_path
from perigee.sources.versions import read_versions
from perigee.streaming.alerts import read_alerts, watch_deadlines
from perigee.streaming.ingest import ingest_stream, landed_days

log = logging.getLogger(__name__)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_pages(feed_pages(spark, data_dir))


def explode_day_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object under each usable page's own day, with position, id and name."""
    exploded = feed.explode_objects(_parsed(spark, data_dir))
    return feed.object_ids(exploded).select("page_id", "feed_date", "pos", "neo_id", "name")


def flatten_day_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid object under its page's day, as the nine raw columns."""
    return feed.flatten_objects(feed.explode_objects(_parsed(spark, data_dir)))


def cast_day_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened objects in the raw column order and types."""
    return feed.cast_raw(flatten_day_objects(spark, data_dir))


def invalid_objects(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Broken pages and objects with one reason each, written to a quarantine with their page bodies."""
    root = quarantine_root or work_folder(spark, "quarantine") + "/invalid"
    quarantine(_parsed(spark, data_dir), root)
    if not path_exists(spark, f"{root}/records"):
        return spark.createDataFrame([], "page_id long, pos int, feed_date date, reason string")
    return read_quarantine(spark, root)


def day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed day: pages, objects, bad records and ok, empty or failed."""
    return feed.day_status(_parsed(spark, data_dir)).select("feed_date", "pages", "objects", "bad_records", "status")


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: parses or not, declared count, objects under its day and other date keys."""
    return feed.page_summary(_parsed(spark, data_dir))


def first_approach_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed object: number of approaches and the first approach date."""
    return feed.first_approaches(feed.explode_objects(_parsed(spark, data_dir)))


def discarded_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approaches that the feed lists after an object's first and that no landed row has."""
    return feed.discarded_approaches(_parsed(spark, data_dir))


def run_request_log(spark: SparkSession, data_dir: str, start=None, end=None, work: str | None = None, strict: bool = False) -> DataFrame:
    """Land, load and check every logged response of a range of feed days; return the current view."""
    work = work or work_folder(spark, "feed-runs")
    run_requests(spark, feed_fetches(spark, data_dir), f"{work}/raw", f"{work}/approach_versions", start, end, strict=strict)
    if not path_exists(spark, f"{work}/approach_versions"):
        return spark.createDataFrame([], VERSIONED)
    return latest_versions(read_versions(spark, f"{work}/approach_versions"))


def withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current approaches that the feed, asked again for their day, no longer lists."""
    return withdrawn_approaches(feed_fetches(spark, data_dir))


def element_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose declared element count differs from the objects they carry."""
    return feed.element_count_mismatches(_parsed(spark, data_dir))


def invalid_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken records and their pages per feed day and reason."""
    return feed.invalid_by_reason(_parsed(spark, data_dir)).select("feed_date", "reason", "records", "pages")


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed days with pages fetched two or more days after the day."""
    return feed.late_pages(feed_pages(spark, data_dir)).select(
        "feed_date", "pages", "late_pages", "last_fetched_at", "max_delay_hours"
    )


def ingest_all_days(
    spark: SparkSession, data_dir: str, raw_root: str | None = None, strict: bool = False
) -> DataFrame:
    """Land every good feed day as raw rows and return the landed rows.

    Failed days are logged (and raised with ``strict``) after the good days
    are written.
    """
    root = raw_root or work_folder(spark, "ingest") + "/raw"
    ingest_days(feed_pages(spark, data_dir), root, strict=strict)
    return _landed(spark, root)


def _landed(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], RAW)
    return read_raw_days(spark, root).select(*RAW_COLUMNS)


def ingest_as_stream(
    spark: SparkSession,
    data_dir: str,
    state_root: str | None = None,
    max_files_per_trigger: int = 16,
) -> DataFrame:
    """Land feed pages as a stream, day by day as pages arrive; return the landed rows.

    The fetched pages are first laid out in files in fetch order, the way a
    fetcher drops them into a landing folder, and the stream picks them up
    ``max_files_per_trigger`` at a time.
    """
    work = state_root or work_folder(spark, "ingest-stream")
    pages_root = f"{work}/arrivals"
    (
        feed_pages(spark, data_dir)
        .repartitionByRange("fetched_at", "page_id")
        .write.mode("overwrite")
        .parquet(pages_root)
    )
    raw_root = f"{work}/raw"
    ingest_stream(spark, pages_root, raw_root, f"{work}/state", max_files_per_trigger=max_files_per_trigger)
    if not path_exists(spark, raw_root):
        return spark.createDataFrame([], RAW)
    return landed_days(spark, raw_root, f"{work}/state")


def listed_approaches(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Every approach that the logged responses list for their own day."""
    return read_feed(spark, table_path(data_dir, "feed_fetches"), start, end)


def structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which paths and JSON types all fetched bodies hold, how often and since when."""
    columns = ["http_status", "body", "fetched_at"]
    return structure.structure_profile(feed_pages(spark, data_dir).select(*columns).union(feed_fetches(spark, data_dir).select(*columns)))


def missing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated diameters of the objects that the feed lists without one."""
    return structure.missing_sizes(_parsed(spark, data_dir))


def overdue_days(spark: SparkSession, data_dir: str, start="2024-01-01", end="2026-12-31", work: str | None = None) -> DataFrame:
    """Follow the request log as a stream and return the days that had no usable response by their deadline.

    The log is first laid out in files in the order of its requests, as a fetcher would leave them.
    """
    work = work or work_folder(spark, "overdue")
    feed_fetches(spark, data_dir).repartitionByRange("fetched_at", "fetch_id").write.mode("overwrite").parquet(f"{work}/log")
    watch_deadlines(spark, f"{work}/log", f"{work}/alerts", f"{work}/checkpoint", start, end)
    return read_alerts(spark, f"{work}/alerts")
