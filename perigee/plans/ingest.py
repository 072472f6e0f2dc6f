"""Feed pages to landed raw days.

Every record of a day is validated before anything of that day is written. A
day with a broken page or object fails as a whole and yields no rows; a day
whose pages hold no objects for it is skipped. Good days are landed with a
dynamic partition overwrite, so re-running a day replaces that day only and
skipped or failed days keep any earlier copy. Only after the good days are
written does the job fail, naming every failed day.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.operators.feed import (
    cast_raw,
    invalid_records,
    parse_pages,
    records,
    status_of_records,
    with_page_counts,
)
from perigee.sources.raw import filter_days, write_raw_days

log = logging.getLogger(__name__)


class FailedDaysError(RuntimeError):
    """Raised after landing when some feed days held broken records."""

    def __init__(self, days, what: str = "ingest"):
        self.days = sorted(days)
        listed = ", ".join(d.isoformat() for d in self.days)
        super().__init__(f"{what} failed for {len(self.days)} feed day(s): {listed}")


@dataclass
class IngestResult:
    """Per-day outcome of an ingest run; only this small summary reaches the driver."""

    landed: list[_dt.date] = field(default_factory=list)
    empty: list[_dt.date] = field(default_factory=list)
    failed: list[_dt.date] = field(default_factory=list)
    # (feed_date, pages, objects, bad_records, status) per day of the run.
    status: list[tuple] = field(default_factory=list)

    def raise_for_failures(self) -> None:
        if self.failed:
            raise FailedDaysError(self.failed)


def day_results(spark: SparkSession, result: IngestResult) -> DataFrame:
    """Per feed day of a run its ``outcome`` (landed, empty or failed) and ``rows_landed``."""
    outcome = {"ok": "landed", "empty": "empty", "failed": "failed"}
    rows = [(day, outcome[status], objects if status == "ok" else 0) for day, _, objects, _, status in result.status]
    return spark.createDataFrame(rows, "feed_date date, outcome string, rows_landed long")


def landed_rows(recs: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Raw rows of the listed days, from ``records``: valid objects only, in raw order and types."""
    spark = recs.sparkSession
    chosen = spark.createDataFrame([(d,) for d in days], "feed_date date")
    # The day list is held on the driver, so its size is known and small.
    kept = recs.where(F.col("pos").isNotNull() & F.col("reason").isNull()).join(
        F.broadcast(chosen), "feed_date", "left_semi"
    )
    return cast_raw(kept)


def ingest_days(
    pages: DataFrame,
    raw_root: str,
    start=None,
    end=None,
    quarantine_root: str | None = None,
    strict: bool = True,
) -> IngestResult:
    """Validate, flatten and land the feed days of ``pages`` in the inclusive range.

    With ``quarantine_root`` the broken pages and objects are written there
    with their page body. With ``strict`` a run that met failed days raises
    ``FailedDaysError`` after the good days are landed.
    """
    parsed = parse_pages(filter_days(pages, "feed_date", start, end))
    # Bodies are parsed once: the flattened records feed both the day status and the
    # landed rows. Spilled to disk when large; a lost block is recomputed from the pages.
    recs = records(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = status_of_records(recs).select("feed_date", "pages", "objects", "bad_records", "status").collect()
        result = IngestResult(status=[tuple(row) for row in status])
        for row in status:
            getattr(result, {"ok": "landed", "empty": "empty", "failed": "failed"}[row["status"]]).append(
                row["feed_date"]
            )
        for days in (result.landed, result.empty, result.failed):
            days.sort()
        if result.landed:
            write_raw_days(landed_rows(recs, result.landed), raw_root)
    finally:
        recs.unpersist()
    if quarantine_root and result.failed:
        quarantine(parsed, quarantine_root)
    if result.failed:
        log.warning("ingest: %d failed feed day(s): %s", len(result.failed), result.failed)
        if strict:
            result.raise_for_failures()
    return result


def quarantine(parsed: DataFrame, root: str) -> None:
    """Write broken pages and objects for inspection.

    ``root/records`` holds one row per broken record (page, position, feed
    day, reason), partitioned by feed day; ``root/pages`` holds the body of
    every page with a broken record, once per page. Whether a page has one is
    counted within its row, so no page body is joined or shuffled.
    """
    bad_pages = with_page_counts(parsed).where("n_bad > 0").select("page_id", "feed_date", "body")
    for name, rows in (("records", invalid_records(parsed)), ("pages", bad_pages)):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("feed_date")
            .parquet(f"{root}/{name}")
        )


def read_quarantine(spark, root: str) -> DataFrame:
    """The quarantined records of ``quarantine``: page, position, feed day and reason."""
    schema = "page_id long, pos int, reason string, feed_date date"
    return spark.read.schema(schema).parquet(f"{root}/records").select("page_id", "pos", "feed_date", "reason")
