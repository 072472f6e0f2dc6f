"""Streaming ingest: land feed pages as they arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from perigee.fs import remove_own_folder
from perigee.plans.ingest import FailedDaysError, ingest_days
from perigee.schemas import FEED_PAGES, RAW_COLUMNS
from perigee.sources.raw import read_raw_days
from perigee.streaming.loads import _start

log = logging.getLogger(__name__)

STATUS_SCHEMA = "epoch long, feed_date date, pages long, objects long, bad_records long, status string"


def ingest_stream(
    spark: SparkSession,
    pages_root: str,
    raw_root: str,
    state_root: str,
    max_files_per_trigger: int = 16,
    trigger: dict | None = None,
    strict: bool = False,
):
    """Land feed pages into raw day partitions as they arrive.

    Pages of one day can arrive in several micro-batches (late pages), so
    every batch is first added to a page archive partitioned by feed day, and
    each day it touches is then judged on all its pages so far: a good day is
    (re)landed, replacing only that day, and a day with a broken record is
    marked failed in the day-status log and not landed. With ``strict`` a
    run that ends with failed days raises ``FailedDaysError``.

    The day-status log gets one small file per micro-batch; the latest entry
    of a day is its status (see ``day_status_log``). A day that this run
    landed and a later page then breaks has its landing removed again. If an
    earlier run landed it, it stays in place; ``landed_days`` leaves such days out,
    so it gives what a batch ingest of the same pages would land.
    """
    archive = f"{state_root}/pages"
    status_root = f"{state_root}/day_status"
    landed_this_run: set = set()

    def process(df: DataFrame, epoch: int) -> None:
        # A batch that is run again after a stop replaces its own pages.
        (
            df.withColumn("epoch", F.lit(epoch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch", "feed_date")
            .parquet(archive)
        )
        days = [r["feed_date"] for r in df.select("feed_date").distinct().collect()]
        if not days:
            return
        archived = spark.read.schema(StructType([*FEED_PAGES.fields, StructField("epoch", LongType())])).parquet(archive)
        touched = archived.where(F.col("feed_date").isin(days)).select(*FEED_PAGES.fieldNames())
        result = ingest_days(touched, raw_root, strict=False)
        landed_this_run.update(result.landed)
        for day in result.failed:
            if day in landed_this_run:
                remove_own_folder(spark, f"{raw_root}/feed_date={day.isoformat()}")
                landed_this_run.discard(day)
        rows = [(epoch, *row) for row in result.status]
        spark.createDataFrame(rows, STATUS_SCHEMA).coalesce(1).write.mode("append").parquet(status_root)

    stream = spark.readStream.schema(FEED_PAGES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(pages_root)
    query = _start(stream, process, f"{state_root}/checkpoint", trigger)
    if trigger is None:
        query.awaitTermination()
        failed = failed_days(spark, state_root)
        if failed:
            log.warning("stream ingest: %d failed feed day(s): %s", len(failed), failed)
            if strict:
                raise FailedDaysError(failed, "stream ingest")
    return query


def day_status_log(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest status of every feed day the ingest stream has seen."""
    log_rows = spark.read.schema(STATUS_SCHEMA).parquet(f"{state_root}/day_status")
    latest = log_rows.groupBy("feed_date").agg(
        F.max(F.struct("epoch", "pages", "objects", "bad_records", "status")).alias("s")
    )
    return latest.select("feed_date", "s.pages", "s.objects", "s.bad_records", "s.status")


def landed_days(spark: SparkSession, raw_root: str, state_root: str) -> DataFrame:
    """Raw rows of the landed days that no page has broken since."""
    failed = day_status_log(spark, state_root).where("status = 'failed'").select("feed_date")
    return read_raw_days(spark, raw_root).join(failed, "feed_date", "left_anti").select(*RAW_COLUMNS)


def failed_days(spark: SparkSession, state_root: str):
    """Feed days the ingest stream has marked failed so far."""
    status = day_status_log(spark, state_root)
    return sorted(r["feed_date"] for r in status.where(F.col("status") == "failed").select("feed_date").collect())
