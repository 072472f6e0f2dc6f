"""Ingest and load a range of feed days in one job, resumably.

The range is cut into chunks of days. For each chunk the pages are ingested
(good days landed, empty and failed days recorded) and the landed days are
loaded into the versioned table. A small ledger of (day, stage) rows under the
state folder records progress after every step, so a restarted backfill skips
what is finished: no raw day is landed twice and no day is loaded twice. All
loads of one backfill share one stamp, so a key reported by days of several
chunks resolves to its later feed day, exactly as a single load of the whole
range would. Failed days are named at the end of every run.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.fs import path_exists
from perigee.functions.dates import as_date
from perigee.operators.quality import day_range, failed_checks
from perigee.operators.versions import latest_versions
from perigee.plans.ingest import FailedDaysError, ingest_days
from perigee.plans.load import check_loaded_days, load_days
from perigee.schemas import FEED_PAGES, RAW
from perigee.sources.feed_http import fetch_feed_days
from perigee.sources.raw import read_raw_days
from perigee.sources.versions import read_versions

log = logging.getLogger(__name__)

LEDGER_SCHEMA = "day date, stage string, recorded_at timestamp"
STARTED, LANDED, EMPTY, FAILED, LOADED = "started", "landed", "empty", "failed", "loaded"
MISSING = "missing"  # no page of the day


@dataclass
class BackfillResult:
    """Days by outcome over the whole range, including earlier runs, and check failures."""

    landed: list[_dt.date] = field(default_factory=list)
    loaded: list[_dt.date] = field(default_factory=list)
    empty: list[_dt.date] = field(default_factory=list)
    failed: list[_dt.date] = field(default_factory=list)
    check_failures: list[str] = field(default_factory=list)
    finished: bool = False


def read_ledger(spark: SparkSession, state_root: str) -> dict[_dt.date, set[str]]:
    """Stages recorded per day. The ledger holds a few rows per day of the range."""
    path = f"{state_root}/ledger"
    if not path_exists(spark, path):
        return {}
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(path).select("day", "stage").distinct().collect()
    stages: dict[_dt.date, set[str]] = {}
    for row in rows:
        stages.setdefault(row["day"], set()).add(row["stage"])
    return stages


def record(spark: SparkSession, state_root: str, days, stage: str) -> None:
    """Append ``stage`` for ``days`` to the ledger."""
    record_stages(spark, state_root, {stage: days})


def record_stages(spark: SparkSession, state_root: str, stages: dict) -> None:
    """Append the days of every stage in ``stages`` to the ledger, in one small write."""
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(d, stage, now) for stage, days in stages.items() for d in days]
    if rows:
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_root}/ledger")


def _note(spark: SparkSession, state_root: str, ledger: dict, stages: dict) -> None:
    """Record stages in the ledger and in its copy at hand."""
    record_stages(spark, state_root, stages)
    for stage, days in stages.items():
        for day in days:
            ledger.setdefault(day, set()).add(stage)


def chunks(start, end, chunk_days: int):
    """Consecutive (first, last) day pairs covering the inclusive range."""
    first, last = as_date(start), as_date(end)
    if first > last:
        raise ValueError(f"empty day range: {first} is after {last}")
    while first <= last:
        stop = min(first + _dt.timedelta(days=chunk_days - 1), last)
        yield first, stop
        first = stop + _dt.timedelta(days=1)


def _days(first: _dt.date, last: _dt.date):
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def landed_by_stopped_run(spark: SparkSession, raw_root: str, state_root: str, days) -> list[_dt.date]:
    """Days whose raw partition was written after this backfill started on them.

    A run that stops between the raw write and its ledger record leaves such
    partitions. Each is moved into place whole, so it needn't be written again.
    The clocks of driver and storage must agree to within the time an ingest takes.
    """
    path = f"{state_root}/ledger"
    if not path_exists(spark, path) or not path_exists(spark, raw_root):
        return []
    started = (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(path)
        .where((F.col("stage") == STARTED) & F.col("day").isin(list(days)))
        .groupBy("day")
        .agg(F.min("recorded_at").alias("started_at"))
    )
    written = (
        spark.read.schema(RAW)
        .parquet(raw_root)
        .where(F.col("feed_date").isin(list(days)))
        .groupBy(F.col("feed_date").alias("day"))
        .agg(F.min("_metadata.file_modification_time").alias("written_at"))
    )
    return sorted(r["day"] for r in written.join(started, "day").where("written_at >= started_at").select("day").collect())


def backfill(
    spark: SparkSession,
    pages: DataFrame,
    start,
    end,
    raw_root: str,
    table_root: str,
    state_root: str,
    at=None,
    chunk_days: int = 366,
    max_chunks: int | None = None,
    min_rows: int = 1,
    strict: bool = True,
    table_name: str = "approach_versions",
) -> BackfillResult:
    """Ingest and load every feed day from ``start`` to ``end``, resuming from the ledger.

    ``at`` is the load stamp of the whole backfill; pass the same value when
    restarting. ``max_chunks`` bounds the work of one run (the next run
    continues). With ``strict`` the run raises ``FailedDaysError`` at the end
    when any day failed.
    """
    at = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0) if at is None else at
    ledger = read_ledger(spark, state_root)
    landed_before = {d for d, s in ledger.items() if LANDED in s}
    done_chunks = 0
    finished = True
    for first, last in chunks(start, end, chunk_days):
        days = _days(first, last)
        if all(ledger.get(d, set()) & {LOADED, EMPTY, FAILED, MISSING} for d in days):
            continue
        if max_chunks is not None and done_chunks >= max_chunks:
            finished = False
            break
        judged = {LANDED, EMPTY, FAILED, MISSING}
        unjudged = [d for d in days if not ledger.get(d, set()) & judged]
        if any(STARTED in ledger.get(d, set()) for d in unjudged):
            found = landed_by_stopped_run(spark, raw_root, state_root, unjudged)
            _note(spark, state_root, ledger, {LANDED: found})
            unjudged = [d for d in unjudged if d not in set(found)]
        if unjudged:
            _note(spark, state_root, ledger, {STARTED: [d for d in unjudged if STARTED not in ledger.get(d, set())]})
            wanted = pages if len(unjudged) == len(days) else pages.where(F.col("feed_date").isin(unjudged))
            result = ingest_days(wanted, raw_root, first, last, strict=False)
            unseen = set(unjudged) - set(result.landed) - set(result.failed) - set(result.empty)
            outcomes = {LANDED: result.landed, EMPTY: result.empty, FAILED: result.failed, MISSING: sorted(unseen)}
            _note(spark, state_root, ledger, outcomes)
        to_load = [d for d in days if LANDED in ledger.get(d, set()) and LOADED not in ledger.get(d, set())]
        if to_load:
            # Days landed by an earlier run may have been appended in part when that run stopped.
            load_days(
                spark, raw_root, table_root, at=at, days=to_load, min_rows=min_rows, strict=False, verify=False,
                counts_root=f"{state_root}/load_counts", resume=bool(landed_before & set(to_load)),
            )
            _note(spark, state_root, ledger, {LOADED: to_load})
        done_chunks += 1

    first, last = as_date(start), as_date(end)
    in_range = {d: s for d, s in ledger.items() if first <= d <= last}
    outcome = BackfillResult(finished=finished)
    outcome.landed = sorted(d for d, s in in_range.items() if LANDED in s)
    outcome.loaded = sorted(d for d, s in in_range.items() if LOADED in s)
    outcome.empty = sorted(d for d, s in in_range.items() if s & {EMPTY, MISSING})
    outcome.failed = sorted(d for d, s in in_range.items() if FAILED in s)
    if finished and outcome.loaded:
        loaded = spark.createDataFrame([(d,) for d in outcome.loaded], "feed_date date")
        outcome.check_failures = failed_checks(check_loaded_days(spark, table_root, loaded, min_rows), table_name)
        if outcome.check_failures:
            log.warning("backfill: %s", "; ".join(outcome.check_failures))
    if outcome.failed:
        log.warning("backfill: %d failed feed day(s): %s", len(outcome.failed), outcome.failed)
        if strict:
            raise FailedDaysError(outcome.failed, "backfill")
    return outcome


def day_outcomes(spark: SparkSession, raw_root: str, table_root: str, state_root: str, start, end) -> DataFrame:
    """Per feed day of a backfill, finished or stopped: how far it came and how many rows it gave.

    ``outcome`` is missing (no page, or not reached yet), failed, empty, landed or loaded;
    ``rows_landed`` and ``rows_current`` are the day's raw rows and current rows.
    """
    order = (LOADED, LANDED, EMPTY, FAILED)
    ledger = read_ledger(spark, state_root)
    stages = [(day, next((s for s in order if s in done), MISSING)) for day, done in ledger.items()]
    days = day_range(spark, start, end, "feed_date").join(
        spark.createDataFrame(stages, "feed_date date, outcome string"), "feed_date", "left"
    )
    for root, rows, name in (
        (raw_root, lambda: read_raw_days(spark, raw_root, start, end), "rows_landed"),
        (table_root, lambda: latest_versions(read_versions(spark, table_root)), "rows_current"),
    ):
        if path_exists(spark, root):
            days = days.join(rows().groupBy("feed_date").agg(F.count("*").alias(name)), "feed_date", "left")
        else:
            days = days.withColumn(name, F.lit(0))
    landed = F.col("outcome").isin(LANDED, LOADED)
    counts = [F.when(landed, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in ("rows_landed", "rows_current")]
    return days.select("feed_date", F.coalesce("outcome", F.lit(MISSING)).alias("outcome"), *counts)


def backfill_from_feed(
    spark: SparkSession,
    transport,
    start,
    end,
    raw_root: str,
    table_root: str,
    state_root: str,
    at=None,
    parallelism: int | None = None,
    **options,
) -> BackfillResult:
    """Fetch, ingest and load every day of a range: the whole daily chain in one job.

    Days are fetched in parallel through ``transport`` (see
    ``perigee.sources.feed_http``), and each response is archived as a page
    under ``state_root/pages`` before anything is landed, so a restarted run
    fetches only the days it has no page for. The archived pages then go
    through ``backfill`` with the remaining ``options``. A day that failed
    stays failed for this state folder; retry it with ``ingest_days`` and
    ``load_days`` once the feed answers again.
    """
    archive = f"{state_root}/pages"
    days = day_range(spark, start, end, "feed_date")
    if path_exists(spark, archive):
        have = spark.read.schema(FEED_PAGES).parquet(archive).select("feed_date").distinct()
        days = days.join(have, "feed_date", "left_anti")
    fetched = fetch_feed_days(days, transport, parallelism)
    page_id = F.xxhash64(F.col("feed_date"), F.col("fetched_at"))
    pages = fetched.select(
        page_id.alias("page_id"),
        "feed_date",
        "fetched_at",
        "http_status",
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
    )
    pages.write.mode("append").partitionBy("feed_date").parquet(archive)
    archived = spark.read.schema(FEED_PAGES).parquet(archive).select(*FEED_PAGES.fieldNames())
    return backfill(spark, archived, start, end, raw_root, table_root, state_root, at=at, **options)
