"""The daily job over a log of feed requests: land, load and check every response in turn.

One response holds a whole feed day. Its rows replace the day's raw rows and are
loaded with the time of the response as their version. Because loads only
append, and versions order them, all responses of a log are loaded in one
append; a log of one response is the daily run.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.functions.dates import parse_day
from perigee.operators.batch import conform_warehouse, valid_key
from perigee.operators.feed import cast_raw, parse_pages, records
from perigee.operators.quality import failed_checks
from perigee.operators.versions import latest_versions
from perigee.plans.load import check_loaded_days
from perigee.schemas import KEY, PAYLOAD, RAW_COLUMNS
from perigee.sources.raw import filter_days, write_raw_days
from perigee.sources.versions import append_versions

log = logging.getLogger(__name__)

# Responses take effect in this order.
TURN = ["fetched_at", "fetch_id"]


class FailedRunsError(RuntimeError):
    """Raised after the loads when every response of some runs failed, or a loaded day is too small."""


def response_records(fetches: DataFrame) -> DataFrame:
    """The records of every response (see ``operators.feed.records``) with its ``turn`` and ``run_id``."""
    turn = F.struct(*TURN).alias("turn")
    pages = fetches.withColumnRenamed("fetch_id", "page_id")
    return records(parse_pages(pages)).join(
        fetches.select(F.col("fetch_id").alias("page_id"), turn, "run_id"), "page_id"
    )


def sound_responses(recs: DataFrame) -> DataFrame:
    """The responses without a broken record and with an object for their day: ``feed_date``, ``turn``."""
    judged = recs.groupBy("feed_date", "turn").agg(F.count("reason").alias("bad"), F.count("pos").alias("objects"))
    return judged.where("bad = 0 AND objects > 0").select("feed_date", "turn")


def sound_rows(recs: DataFrame) -> DataFrame:
    """The raw rows of sound responses, each with its response's ``turn``."""
    rows = recs.where("pos IS NOT NULL").join(sound_responses(recs).select("turn"), "turn", "left_semi")
    return rows.select("turn", *RAW_COLUMNS)


def standing_rows(rows: DataFrame) -> DataFrame:
    """Of each feed day the raw rows of its last sound response."""
    last = rows.groupBy("feed_date").agg(F.max("turn").alias("turn"))
    return cast_raw(rows.join(last, ["feed_date", "turn"], "left_semi"))


def loads_of(rows: DataFrame) -> DataFrame:
    """What loading every response on its own appends: one row per response and key, stamped with its time."""
    per_load = latest_versions(valid_key(rows), ["turn", "feed_date", *KEY], PAYLOAD)
    at = F.date_trunc("second", F.col("turn.fetched_at"))
    return conform_warehouse(per_load.withColumn("updated_at", at).withColumn("_version", F.unix_seconds(at)))


def run_requests(
    spark: SparkSession,
    fetches: DataFrame,
    raw_root: str,
    table_root: str,
    start=None,
    end=None,
    min_rows: int = 1,
    strict: bool = True,
) -> list[str]:
    """Land, load and check the responses for the feed days of a range (one day: ``start`` = ``end``).

    Failed and empty responses change nothing. Returns, and logs, a message for every run
    whose responses all failed and every loaded day with fewer than ``min_rows``
    current rows; with ``strict`` these raise ``FailedRunsError`` after the loads.
    """
    recs = response_records(filter_days(fetches, "feed_date", start, end)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = sound_rows(recs)
        write_raw_days(standing_rows(rows), raw_root)
        append_versions(loads_of(rows), table_root)
        days = [tuple(r) for r in sound_responses(recs).select("feed_date").distinct().collect()]
        per_response = recs.groupBy("run_id", "feed_date", "turn").agg((F.count("reason") > 0).alias("failed"))
        failed = per_response.groupBy("run_id", "feed_date").agg(F.bool_and("failed").alias("failed")).where("failed")
        messages = [f"run {r.run_id}: every response for {r.feed_date} failed" for r in failed.orderBy("run_id").collect()]
    finally:
        recs.unpersist()
    if days:
        loaded = spark.createDataFrame(days, "feed_date date")
        messages += failed_checks(check_loaded_days(spark, table_root, loaded, min_rows), "approach_versions")
    if messages:
        log.warning("feed runs: %s", "; ".join(messages))
        if strict:
            raise FailedRunsError("; ".join(messages))
    return messages


def withdrawn_approaches(fetches: DataFrame) -> DataFrame:
    """Current approaches that the last sound response of no feed day lists any more.

    ``dropped_at`` is the time of the first sound response for the row's feed day after
    the last one that lists the approach.
    """
    recs = response_records(fetches)
    rows = sound_rows(recs)
    listed = valid_key(standing_rows(rows)).select("neo_id", parse_day(F.col("close_approach_date")).alias("close_approach_date"))
    current = latest_versions(loads_of(rows)).join(listed, KEY, "left_anti")
    last = (
        valid_key(rows)
        .groupBy("neo_id", parse_day(F.col("close_approach_date")).alias("close_approach_date"), "feed_date")
        .agg(F.max("turn").alias("last_turn"))
    )
    later = sound_responses(recs)
    dropped = (
        current.join(last, [*KEY, "feed_date"])
        .join(later, "feed_date")
        .where("turn > last_turn")
        .groupBy(*KEY)
        .agg(F.min("turn").alias("first_without"))
    )
    return current.join(dropped, KEY, "left").select(
        *KEY,
        "name",
        "is_potentially_hazardous",
        "miss_distance_km",
        "feed_date",
        F.col("updated_at").alias("last_listed_at"),
        F.col("first_without.fetched_at").alias("dropped_at"),
    )
