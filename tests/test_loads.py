"""Loads, backfills and their laws, on the smallest data folder and on hand-built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from perigee.operators.versions import latest_versions
from perigee.plans.backfill import backfill, read_ledger
from perigee.plans.ingest import FailedDaysError
from perigee.schemas import PAYLOAD
from perigee.sources.raw import read_raw_days
from perigee.sources.tables import feed_pages
from perigee.sources.versions import read_versions
from tests.compare import same_multiset
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")
PAYLOAD_AND_DAY = ["neo_id", "close_approach_date", *PAYLOAD, "feed_date"]


def test_resumed_backfill_lands_and_loads_each_day_once(spark, scratch):
    pages = feed_pages(spark, SMALL)
    work = f"{scratch}/bf"
    args = (spark, pages, "2024-01-01", "2026-12-31", f"{work}/raw", f"{work}/t", f"{work}/state")
    first = backfill(*args, at="2027-01-10 05:00:00", chunk_days=183, max_chunks=2, strict=False)
    assert not first.finished
    loaded_first = set(first.loaded)
    second = backfill(*args, at="2027-01-10 05:00:00", chunk_days=183, strict=False)
    assert second.finished and loaded_first <= set(second.loaded)
    ledger = spark.read.parquet(f"{work}/state/ledger")
    assert ledger.groupBy("day", "stage").count().where(F.col("count") > 1).count() == 0
    stored = read_versions(spark, f"{work}/t")
    per_day = stored.groupBy("feed_date").agg(F.count_distinct("_version").alias("v"))
    assert per_day.where(F.col("v") > 1).count() == 0
    once = f"{scratch}/once"
    backfill(spark, pages, "2024-01-01", "2026-12-31", f"{once}/raw", f"{once}/t", f"{once}/state",
             at="2027-01-10 05:00:00", chunk_days=183, strict=False)
    assert same_multiset(latest_versions(stored), latest_versions(read_versions(spark, f"{once}/t")))
    assert same_multiset(read_raw_days(spark, f"{work}/raw"), read_raw_days(spark, f"{once}/raw"))
    assert read_ledger(spark, f"{work}/state")


def test_backfill_from_feed_fetches_each_day_once(spark, scratch):
    import json

    from perigee.plans.backfill import backfill_from_feed

    calls = spark.sparkContext.accumulator(0)

    def transport(day):
        # Made-up feed: one object per day, and one day answering with a server error.
        calls.add(1)
        if day == "2026-05-03":
            return 503, '{"error": "unavailable"}', "HTTP 503"
        obj = {"id": "42", "name": "Made-up", "close_approach_data": [{"close_approach_date": day}]}
        return 200, json.dumps({"element_count": 1, "near_earth_objects": {day: [obj]}}), None

    args = (spark, transport, "2026-05-01", "2026-05-05", f"{scratch}/raw", f"{scratch}/t", f"{scratch}/state")
    with pytest.raises(FailedDaysError) as err:
        backfill_from_feed(*args, at="2027-01-10 05:00:00", parallelism=2)
    assert [d.isoformat() for d in err.value.days] == ["2026-05-03"]
    assert calls.value == 5
    current = latest_versions(read_versions(spark, f"{scratch}/t"))
    assert sorted(r.close_approach_date.isoformat() for r in current.collect()) == [
        "2026-05-01", "2026-05-02", "2026-05-04", "2026-05-05"]
    with pytest.raises(FailedDaysError):
        backfill_from_feed(*args, at="2027-01-10 05:00:00", parallelism=2)
    assert calls.value == 5
