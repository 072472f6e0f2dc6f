"""Jobs stopped in the middle of a write and started again end where an unbroken run ends."""

import os

import pytest
from pyspark.sql import functions as F
from perigee.operators.versions import latest_versions
from perigee.plans import backfill as backfills
from perigee.plans import maintenance
from perigee.plans.ingest import ingest_days
from perigee.schemas import PAYLOAD, VERSIONED
from perigee.sources.raw import read_raw_days
from perigee.sources.tables import approach_versions, feed_pages
from perigee.sources.versions import append_versions, read_versions
from perigee.streaming import ingest as page_streams
from tests.compare import same_multiset
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")
ROW = ["neo_id", "close_approach_date", *PAYLOAD, "feed_date"]
MORE_PAGES = os.path.join(data_root(), "sf0.01")
AT = "2027-01-10 05:00:00"


class Stopped(RuntimeError):
    """Stands for a job that is killed."""


def half_append(rows, root):
    """An append of which only the even months reach the table."""
    append_versions(rows.where("approach_month % 2 = 0"), root)
    raise Stopped


def run_backfill(spark, work):
    return backfills.backfill(
        spark, feed_pages(spark, MORE_PAGES), "2024-01-01", "2026-12-31", f"{work}/raw", f"{work}/t", f"{work}/state",
        at=AT, chunk_days=400, strict=False,
    )


def raw_files(work):
    return [os.path.join(d, n) for d, _, names in os.walk(f"{work}/raw") for n in names if n.startswith("part-")]


def test_stopped_month_replacement_is_finished_from_staging(spark, scratch, monkeypatch):
    versions = approach_versions(spark, SMALL)
    root, staging = f"{scratch}/t", f"{scratch}/staging"
    append_versions(versions, root)
    months = sorted(r[0] for r in versions.select("approach_month").distinct().collect())[:4]

    def lose_a_month(rows, table_root):
        os.rename(f"{table_root}/approach_month={months[0]}", f"{scratch}/lost")
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "replace_months", lose_a_month)
        with pytest.raises(Stopped):
            maintenance.compact_versions(spark, root, months, staging)
    assert read_versions(spark, root).where(F.col("approach_month") == months[0]).count() == 0
    maintenance.compact_versions(spark, root, months, staging)
    assert same_multiset(latest_versions(read_versions(spark, root)), latest_versions(versions))


def test_finished_staging_is_not_applied_again(spark, scratch):
    versions = latest_versions(approach_versions(spark, SMALL))
    root, staging = f"{scratch}/t", f"{scratch}/staging"
    append_versions(versions, root)
    some = spark.createDataFrame(versions.limit(50).collect(), VERSIONED)
    newer = some.withColumn("_version", F.col("_version") + 10)
    maintenance.upsert_current(spark, root, some, staging)
    append_versions(newer, root)
    maintenance.upsert_current(spark, root, spark.createDataFrame([], VERSIONED), staging)
    assert read_versions(spark, root).join(newer.select("_version", *ROW[:2]), ["_version", *ROW[:2]], "left_semi").count() == 50


def test_stopped_page_stream_lands_nothing_twice(spark, scratch, monkeypatch):
    pages = feed_pages(spark, SMALL)
    arrivals = f"{scratch}/arrivals"
    pages.repartitionByRange(3, "fetched_at", "page_id").write.parquet(arrivals)
    args = (spark, arrivals, f"{scratch}/raw", f"{scratch}/state")

    def stop(*_, **__):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(page_streams, "ingest_days", stop)  # the pages are in the archive by then
        with pytest.raises(Exception, match="Stopped"):
            page_streams.ingest_stream(*args, max_files_per_trigger=1)
    page_streams.ingest_stream(*args, max_files_per_trigger=1)
    ingest_days(pages, f"{scratch}/batch", strict=False)
    assert same_multiset(page_streams.landed_days(spark, *args[2:]), read_raw_days(spark, f"{scratch}/batch"))


def test_day_broken_by_a_later_run_is_left_out(spark, scratch):
    pages = feed_pages(spark, SMALL)
    arrivals = f"{scratch}/arrivals"
    pages.write.parquet(arrivals)
    args = (spark, arrivals, f"{scratch}/raw", f"{scratch}/state")
    page_streams.ingest_stream(*args)
    day = read_raw_days(spark, args[2]).agg(F.min("feed_date")).first()[0]
    # A made-up late page of the first landed day, cut off in transit.
    broken = spark.createDataFrame([(-1, day, None, 200, '{"near_earth')], pages.schema)
    broken.write.mode("append").parquet(arrivals)
    page_streams.ingest_stream(*args)
    ingest_days(pages.union(broken), f"{scratch}/batch", strict=False)
    assert same_multiset(page_streams.landed_days(spark, *args[2:]), read_raw_days(spark, f"{scratch}/batch"))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_staging_folder_serves_one_replacement_after_another(spark, scratch, mode):
    versions = approach_versions(spark, SMALL)
    root, staging = f"{scratch}/t", f"{scratch}/staging"
    current = latest_versions(versions)
    append_versions(current.where("approach_month % 4 = 0"), root)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for rest in (1, 2, 3):
            maintenance.upsert_current(spark, root, current.where(f"approach_month % 4 = {rest}"), staging)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert same_multiset(read_versions(spark, root), current)
