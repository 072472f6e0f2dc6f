"""Streams end where the batch jobs end, and a rerun on the same checkpoint adds nothing."""

import os

from pyspark.sql import functions as F

from perigee.operators.batch import load_batch
from perigee.operators.reports import count_by_day
from perigee.operators.versions import latest_versions
from perigee.schemas import PAYLOAD, VERSIONED
from perigee.sources.raw import write_raw_days
from perigee.sources.tables import approach_versions, raw_approaches
from perigee.sources.versions import append_versions, read_versions
from perigee.streaming.loads import load_incremental, maintain_current_table, running_counts_by_day
from tests.compare import same_multiset
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")
PAYLOAD_AND_DAY = ["neo_id", "close_approach_date", *PAYLOAD, "feed_date"]


def test_incremental_load_matches_one_load_and_restarts_cleanly(spark, scratch):
    raw = raw_approaches(spark, SMALL)
    raw_root, table, ck = f"{scratch}/raw", f"{scratch}/t", f"{scratch}/ck"
    write_raw_days(raw, raw_root)
    load_incremental(spark, raw_root, table, ck, max_files_per_trigger=100)
    stored = read_versions(spark, table)
    assert stored.select("_version").distinct().count() > 1
    current = latest_versions(stored).select(*PAYLOAD_AND_DAY)
    expected = load_batch(raw, "2027-01-10 05:00:00").select(*PAYLOAD_AND_DAY)
    assert same_multiset(current, expected)
    assert stored.where(F.col("_version") != F.unix_seconds("updated_at")).count() == 0
    before = stored.count()
    load_incremental(spark, raw_root, table, ck, max_files_per_trigger=100)
    assert read_versions(spark, table).count() == before


def test_current_table_stream_equals_current_view(spark, scratch):
    source, current, ck = f"{scratch}/v", f"{scratch}/c", f"{scratch}/ck"
    append_versions(approach_versions(spark, SMALL).repartition(6), source)
    maintain_current_table(spark, source, current, ck, max_files_per_trigger=3)
    got = spark.read.schema(VERSIONED).parquet(current)
    assert same_multiset(got.select(*VERSIONED.fieldNames()), latest_versions(approach_versions(spark, SMALL)))
    maintain_current_table(spark, source, current, ck, max_files_per_trigger=3)
    assert same_multiset(spark.read.schema(VERSIONED).parquet(current).select(*VERSIONED.fieldNames()),
                         latest_versions(approach_versions(spark, SMALL)))


def test_running_counts_equal_batch_counts(spark, scratch):
    source, out, ck = f"{scratch}/v", f"{scratch}/o", f"{scratch}/ck"
    append_versions(approach_versions(spark, SMALL), source)
    running_counts_by_day(spark, source, out, ck, max_files_per_trigger=5)
    got = spark.read.parquet(out)
    expected = count_by_day(approach_versions(spark, SMALL))
    assert same_multiset(got, expected)
    append_versions(approach_versions(spark, SMALL), source)
    running_counts_by_day(spark, source, out, ck, max_files_per_trigger=5)
    # Appending the same rows again adds no current rows; the restarted stream keeps its state.
    assert same_multiset(spark.read.parquet(out), expected)


def test_running_counts_have_a_task_for_every_state_partition(spark, scratch):
    source = f"{scratch}/v"
    approach_versions(spark, SMALL).coalesce(1).write.parquet(source)
    query = running_counts_by_day(spark, source, f"{scratch}/o", f"{scratch}/ck")
    jobs, partitions = spark.sparkContext.statusTracker(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    stages = [s for job in jobs.getJobIdsForGroup(str(query.runId)) for s in jobs.getJobInfo(job).stageIds]
    # The file, the keys seen, the counts on top of them, the table of counts.
    assert [jobs.getStageInfo(s).numTasks for s in sorted(stages)] == [1, partitions, partitions, 1]


def test_stream_ingest_lands_what_batch_ingest_lands(spark, scratch):
    from perigee.plans.ingest import ingest_days
    from perigee.sources.raw import read_raw_days
    from perigee.sources.tables import feed_pages
    from perigee.streaming.ingest import day_status_log, ingest_stream

    pages = feed_pages(spark, SMALL)
    arrivals = f"{scratch}/arrivals"
    pages.repartitionByRange(4, "fetched_at", "page_id").write.parquet(arrivals)
    ingest_stream(spark, arrivals, f"{scratch}/raw", f"{scratch}/state", max_files_per_trigger=1)
    ingest_days(pages, f"{scratch}/batch", strict=False)
    streamed, batch = read_raw_days(spark, f"{scratch}/raw"), read_raw_days(spark, f"{scratch}/batch")
    assert same_multiset(streamed, batch)
    failed = {r.feed_date for r in day_status_log(spark, f"{scratch}/state").where("status = 'failed'").collect()}
    assert failed and not failed & {r.feed_date for r in streamed.select("feed_date").distinct().collect()}


def test_incremental_load_with_days_split_over_files(spark, scratch):
    raw = raw_approaches(spark, SMALL)
    raw_root, table, ck = f"{scratch}/raw", f"{scratch}/t", f"{scratch}/ck"
    # Several files per day, so one day's rows reach different micro-batches.
    raw.repartition(7).write.option("maxRecordsPerFile", 2).partitionBy("feed_date").parquet(raw_root)
    load_incremental(spark, raw_root, table, ck, max_files_per_trigger=40)
    stored = read_versions(spark, table)
    assert stored.select("_version").distinct().count() > 3
    current = latest_versions(stored).select(*PAYLOAD_AND_DAY)
    expected = load_batch(raw, "2027-01-10 05:00:00").select(*PAYLOAD_AND_DAY)
    assert same_multiset(current, expected)


def test_batch_stamps_increase_and_replay(spark, scratch):
    from perigee.streaming.loads import BatchStamps

    stamps = BatchStamps(spark, f"{scratch}/ck")
    v0, s0 = stamps.stamp_for(0)
    v1, s1 = stamps.stamp_for(1)
    assert (s0, s1) == ("new", "new") and v1 > v0
    stamps.commit(0, v0)
    again = BatchStamps(spark, f"{scratch}/ck")
    assert again.stamp_for(0) == (v0, "committed")
    assert again.stamp_for(1) == (v1, "pending")
    assert again.stamp_for(2)[0] > v1
