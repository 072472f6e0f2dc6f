"""Physical plans: partition pruning reaches the scan and no Python runs outside the fetcher."""

import re

from perigee.jobs import feed as feed_jobs
from perigee.jobs import reports
from perigee.sources.raw import read_raw_days, write_raw_days
from perigee.sources.tables import raw_approaches
from perigee.sources.versions import append_versions, read_versions
from perigee.sources.tables import approach_versions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_read_prunes_feed_days(spark, scratch, data_dir):
    root = f"{scratch}/raw"
    write_raw_days(raw_approaches(spark, data_dir), root)
    df = read_raw_days(spark, root, "2025-01-01", "2025-03-31")
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[isnotnull\(feed_date#\d+\), \(feed_date#\d+ >= 2025-01-01\), "
                     r"\(feed_date#\d+ <= 2025-03-31\)\]", plan), plan
    days = {r.feed_date.isoformat() for r in df.select("feed_date").distinct().collect()}
    assert days and all("2025-01-01" <= d <= "2025-03-31" for d in days)


def test_version_range_prunes_months(spark, scratch, data_dir):
    root = f"{scratch}/t"
    append_versions(approach_versions(spark, data_dir), root)
    df = read_versions(spark, root, "2025-01-01", "2025-03-31")
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[isnotnull\(approach_month#\d+\), \(approach_month#\d+ >= 202501\), "
                     r"\(approach_month#\d+ <= 202503\)\]", plan), plan
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(close_approach_date,2025-01-01)" in pushed
    assert "LessThanOrEqual(close_approach_date,2025-03-31)" in pushed


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = reports.current_count_per_day(spark, data_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<neo_id:string,close_approach_date:date,approach_month:int>" in plan or (
        "ReadSchema: struct<neo_id:string,close_approach_date:date>" in plan
    )


def test_reports_and_flattening_stay_in_the_jvm(spark, data_dir):
    frames = [
        reports.closest_hazardous_report(spark, data_dir),
        reports.current_view(spark, data_dir),
        reports.changed_since(spark, data_dir),
        feed_jobs.flatten_day_objects(spark, data_dir),
        feed_jobs.day_status(spark, data_dir),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_current_view_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.current_view(spark, data_dir))
    assert "partial_max" in plan


def test_page_queries_parse_each_body_once(spark, data_dir):
    from perigee.operators import feed
    from perigee.sources.tables import feed_pages

    pages = feed_pages(spark, data_dir)
    parsed = feed.parse_pages(pages)
    exploded = feed.explode_objects(parsed)
    frames = [
        feed.records(parsed),
        feed.flatten_objects(exploded),
        feed.object_ids(exploded),
        feed.first_approaches(exploded),
        feed.invalid_records(parsed),
        feed.invalid_by_reason(parsed),
    ]
    for df in frames:
        plan = _plan(df)
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert not any("parseJson" in line for line in filters), plan
        assert plan.count("FileScan") == 1 and not any(node in plan for node in PYTHON_NODES), plan
    assert "parseJson" not in "".join(
        line for line in _plan(feed.element_count_mismatches(parsed)).splitlines() if "Filter" in line
    )
