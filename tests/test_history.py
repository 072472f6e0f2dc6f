"""Records, stored summaries and the comparison of copies, on the tables and on made-up rows."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from perigee.operators.extremes import unbeaten
from perigee.operators.versions import latest_versions
from perigee.plans.comparison import CopyError, differing_keys, repair_copy
from perigee.plans.summaries import periods, read_restatements, summarise_months, update_restatements
from perigee.sources.tables import approach_versions
from perigee.sources.versions import append_versions, read_versions
from tests.compare import same_multiset


def test_unbeaten_points_equal_all_comparisons():
    random.seed(3)
    for _ in range(200):
        points = list({tuple(float(random.randint(0, 5)) for _ in range(3)) for _ in range(random.randint(0, 40))})
        beats = lambda a, b: a != b and a[0] <= b[0] and a[1] >= b[1] and a[2] >= b[2]
        assert sorted(unbeaten(points)) == sorted(p for p in points if not any(beats(q, p) for q in points))


def test_report_brought_up_to_date_load_by_load_equals_one_made_at_once(spark, data_dir, scratch):
    versions = approach_versions(spark, data_dir)
    for end in ("2025-02-11", "2025-02-20", "2026-05-01", "2100-01-01"):
        update_restatements(spark, versions.where(F.col("updated_at") < end), f"{scratch}/steps")
    update_restatements(spark, versions, f"{scratch}/once")
    assert same_multiset(read_restatements(spark, f"{scratch}/steps"), read_restatements(spark, f"{scratch}/once"))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_periods_from_summaries_are_near_the_rows(spark, request, folder, scratch):
    versions = approach_versions(spark, request.getfixturevalue(folder))
    early = versions.where("feed_date < '2025-06-01'")
    summarise_months(early, scratch)
    touched = [r[0] for r in versions.where("feed_date >= '2025-06-01'").select("approach_month").distinct().collect()]
    summarise_months(versions, scratch, touched)
    months = defaultdict(list)
    for r in latest_versions(versions).collect():
        months[r.close_approach_date.year * 100 + r.close_approach_date.month].append((r.neo_id, r.miss_distance_km))
    got = periods(spark, scratch).collect()
    assert len(got) == len(months) * (len(months) + 1) // 2
    for r in got:
        rows = [row for month in months if r.from_month <= month <= r.to_month for row in months[month]]
        assert r.approaches == len(rows)
        assert r.objects == pytest.approx(len({i for i, _ in rows}), rel=0.05)
        assert r.median_miss_km == pytest.approx(statistics.median_low(d for _, d in rows), rel=0.05)


def test_only_differing_months_of_a_copy_are_replaced(spark, data_dir, scratch):
    original = approach_versions(spark, data_dir)
    keep = "NOT (approach_month = 202502 AND is_potentially_hazardous = 1)"
    append_versions(original.where(keep), scratch)
    stored = lambda month: sorted(f for f in read_versions(spark, scratch).inputFiles() if f"={month}/" in f)
    files = {m: stored(m) for m in (202501, 202502)}
    differences = differing_keys(original, read_versions(spark, scratch)).agg(F.sum("missing_rows"), F.sum("extra_rows")).first()
    assert tuple(differences) == (original.where(f"NOT ({keep})").count(), 0)
    assert repair_copy(spark, original, scratch) == [202502]
    assert same_multiset(read_versions(spark, scratch), original)
    after = {m: stored(m) for m in files}
    assert after[202501] == files[202501] and after[202502] != files[202502]
    assert differing_keys(original, read_versions(spark, scratch)).count() == 0
    with pytest.raises(CopyError):
        repair_copy(spark, original.where("approach_month <> 202501"), scratch)
