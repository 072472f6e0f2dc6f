"""Approximate reports stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from perigee.jobs import reports
from perigee.operators.versions import latest_versions
from perigee.sources.tables import approach_versions


def test_distinct_objects_within_five_percent(spark, data_dir):
    exact = {r.approach_month: r.n for r in approach_versions(spark, data_dir)
             .groupBy("approach_month").agg(F.count_distinct("neo_id").alias("n")).collect()}
    approx = {r.approach_month: r.objects for r in reports.approx_objects_per_month(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_quantiles_within_two_percent(spark, data_dir):
    current = latest_versions(approach_versions(spark, data_dir)).select("approach_month", "miss_distance_km")
    by_month = {}
    for r in current.collect():
        by_month.setdefault(r.approach_month, []).append(r.miss_distance_km)
    got = {r.approach_month: r for r in reports.miss_distance_quantiles(spark, data_dir).collect()}
    assert got.keys() == by_month.keys()
    for month, values in by_month.items():
        values.sort()
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(math.ceil(q * len(values)), 1) - 1]
            assert abs(got[month][name] - exact) <= 0.02 * abs(exact) + 1e-9, (month, name, got[month][name], exact)
