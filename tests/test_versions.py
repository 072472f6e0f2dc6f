"""Current-version rules on small hand-built tables, and the laws the table keeps."""

import datetime as dt

from pyspark.sql import functions as F

from perigee.operators import reports
from perigee.operators.versions import latest_versions, merge_current
from perigee.plans.maintenance import compact_versions
from perigee.schemas import VERSIONED
from perigee.sources.versions import append_versions, read_versions
from tests.compare import same_multiset


def _row(neo, day, flag, miss, version, name="n", feed=dt.date(2026, 5, 1)):
    return (neo, name, 0.1, 0.2, flag, day, 1000.0, miss, "Earth",
            dt.datetime.fromtimestamp(version, dt.timezone.utc).replace(tzinfo=None), version, feed,
            day.year * 100 + day.month)


D19, D20, D31, J01 = dt.date(2026, 5, 19), dt.date(2026, 5, 20), dt.date(2026, 5, 31), dt.date(2026, 6, 1)

# Made-up versions: a withdrawn flag, a lower version written later, a default distance, and a tie.
ROWS = [
    _row("A", D19, 1, 100.0, 10),
    _row("A", D19, 0, 110.0, 20),
    _row("A", J01, 1, 300.0, 10),
    _row("B", D31, 1, 200.0, 30),
    _row("B", D31, 1, 50.0, 20),
    _row("C", D19, 1, 0.0, 10),
    _row("D", D20, 0, 1.0, 10),
    _row("D", D20, 0, 2.0, 10),
    _row("D", D20, 0, 2.0, 10),
]


def _table(spark):
    return spark.createDataFrame(ROWS, VERSIONED)


def test_current_rows(spark):
    current = {(r.neo_id, r.close_approach_date): (r._version, r.miss_distance_km)
               for r in latest_versions(_table(spark)).collect()}
    assert current == {("A", D19): (20, 110.0), ("A", J01): (10, 300.0), ("B", D31): (30, 200.0),
                       ("C", D19): (10, 0.0), ("D", D20): (10, 2.0)}


def test_report_filters_after_choice_and_orders(spark):
    current = latest_versions(_table(spark))
    rows = reports.closest_hazardous(current, "2026-05-19", "2026-06-01").collect()
    assert [r.miss_distance_km for r in rows] == [0.0, 200.0, 300.0]


def test_ties_go_to_later_feed_day_then_payload(spark):
    rows = [
        _row("E", D19, 0, 5.0, 10, name="a", feed=dt.date(2026, 5, 2)),
        _row("E", D19, 0, 9.0, 10, name="b", feed=dt.date(2026, 5, 1)),
        _row("F", D19, 0, 1.0, 10, name=None),
        _row("F", D19, 0, 1.0, 10, name="B"),
        _row("F", D19, 0, 1.0, 10, name="a"),
    ]
    got = {r.neo_id: r.name for r in latest_versions(spark.createDataFrame(rows, VERSIONED)).collect()}
    assert got == {"E": "a", "F": "a"}


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    table = read_versions(spark, f"{data_dir}/approach_versions.parquet")
    one = latest_versions(table.repartition(1))
    many = latest_versions(table.repartition(13, "feed_date").sortWithinPartitions(F.rand(7)))
    assert same_multiset(one, many)


def test_compaction_keeps_current_view_and_is_idempotent(spark, scratch, data_dir):
    root, staging = f"{scratch}/t", f"{scratch}/s"
    source = read_versions(spark, f"{data_dir}/approach_versions.parquet")
    append_versions(source, root)
    before = latest_versions(source)
    months = [r.approach_month for r in source.select("approach_month").distinct().collect()][:6]
    compact_versions(spark, root, months, staging)
    after = read_versions(spark, root)
    assert same_multiset(latest_versions(after), before)
    first = after.collect()
    compact_versions(spark, root, months, f"{scratch}/s2")
    again = read_versions(spark, root)
    assert same_multiset(again, spark.createDataFrame(first, VERSIONED))
    assert read_versions(spark, root).count() < source.count()


def test_merge_twice_changes_nothing(spark):
    table = _table(spark)
    batch = spark.createDataFrame([_row("A", D19, 1, 5.0, 40), _row("Z", D19, 1, 7.0, 40)], VERSIONED)
    once = merge_current(latest_versions(table), batch)
    twice = merge_current(once, batch)
    assert same_multiset(once, twice)
    assert {(r.neo_id, r._version) for r in once.collect() if r.close_approach_date == D19} == {
        ("A", 40), ("C", 10), ("Z", 40)}


def test_count_by_day_ignores_superseded_and_repeats(spark):
    counts = {r.close_approach_date: r.row_count for r in reports.count_by_day(_table(spark)).collect()}
    assert counts == {D19: 2, J01: 1, D31: 1, D20: 1}
