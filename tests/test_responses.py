"""The response log as a source, its alerts and its structure, against plain walks through the bodies."""

import datetime as dt
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from perigee.jobs import feed as jobs
from perigee.jobs.history import response_load_lag
from perigee.sources.responses import listed_approaches, read_feed, stream_feed
from perigee.sources.tables import approach_versions, feed_fetches, feed_pages
from perigee.streaming.alerts import read_alert_log, read_alerts, watch_deadlines
from tests import feed_model
from tests.compare import same_multiset


def number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return None
    try:
        return float(value)
    except ValueError:
        return None


def at(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_listed_approaches_equal_a_plain_walk(spark, request, folder):
    fetches = feed_fetches(spark, request.getfixturevalue(folder))
    expected = Counter()
    for r in fetches.where("http_status = 200").collect():
        doc = feed_model.parse(r.body)
        for pos, o in enumerate(feed_model.day_objects(doc, r.feed_date.isoformat()) or []):
            listed = at(o, "close_approach_data")
            for place, a in enumerate(listed) if listed else [(None, None)]:
                km = at(o, "estimated_diameter", "kilometers")
                neo_id = at(o, "id")
                expected[(
                    r.fetch_id, pos, place, None if neo_id is None else str(neo_id), at(o, "name"), number(at(o, "absolute_magnitude_h")),
                    number(at(km, "estimated_diameter_min")), number(at(km, "estimated_diameter_max")),
                    at(o, "is_potentially_hazardous_asteroid"), at(a, "close_approach_date"),
                    number(at(a, "relative_velocity", "kilometers_per_hour")), number(at(a, "miss_distance", "kilometers")), at(a, "orbiting_body"),
                )] += 1
    got = listed_approaches(fetches).drop("feed_date", "fetched_at", "is_sentry_object").collect()
    assert Counter(map(tuple, got)) == expected and len(expected) > 100


def test_stream_and_parts_of_the_feed_equal_the_whole(spark, data_dir, scratch):
    fetches, root = feed_fetches(spark, data_dir), f"{scratch}/log"

    def drain():
        sink = stream_feed(spark, root, "2024-06-01", "2026-06-30", max_files_per_trigger=1).writeStream
        sink.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/c").start(f"{scratch}/out").awaitTermination()

    for part in range(3):  # stopped and resumed twice
        fetches.where(F.col("fetch_id") % 3 == part).repartition(2).write.mode("append").parquet(root)
        drain()
    whole = read_feed(spark, root, "2024-06-01", "2026-06-30")
    assert same_multiset(spark.read.parquet(f"{scratch}/out"), whole)
    assert same_multiset(read_feed(spark, root, "2024-06-01", "2025-03-09").union(read_feed(spark, root, "2025-03-10", "2026-06-30")), whole)
    assert "PushedFilters: [IsNotNull(feed_date), GreaterThanOrEqual(feed_date,2024-06-01)" in whole._jdf.queryExecution().toString()


@pytest.mark.parametrize("by", ["fetched_at", "fetch_id"])
def test_overdue_days_in_any_order_and_after_a_restart(spark, data_dir, scratch, by):
    fetches, root = feed_fetches(spark, data_dir), f"{scratch}/log"
    rows = fetches.collect()
    first, last = dt.date(2024, 1, 1), dt.date(2026, 12, 31)
    bounds = fetches.selectExpr(f"percentile_approx({by}, array(0.3, 0.7))").first()[0]
    for low, high in zip([None, *bounds], [*bounds, None]):
        part = fetches.where((F.lit(low is None) | (F.col(by) > F.lit(low))) & (F.lit(high is None) | (F.col(by) <= F.lit(high))))
        part.repartition(2).write.mode("append").parquet(root)
        watch_deadlines(spark, root, f"{scratch}/alerts", f"{scratch}/c", first, last, max_files_per_trigger=1)
    by_day = {}
    for r in rows:
        doc, day = feed_model.parse(r.body), r.feed_date.isoformat()
        sound = not feed_model.page_reason(r.http_status, doc, day) and not any(
            map(feed_model.object_reason, feed_model.day_objects(doc, day) or []))
        by_day.setdefault(r.feed_date, []).append((r.fetched_at, sound))
    latest, expected = max(r.fetched_at for r in rows), {}
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(i)
        deadline = dt.datetime.combine(day, dt.time(7)) + dt.timedelta(1)
        own = by_day.get(day, [])
        if deadline <= latest and not any(sound and t <= deadline for t, sound in own):
            later = min((t for t, sound in own if sound and t > deadline), default=None)
            expected[day] = (sum(t <= deadline for t, _ in own), later, later and (later - deadline).total_seconds() / 3600)
    got = {r.feed_date: (r.requests, r.answered_at, r.hours_late) for r in read_alerts(spark, f"{scratch}/alerts").collect()}
    assert got == expected and len(got) > 100
    log = read_alert_log(spark, f"{scratch}/alerts")
    assert log.groupBy("feed_date", "requests", "answered_at", "withdrawn").count().where("count > 1").count() == 0


def test_structure_counts_every_value(spark):
    # Made-up bodies.
    bodies = ['{"near_earth_objects": {"2026-01-01": [{"id": 1, "A": null}, "x"], "b": []}, "links": {"a": true}, "links": 1.5}', "[[1], []]", "{", "NaN"]
    rows = [(200, body, dt.datetime(2026, 1, 1 + i)) for i, body in enumerate(bodies)] + [(503, "{}", None), (None, "{}", None), (200, None, None)]
    from perigee.operators.structure import structure_profile

    got = {(r.path, r.type): (r.occurrences, r.responses, r.first_fetched_at.day, r.last_fetched_at.day)
           for r in structure_profile(spark.createDataFrame(rows, "http_status int, body string, fetched_at timestamp")).collect()}
    assert got == {
        ("$", "object"): (1, 1, 1, 1), ("$.near_earth_objects", "object"): (1, 1, 1, 1), ("$.near_earth_objects.*", "array"): (2, 1, 1, 1),
        ("$.near_earth_objects.*[]", "object"): (1, 1, 1, 1), ("$.near_earth_objects.*[]", "string"): (1, 1, 1, 1),
        ("$.near_earth_objects.*[].id", "number"): (1, 1, 1, 1), ("$.near_earth_objects.*[].A", "null"): (1, 1, 1, 1),
        ("$.links", "object"): (1, 1, 1, 1), ("$.links", "number"): (1, 1, 1, 1), ("$.links.a", "boolean"): (1, 1, 1, 1),
        ("$", "array"): (1, 1, 2, 2), ("$[]", "array"): (2, 1, 2, 2), ("$[][]", "number"): (1, 1, 2, 2),
    }


def test_estimated_sizes_follow_the_listed_ones(spark, data_dir):
    listed = {}
    for r in feed_pages(spark, data_dir).where("http_status = 200").collect():
        for o in feed_model.day_objects(feed_model.parse(r.body), r.feed_date.isoformat()) or []:
            size, h = number(at(o, "estimated_diameter", "kilometers", "estimated_diameter_max")), number(at(o, "absolute_magnitude_h"))
            if size and h:
                listed[h] = size
    got = jobs.missing_sizes(spark, data_dir).collect()
    near = [r for r in got if r.absolute_magnitude_h in listed]
    assert near and all(math.isclose(r.diameter_max_km, listed[r.absolute_magnitude_h], rel_tol=0.02) for r in near)
    assert all(0 < r.diameter_min_km < r.diameter_max_km for r in got)


def is_sound(r):
    doc, day = feed_model.parse(r.body), r.feed_date.isoformat()
    objects = feed_model.day_objects(doc, day)
    return bool(objects) and not feed_model.page_reason(r.http_status, doc, day) and not any(map(feed_model.object_reason, objects))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_every_sound_response_has_its_first_load_in_time(spark, request, folder, scratch):
    path, loads = request.getfixturevalue(folder), {}
    for r in approach_versions(spark, path).collect():
        loads.setdefault(r.feed_date, {}).setdefault(r.updated_at, set()).add((r.neo_id, r.close_approach_date))
    expected = {}
    for r in filter(is_sound, feed_fetches(spark, path).collect()):
        own = loads.get(r.feed_date, {})
        first = min((t for t in own if r.fetched_at <= t <= r.fetched_at + dt.timedelta(hours=3)), default=None)
        lag = first and int(first.timestamp()) - int(r.fetched_at.timestamp())
        expected[r.fetch_id] = (r.feed_date, r.fetched_at, first, lag, len(own[first]) if first else 0)
    got = response_load_lag(spark, path, scratch).collect()
    assert {r.fetch_id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected) > 10
