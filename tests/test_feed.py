"""Feed flattening against a plain-Python model, on the page tables and on hand-built pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from perigee.jobs import feed as feed_jobs
from perigee.operators import feed
from perigee.plans.ingest import FailedDaysError, ingest_days
from perigee.schemas import FEED_PAGES
from perigee.sources.raw import read_raw_days
from perigee.sources.tables import feed_pages
from tests import feed_model

DAY = dt.date(2026, 5, 19)


def _pages(spark, rows):
    return spark.createDataFrame(rows, FEED_PAGES)


def _page(page_id, body, day=DAY, status=200):
    text = body if isinstance(body, str) else json.dumps(body)
    return (page_id, day, dt.datetime(2026, 5, 20, 5, 0), status, text)


# Made-up feed objects for the test; quoted and plain numbers, absent keys and explicit nulls.
GOOD_DAY = {
    "near_earth_objects": {
        "2026-05-19": [
            {
                "id": "1001",
                "name": "Alpha",
                "is_potentially_hazardous_asteroid": True,
                "estimated_diameter": {"kilometers": {"estimated_diameter_min": 0.1, "estimated_diameter_max": 0.25}},
                "close_approach_data": [
                    {
                        "close_approach_date": "2026-05-19",
                        "orbiting_body": "Earth",
                        "relative_velocity": {"kilometers_per_hour": "45000.5"},
                        "miss_distance": {"kilometers": "7000000.25"},
                    }
                ],
            },
            {"id": "1002", "name": "Beta"},
            {"id": "1002", "name": "Beta"},
            {
                "id": 1003,
                "name": "Gamma",
                "is_potentially_hazardous_asteroid": True,
                "close_approach_data": [
                    {"close_approach_date": "2026-05-20", "orbiting_body": "Mars", "miss_distance": {"kilometers": "500000"}},
                    {"close_approach_date": "2026-05-19", "miss_distance": {"kilometers": "1"}},
                ],
            },
            {"id": "1004", "name": "Delta", "close_approach_data": [{"close_approach_date": None}]},
            {"id": None, "name": None, "close_approach_data": [{"orbiting_body": None}]},
        ],
        "2026-05-20": [{"id": "1005", "name": "Ignored"}],
    }
}


def test_flatten_hand_built_day(spark):
    parsed = feed.parse_pages(_pages(spark, [_page(1, GOOD_DAY)]))
    rows = feed.flatten_objects(feed.explode_objects(parsed)).orderBy("pos").collect()
    got = [(r.neo_id, r.name, r.diameter_min_km, r.diameter_max_km, r.is_potentially_hazardous,
            r.close_approach_date, r.relative_velocity_kmh, r.miss_distance_km, r.orbiting_body) for r in rows]
    assert got == [
        ("1001", "Alpha", 0.1, 0.25, 1, "2026-05-19", 45000.5, 7000000.25, "Earth"),
        ("1002", "Beta", 0.0, 0.0, 0, "2026-05-19", 0.0, 0.0, "Earth"),
        ("1002", "Beta", 0.0, 0.0, 0, "2026-05-19", 0.0, 0.0, "Earth"),
        ("1003", "Gamma", 0.0, 0.0, 1, "2026-05-20", 0.0, 500000.0, "Mars"),
        ("1004", "Delta", 0.0, 0.0, 0, None, 0.0, 0.0, "Earth"),
        (None, None, 0.0, 0.0, 0, "2026-05-19", 0.0, 0.0, None),
    ]


# Values of another type than ingest reads there, made up for the test.
WRONG_TYPES = [
    {"close_approach_data": {}},
    {"close_approach_data": {"miss_distance": {"kilometers": "5"}}},
    {"close_approach_data": ["2026-05-19"]},
    {"close_approach_data": [{"relative_velocity": []}]},
    {"close_approach_data": [{"miss_distance": 7}]},
    {"estimated_diameter": "n/a"},
    {"estimated_diameter": {"kilometers": [1]}},
    {"is_potentially_hazardous_asteroid": "abc"},
    {"is_potentially_hazardous_asteroid": []},
]

BROKEN = [
    ({"near_earth_objects": {"2026-05-19": [{"name": "x"}]}}, 200, "missing_id"),
    ({"near_earth_objects": {"2026-05-19": [{"id": "1"}]}}, 200, "missing_name"),
    ({"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "x", "close_approach_data": []}]}}, 200, "no_approach"),
    ({"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "x", "close_approach_data": None}]}}, 200, "no_approach"),
    ({"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "x", "estimated_diameter": None}]}}, 200, "null_parent"),
    ({"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "x", "close_approach_data": [None]}]}}, 200, "null_parent"),
    ({"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "x", "is_potentially_hazardous_asteroid": None}]}}, 200, "null_flag"),
    ({"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "x", "close_approach_data": [{"miss_distance": {"kilometers": "n/a"}}]}]}}, 200, "bad_number"),
    ({"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "x", "close_approach_data": [{"miss_distance": {"kilometers": None}}]}]}}, 200, "bad_number"),
    *[({"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "x", **wrong}]}}, 200, "wrong_type") for wrong in WRONG_TYPES],
    *[(body, 200, "wrong_type") for body in ([], "null", 5, {"near_earth_objects": []}, {"near_earth_objects": {"2026-05-19": {"a": 1}}})],
    ({"near_earth_objects": None}, 200, "null_objects"),
    ('{"near_earth_objects": {"2026-05-19": [{"id": "1", "na', 200, "unparsable_body"),
    ({"error": {"code": "OVER_RATE_LIMIT"}}, 429, "http_status"),
]


@pytest.mark.parametrize("body,status,reason", BROKEN, ids=[b[2] + str(i) for i, b in enumerate(BROKEN)])
def test_invalid_reason(spark, body, status, reason):
    parsed = feed.parse_pages(_pages(spark, [_page(7, body, status=status)]))
    rows = feed.invalid_records(parsed).collect()
    assert [r.reason for r in rows] == [reason]


@pytest.mark.parametrize("body", ["{}", {"near_earth_objects": {}}, {"near_earth_objects": {"2026-05-19": []}},
                                  {"near_earth_objects": {"2026-05-19": None}}])
def test_empty_days_are_not_failures(spark, body):
    parsed = feed.parse_pages(_pages(spark, [_page(3, body)]))
    status = feed.day_status(parsed).collect()
    assert [(r.objects, r.bad_records, r.status) for r in status] == [(0, 0, "empty")]
    assert feed.invalid_records(parsed).count() == 0


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_operators_match_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    pages = feed_pages(spark, path)
    rows = [(r.page_id, r.feed_date, r.http_status, r.body) for r in pages.collect()]
    invalid, flat, days = feed_model.model(rows)
    parsed = feed.parse_pages(pages)

    got_invalid = sorted((r.page_id, r.pos if r.pos is not None else -1, r.reason)
                         for r in feed.invalid_records(parsed).collect())
    assert got_invalid == sorted((p, -1 if q is None else q, r) for p, q, _, r in invalid)

    got_flat = {(r.page_id, r.pos): r.asDict() for r in feed.flatten_objects(feed.explode_objects(parsed)).collect()}
    assert set(got_flat) == {(r["page_id"], r["pos"]) for r in flat}
    for row in flat:
        spark_row = got_flat[(row["page_id"], row["pos"])]
        assert all(spark_row[c] == row[c] for c in row), (spark_row, row)

    status = {r.feed_date: (r.pages, r.objects, r.bad_records) for r in feed.day_status(parsed).collect()}
    assert status == {d: (s["pages"], s["objects"], s["bad"]) for d, s in days.items()}


def test_page_summary_and_first_approach(spark, data_dir):
    summary = {r.page_id: r for r in feed_jobs.page_summary(spark, data_dir).collect()}
    pages = feed_pages(spark, data_dir).collect()
    assert len(summary) == len(pages)
    for p in pages:
        doc = feed_model.parse(p.body)
        s = summary[p.page_id]
        assert s.is_json == (doc is not feed_model.ABSENT)
        if isinstance(doc, dict) and isinstance(doc.get("near_earth_objects"), dict):
            neo = doc["near_earth_objects"]
            day = p.feed_date.isoformat()
            assert s.day_objects == len(neo.get(day) or [])
            assert s.other_keys == len(neo) - (1 if day in neo else 0)
        else:
            assert s.day_objects is None and s.other_keys is None
        ec = doc.get("element_count") if isinstance(doc, dict) else None
        assert s.element_count == ec

    firsts = feed_jobs.first_approach_dates(spark, data_dir).collect()
    assert len(firsts) == feed_jobs.explode_day_objects(spark, data_dir).count()
    assert all((r.other_day is False) if r.first_date is None else True for r in firsts)


def test_ingest_lands_good_days_then_names_failed_ones(spark, scratch):
    bad_day = dt.date(2026, 5, 21)
    # Made-up pages: one good day, one day with a broken record, one empty day.
    pages = _pages(spark, [
        _page(1, GOOD_DAY),
        _page(2, {"near_earth_objects": {"2026-05-21": [{"id": "9", "name": "ok"}, {"name": "no id"}]}}, day=bad_day),
        _page(3, "{}", day=dt.date(2026, 5, 22)),
    ])
    root = f"{scratch}/raw"
    with pytest.raises(FailedDaysError) as err:
        ingest_days(pages, root)
    assert err.value.days == [bad_day]
    assert "2026-05-21" in str(err.value)
    landed = read_raw_days(spark, root)
    assert landed.select("feed_date").distinct().collect()[0].feed_date == DAY
    assert landed.count() == 6


def test_reingest_replaces_only_its_day(spark, scratch):
    root = f"{scratch}/raw"
    other = dt.date(2026, 5, 18)
    first = _pages(spark, [_page(1, GOOD_DAY), _page(2, {"near_earth_objects": {"2026-05-18": [{"id": "7", "name": "z"}]}}, day=other)])
    ingest_days(first, root)
    smaller = {"near_earth_objects": {"2026-05-19": [{"id": "1001", "name": "Alpha"}]}}
    ingest_days(_pages(spark, [_page(5, smaller)]), root)
    ingest_days(_pages(spark, [_page(6, "{}", day=other)]), root)
    counts = {r.feed_date: r["count"] for r in read_raw_days(spark, root).groupBy("feed_date").count().collect()}
    assert counts == {DAY: 1, other: 1}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_single_pass_records_agree_with_operators(spark, request, folder):
    path = request.getfixturevalue(folder)
    parsed = feed.parse_pages(feed_pages(spark, path))
    recs = feed.records(parsed)
    from tests.compare import same_multiset

    assert same_multiset(feed.status_of_records(recs), feed.day_status(parsed).select(
        "feed_date", "pages", "objects", "bad_records", "status"))
    flat = feed.flatten_objects(feed.explode_objects(parsed))
    valid = recs.where("pos is not null and reason is null").select(*flat.columns)
    assert same_multiset(valid, flat)
    bad = recs.where("reason is not null").select("page_id", "pos", "feed_date", "reason")
    assert same_multiset(bad, feed.invalid_records(parsed))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_element_count_mismatches_and_reasons_match_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    pages = feed_pages(spark, path)
    expected = set()
    for r in pages.collect():
        doc = feed_model.parse(r.body)
        if r.http_status != 200 or not isinstance(doc, dict):
            continue
        neo, declared = doc.get("near_earth_objects"), doc.get("element_count")
        if not isinstance(neo, dict) or declared is None:
            continue
        carried = sum(len(v) if isinstance(v, list) else 0 for v in neo.values())
        if carried != declared:
            expected.add((r.page_id, declared, carried))
    got = {(r.page_id, r.element_count, r.carried_objects) for r in feed_jobs.element_count_mismatches(spark, path).collect()}
    assert got == expected

    rows = [(r.page_id, r.feed_date, r.http_status, r.body) for r in pages.collect()]
    invalid, _, _ = feed_model.model(rows)
    counts = {}
    for page_id, _pos, day, reason in invalid:
        entry = counts.setdefault((day, reason), [0, set()])
        entry[0] += 1
        entry[1].add(page_id)
    got = {(r.feed_date, r.reason): (r.records, r.pages) for r in feed_jobs.invalid_by_reason(spark, path).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in counts.items()}


def test_repeated_keys_keep_the_last_value(spark):
    # Made-up page whose object repeats the "name" key.
    body = '{"near_earth_objects": {"2026-05-19": [{"id": "1", "name": "first", "name": "second"}]}}'
    pages = _pages(spark, [_page(1, body)])
    rows = feed.flatten_objects(feed.explode_objects(feed.parse_pages(pages))).collect()
    assert [r.name for r in rows] == ["second"]
    assert feed.invalid_records(feed.parse_pages(pages)).count() == 0


def test_numbers_with_a_type_suffix_are_not_numeric_text(spark):
    from perigee.functions import coerce_number

    # Made-up values: the first five are numbers, the rest are not.
    texts = ['" 1.5 "', "2", "-3e2", '".5"', '"1."', '"1d"', '"1f"', '"n/a"', '""', "null"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string").orderBy("i")
    got = [r[0] for r in rows.select(coerce_number(F.parse_json("x"))).collect()]
    assert got == [1.5, 2.0, -300.0, 0.5, 1.0, None, None, None, None, None]


def test_quarantine_keeps_each_body_once(spark, data_dir, scratch):
    from perigee.plans.ingest import quarantine, read_quarantine

    parsed = feed.parse_pages(feed_pages(spark, data_dir))
    root = f"{scratch}/q"
    quarantine(parsed, root)
    from tests.compare import same_multiset

    assert same_multiset(read_quarantine(spark, root), feed.invalid_records(parsed))
    bodies = spark.read.parquet(f"{root}/pages")
    assert bodies.count() == bodies.select("page_id").distinct().count()
    assert {r.page_id for r in bodies.collect()} == {r.page_id for r in read_quarantine(spark, root).collect()}


def test_counts_do_not_depend_on_ansi_mode(spark, odd_dir):
    pages = feed_pages(spark, odd_dir)
    rows = [(r.page_id, r.feed_date, r.http_status, r.body) for r in pages.collect()]
    _, _, days = feed_model.model(rows)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        parsed = feed.parse_pages(pages)
        status = {r.feed_date: (r.pages, r.objects, r.bad_records) for r in feed.day_status(parsed).collect()}
        summary = feed.page_summary(parsed).collect()
        firsts = feed.first_approaches(feed.explode_objects(parsed)).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert status == {d: (s["pages"], s["objects"], s["bad"]) for d, s in days.items()}
    assert all(r.day_objects is None or r.day_objects >= 0 for r in summary)
    assert all(r.n_approaches is None or r.n_approaches >= 0 for r in firsts)
