"""The daily job over logged responses, and what the feed lists beside the landed rows, against plain Python."""

import datetime as dt
import re

import pytest

from perigee.jobs import feed as jobs
from perigee.plans.runs import FailedRunsError, run_requests
from perigee.schemas import PAYLOAD
from perigee.sources.raw import read_raw_days
from perigee.sources.tables import feed_fetches, feed_pages
from tests import feed_model


def valid_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def rank(row):
    return tuple((row[c] is not None, row[c]) if row[c] is not None else (False, 0) for c in PAYLOAD)


def sound_responses(spark, path):
    """(fetched_at, fetch_id, feed_date, flattened rows) of every sound response, in turn."""
    found = []
    for r in sorted(feed_fetches(spark, path).collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        bad, rows, _ = feed_model.model([(r.fetch_id, r.feed_date, r.http_status, r.body)])
        if rows and not bad:
            found.append((r.fetched_at, r.fetch_id, r.feed_date, rows))
    return found


def keys(rows):
    return {(r["neo_id"], valid_date(r["close_approach_date"])) for r in rows if r["neo_id"] is not None and valid_date(r["close_approach_date"])}


def test_request_log_equals_one_load_after_another(spark, data_dir, scratch):
    responses = sound_responses(spark, data_dir)
    current, standing = {}, {}
    for at, _, day, rows in responses:
        standing[day] = rows
        for row in rows:
            key = (row["neo_id"], valid_date(row["close_approach_date"]))
            if None not in key:
                best = (at.replace(microsecond=0), day, rank(row), tuple(row[c] for c in PAYLOAD))
                current[key] = max(current.get(key, best), best, key=lambda x: x[:3])
    got = {
        (r.neo_id, r.close_approach_date): (r.updated_at, r.feed_date, tuple(r[c] for c in PAYLOAD))
        for r in jobs.run_request_log(spark, data_dir, work=scratch).collect()
    }
    assert got == {k: (v[0], v[1], v[3]) for k, v in current.items()}
    raw = read_raw_days(spark, f"{scratch}/raw").groupBy("feed_date").count().collect()
    assert {r.feed_date: r["count"] for r in raw} == {day: len(rows) for day, rows in standing.items()}

    listed = set().union(*(keys(rows) for rows in standing.values()))
    expected = {}
    for key, (at, day, *_) in current.items():
        if key not in listed:
            own = [(t, i, key in keys(rows)) for t, i, d, rows in responses if d == day]
            last = max((t, i) for t, i, has in own if has)
            expected[key] = (at, min((t, i) for t, i, _ in own if (t, i) > last)[0])
    gone = {(r.neo_id, r.close_approach_date): (r.last_listed_at, r.dropped_at) for r in jobs.withdrawn(spark, data_dir).collect()}
    assert gone == expected and gone


def test_one_day_runs_alone_and_failed_runs_are_named(spark, data_dir, scratch):
    fetches = feed_fetches(spark, data_dir)
    day = sound_responses(spark, data_dir)[0][2]
    run_requests(spark, fetches, f"{scratch}/raw", f"{scratch}/t", day, day, min_rows=0, strict=False)
    assert [r[0] for r in read_raw_days(spark, f"{scratch}/raw").select("feed_date").distinct().collect()] == [day]
    # A made-up run whose only response is an error.
    failed = spark.createDataFrame([(1, 77, 1, day, dt.datetime(2026, 1, 1), 503, "busy")], fetches.schema)
    with pytest.raises(FailedRunsError, match=f"run 77: every response for {day} failed"):
        run_requests(spark, failed, f"{scratch}/raw", f"{scratch}/t")


def test_discarded_approaches(spark, data_dir):
    pages = [(r.page_id, r.feed_date, r.http_status, r.body) for r in feed_pages(spark, data_dir).collect()]
    _, rows, days = feed_model.model(pages)
    landed = keys(r for r in rows if not days[r["feed_date"]]["bad"])
    expected = {}
    for _, day, _, body in pages:
        if not days[day]["bad"]:
            for obj in feed_model.day_objects(feed_model.parse(body), day.isoformat()) or []:
                for other in (obj.get("close_approach_data") or [])[1:]:
                    key = (feed_model._text(obj["id"]), valid_date(other.get("close_approach_date")))
                    if None not in key and key not in landed:
                        count, first = expected.get(key, (0, day))
                        expected[key] = (count + 1, min(first, day))
    got = {(r.neo_id, r.close_approach_date): (r.listings, r.first_feed_date) for r in jobs.discarded_approaches(spark, data_dir).collect()}
    assert got == expected and got
