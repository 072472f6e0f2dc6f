"""Sinks and sources: JDBC round trip and feed fetching through an injected transport."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from perigee.sources.feed_http import fetch_feed_days, saved_responses
from tests.compare import same_multiset


def test_fetch_calls_transport_once_per_day_and_keeps_failures(spark):
    def transport(day):
        # Made-up responses: one day errors, one times out, the rest answer.
        if day == "2026-05-02":
            return 503, '{"error": "unavailable"}', "HTTP 503"
        if day == "2026-05-03":
            return None, "", "TimeoutError: timed out"
        return 200, json.dumps({"near_earth_objects": {day: []}}), None

    days = spark.createDataFrame([(dt.date(2026, 5, d),) for d in (1, 2, 3, 4, 4)], "feed_date date")
    got = {r.feed_date.day: r for r in fetch_feed_days(days, transport, parallelism=3).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[2].http_status == 503 and got[3].http_status is None and got[3].error.startswith("Timeout")
    assert got[1].http_status == 200 and json.loads(got[1].body) == {"near_earth_objects": {"2026-05-01": []}}


def test_retries_stop_at_a_final_answer():
    from perigee.sources.feed_http import with_retries

    answers = iter([(503, "", "HTTP 503"), (None, "", "TimeoutError"), (200, "{}", None), (200, "late", None)])
    calls, sleeps = [], []

    def call(day):
        calls.append(day)
        return next(answers)

    assert with_retries(call, "2026-05-19", 3, 5.0, sleep=sleeps.append) == (200, "{}", None)
    assert len(calls) == 3 and sleeps == [5.0, 5.0]
    gave_up = with_retries(lambda d: (429, "", "HTTP 429"), "d", 2, 1.0, sleep=lambda s: None)
    assert gave_up[0] == 429


def test_day_file_layout_round_trip(spark, scratch, data_dir):
    from perigee.functions.dates import day_path
    from perigee.sources.raw import day_file, read_day_files
    from perigee.sources.tables import raw_approaches

    raw = raw_approaches(spark, data_dir).where("feed_date between '2025-01-01' and '2025-01-10'")
    root = f"{scratch}/layout"
    for row in raw.select("feed_date").distinct().collect():
        raw.where(F.col("feed_date") == row.feed_date).drop("feed_date").coalesce(1).write.parquet(
            f"{scratch}/tmp-{row.feed_date}")
        import glob
        import os
        import shutil

        part = glob.glob(f"{scratch}/tmp-{row.feed_date}/part-*.parquet")[0]
        target = day_file(root, row.feed_date)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        shutil.copy(part, target)
    got = read_day_files(spark, root, "2024-12-30", "2025-01-12")
    assert same_multiset(got, raw)
    path = spark.range(1).select(day_path(F.lit(dt.date(2025, 3, 4)), root).alias("p")).first().p
    assert path == day_file(root, "2025-03-04")


def test_saved_days_answer_with_their_one_response(spark, scratch):
    # Made-up responses: one on the first day, two on the second, none on the third.
    for name in ("day=2026-01-01/a", "day=2026-01-02/a", "day=2026-01-02/b", "day=2026-01-01/_SUCCESS"):
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write('{"a":\n1}\n')
    days = spark.sql("SELECT explode(sequence(DATE'2026-01-01', DATE'2026-01-03')) AS feed_date")
    for folder in (scratch, f"file://{scratch}"):
        got = {str(r.feed_date): (r.http_status, r.body, r.error) for r in saved_responses(days, folder).collect()}
        assert got == {
            "2026-01-01": (200, '{"a":\n1}\n', None),
            "2026-01-02": (None, None, "2 saved responses"),
            "2026-01-03": (404, None, "no saved response"),
        }
    with pytest.raises(AnalysisException):
        saved_responses(days, f"{scratch}/absent")
