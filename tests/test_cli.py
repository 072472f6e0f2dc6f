"""The command-line runner finds every job and runs one."""

from perigee.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    jobs = available_jobs()
    assert {"closest_hazardous_report", "current_view", "backfill_range", "ingest_all_days"} <= set(jobs)
    assert main(["list"]) == 0
    assert "closest_hazardous_report" in capsys.readouterr().out


def test_runs_a_job_to_an_output(spark, data_dir, scratch):
    out = f"{scratch}/top"
    assert main(["run", "closest_hazardous_top10", "--data-dir", data_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_daily_run_fetches_lands_loads_and_checks(spark, scratch, monkeypatch, capsys):
    import json

    import perigee.__main__ as cli
    from perigee.sources.versions import read_versions

    def transport(day):
        # Made-up feed: one object a day, and one day that answers with an error.
        if day == "2026-05-21":
            return 503, "busy", "HTTP 503"
        obj = {"id": "42", "name": "Made-up", "close_approach_data": [{"close_approach_date": day}]}
        return 200, json.dumps({"element_count": 1, "near_earth_objects": {day: [obj]}}), None

    monkeypatch.setattr(cli, "http_transport", lambda url, key: transport)
    monkeypatch.setenv("FEED_API_KEY", "made-up")
    run = ["daily", "--url", "https://feed.example", "--root", scratch, "--start"]
    assert cli.main([*run, "2026-05-19"]) == 0
    assert "loaded 1 day(s)" in capsys.readouterr().out
    assert read_versions(spark, f"{scratch}/approach_versions").count() == 1
    assert cli.main([*run, "2026-05-21"]) == 1
    assert "2026-05-21" in capsys.readouterr().err
