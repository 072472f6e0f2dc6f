"""Command line: list the jobs, or run one over a data folder.

    python -m perigee list
    python -m perigee run closest_hazardous_report --data-dir /data --param start=2025-05-19 --show 20
    python -m perigee run current_view --data-dir /data --output /out/current --format parquet
    FEED_API_KEY=... python -m perigee daily --url https://feed.example/v1/feed --root /warehouse --start 2026-05-19

Every job of ``perigee.jobs`` takes a session and a data folder; ``--param``
sets its other keyword arguments (text values, as the job accepts them).
``daily`` fetches, lands, loads and checks one feed day, or every day to ``--end``;
run again, it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from perigee.jobs import feed, history, raw, reports, warehouse
from perigee.plans.backfill import backfill_from_feed
from perigee.plans.ingest import FailedDaysError
from perigee.sources.feed_http import http_transport

MODULES = (raw, feed, reports, history, warehouse)


def available_jobs() -> dict:
    """Public functions of the job modules whose first parameters are (spark, data_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.isdigit() and key in {"min_rows", "max_chunks", "chunk_days"} else value
    return out


def run_daily(args) -> int:
    """Fetch, land, load and check the days asked for; 1 if a day failed or holds too few rows."""
    from perigee.session import build_session

    end = args.end or args.start
    state = f"{args.root}/state/{args.start}_{end}"
    spark = build_session(app_name="perigee-daily", master=args.master)
    transport = http_transport(args.url, os.environ["FEED_API_KEY"])
    try:
        result = backfill_from_feed(
            spark, transport, args.start, end, f"{args.root}/raw", f"{args.root}/approach_versions", state
        )
    except FailedDaysError as failure:
        print(failure, file=sys.stderr)
        return 1
    for message in result.check_failures:
        print(message, file=sys.stderr)
    print(f"loaded {len(result.loaded)} day(s), {len(result.empty)} without objects")
    return int(bool(result.check_failures))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="perigee")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--param", action="append", default=[], help="key=value keyword argument")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    daily = sub.add_parser("daily", help="fetch, land, load and check feed days")
    daily.add_argument("--url", required=True)
    daily.add_argument("--root", required=True, help="folder of the raw days, the versioned table and the state")
    daily.add_argument("--start", required=True, help="feed day, yyyy-MM-dd")
    daily.add_argument("--end", help="last feed day (default: the first)")
    daily.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "daily":
        return run_daily(args)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m perigee list`", file=sys.stderr)
        return 2
    from perigee.session import build_session

    spark = build_session(app_name=f"perigee-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir, **_params(args.param))
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    try:
        raise SystemExit(main())
    except BrokenPipeError:
        # The reader closed the pipe (e.g. `| head`); nothing left to print.
        sys.stderr.close()
        raise SystemExit(0)
