"""Fetching the daily feed: one request per day, many days in parallel.

The days to fetch are rows of a DataFrame; Spark spreads them over tasks and
each task calls the transport for its days, so a backfill of years fetches in
parallel while every single request keeps its timeout. A day whose request
fails (HTTP error, timeout, connection error) gets a page with that status and
no body, which ingest then fails as a whole day.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a fetched page: those of the page table, plus the error text of a failed request.
FETCHED_SCHEMA = "feed_date date, fetched_at timestamp, http_status int, body string, error string"

Transport = Callable[[str], tuple[int | None, str, str | None]]


RETRYABLE = {429, 500, 502, 503, 504}


def http_transport(
    url: str, api_key: str, timeout: float = 30.0, retries: int = 3, retry_delay: float = 300.0
) -> Transport:
    """GET ``url?start_date=day&end_date=day&api_key=...``, returning (status, body, error).

    Rate limits, server errors, timeouts and connection errors are retried up
    to ``retries`` times, ``retry_delay`` seconds apart; the last answer is kept.
    """

    def once(day: str):
        query = urllib.parse.urlencode({"start_date": day, "end_date": day, "api_key": api_key})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), f"HTTP {exc.code}"
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as exc:  # also timeouts and cut-off bodies
            return None, "", f"{type(exc).__name__}: {exc}"

    def fetch(day: str):
        return with_retries(once, day, retries, retry_delay)

    return fetch


def with_retries(call: Transport, day: str, retries: int, delay: float, sleep=time.sleep):
    """Call ``call(day)`` until it answers with a non-retryable status or retries run out."""
    answer = call(day)
    for _ in range(retries):
        status = answer[0]
        if status is not None and status not in RETRYABLE:
            break
        sleep(delay)
        answer = call(day)
    return answer


def saved_responses(days: DataFrame, folder: str) -> DataFrame:
    """One page per row of ``days``, like ``fetch_feed_days``, from responses saved as ``folder/day=yyyy-MM-dd/*``.

    Spark reads the folder, so it can be on any file system that Spark knows; one that
    can't be read is an error. A day without a saved response has status 404. A day with several
    has no status or body, since nothing says which of them holds.
    """
    saved = days.sparkSession.read.schema("value string, day string").text(folder, wholetext=True)
    found = saved.groupBy(F.to_date("day").alias("feed_date")).agg(
        F.count("*").alias("n"), F.max("_metadata.file_modification_time").alias("fetched_at"), F.first("value").alias("body")
    )
    one = F.col("n") == 1
    return days.select("feed_date").distinct().join(found, "feed_date", "left").select(
        "feed_date",
        "fetched_at",
        F.when(one, 200).when(F.col("n").isNull(), 404).alias("http_status"),
        F.when(one, F.col("body")).alias("body"),
        F.when(F.col("n").isNull(), "no saved response").when(~one, F.concat("n", F.lit(" saved responses"))).alias("error"),
    )


def fetch_feed_days(days: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """One fetched page per row of ``days`` (a ``feed_date`` column).

    ``parallelism`` sets the number of fetching tasks (by default the
    session's shuffle partitions); it bounds the concurrent requests.
    """
    import pandas as pd

    def fetch_batches(batches):
        for pdf in batches:
            rows = []
            for day in pdf["feed_date"]:
                text = day.isoformat() if hasattr(day, "isoformat") else str(day)[:10]
                status, body, error = transport(text)
                rows.append((day, _dt.datetime.now(_dt.timezone.utc), status, body, error))
            yield pd.DataFrame(rows, columns=["feed_date", "fetched_at", "http_status", "body", "error"]).astype(
                {"http_status": "Int32"}
            )

    n = parallelism or int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = days.select("feed_date").distinct().repartition(n, "feed_date")
    return spread.mapInPandas(fetch_batches, FETCHED_SCHEMA).withColumn("fetched_at", F.col("fetched_at"))
