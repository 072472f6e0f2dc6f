"""How long feed responses take to reach the warehouse, while requests and loads both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.operators.feed import parse_pages, with_page_counts
from perigee.schemas import FEED_FETCHES, KEY, VERSIONED

RESPONSES = "fetch_id long, feed_date date, fetched_at timestamp"
LOADS = "neo_id string, close_approach_date date, feed_date date, updated_at timestamp"


def follow_lag(
    spark: SparkSession,
    log_root: str,
    versions_root: str,
    root: str,
    max_files_per_trigger: int = 64,
    trigger: dict | None = None,
) -> list:
    """Follow the request log and the versioned table, and keep their sound responses and loaded keys under ``root``.

    The two streams go on by themselves. Neither waits for the other or drops what comes late, since ``response_lags`` joins what
    both have stored by then; so the order of arrival changes nothing, and no state has to be held. The
    file sinks store every row once, also after a restart.
    """

    def follow(source: str, schema, keep, name: str):
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
        writer = keep(rows).writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoints/{name}")
        return writer.trigger(**(trigger or {"availableNow": True})).start(f"{root}/{name}")

    def sound(requests: DataFrame) -> DataFrame:
        judged = with_page_counts(parse_pages(requests)).where("n_bad = 0 AND n_objects > 0")
        return judged.select("fetch_id", "feed_date", "fetched_at")

    queries = [
        follow(log_root, FEED_FETCHES, sound, "responses"),
        follow(versions_root, VERSIONED, lambda rows: rows.select(*KEY, "feed_date", "updated_at"), "loads"),
    ]
    if trigger is None:
        for query in queries:
            query.awaitTermination()
    return queries


def response_lags(spark: SparkSession, root: str, hours: int = 3) -> DataFrame:
    """Every sound response stored so far, with the first load of its feed day within ``hours``.

    A response not loaded in time, or not yet, has no ``loaded_at`` and ``lag_seconds`` and 0 ``keys_loaded``.
    """
    responses = spark.read.schema(RESPONSES).parquet(f"{root}/responses").distinct()
    loads = spark.read.schema(LOADS).parquet(f"{root}/loads")
    # A row per load: a day has few, however many rows each brought.
    keys = loads.distinct().groupBy("feed_date", F.col("updated_at").alias("loaded_at")).agg(F.count("*").alias("keys_loaded"))
    in_time = F.col("loaded_at").between(F.col("fetched_at"), F.col("fetched_at") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    first = (
        responses.join(keys, "feed_date")
        .where(in_time)
        .groupBy("fetch_id")
        .agg(F.min(F.struct("loaded_at", "keys_loaded")).alias("load"))
    )
    return responses.join(first, "fetch_id", "left").select(
        "fetch_id",
        "feed_date",
        "fetched_at",
        "load.loaded_at",
        (F.unix_seconds("load.loaded_at") - F.unix_seconds("fetched_at")).alias("lag_seconds"),
        F.coalesce("load.keys_loaded", F.lit(0)).alias("keys_loaded"),
    )
