"""Alerts for feed days without a usable response by their deadline, while the request log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.fs import path_exists
from perigee.functions.dates import day_start_seconds
from perigee.operators.feed import parse_pages, with_page_counts
from perigee.operators.quality import day_range
from perigee.schemas import FEED_FETCHES
from perigee.streaming.loads import _start

ALERTS = "feed_date date, requests long, answered_at timestamp, withdrawn boolean, epoch long"


def deadline(day, hours: int):
    """The moment ``hours`` after the end of ``day``, UTC."""
    return F.timestamp_seconds(day_start_seconds(day, 1) + hours * 3600)


def answers_by_day(requests: DataFrame, hours: int = 7) -> DataFrame:
    """Per feed day its requests and answers up to the deadline, and its first answer after that.

    A response answers its day if no record in it is broken, also if it lists no object.
    """
    judged = with_page_counts(parse_pages(requests)).select("feed_date", "fetched_at", (F.col("n_bad") == 0).alias("answers"))
    in_time = F.col("fetched_at") <= deadline(F.col("feed_date"), hours)
    return judged.groupBy("feed_date").agg(
        F.count(F.when(in_time, True)).alias("requests"),
        F.count(F.when(in_time & F.col("answers"), True)).alias("in_time"),
        F.min(F.when(~in_time & F.col("answers"), F.col("fetched_at"))).alias("answered_at"),
        F.max("fetched_at").alias("latest"),
    )


def read_alert_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(root)


def read_alerts(spark: SparkSession, root: str, hours: int = 7) -> DataFrame:
    """The alerts as they stand: ``feed_date``, ``requests`` by the deadline, ``answered_at`` and ``hours_late``."""
    last = read_alert_log(spark, root).groupBy("feed_date").agg(F.max_by(F.struct("requests", "answered_at", "withdrawn"), "epoch").alias("last"))
    late = F.unix_micros("answered_at") - F.unix_micros(deadline(F.col("feed_date"), hours))
    return last.select("feed_date", "last.*").where("NOT withdrawn").select(
        "feed_date", "requests", "answered_at", (late / 3_600_000_000).alias("hours_late")
    )


def watch_deadlines(
    spark: SparkSession,
    log_root: str,
    alerts_root: str,
    checkpoint: str,
    start,
    end,
    hours: int = 7,
    max_files_per_trigger: int = 64,
    trigger: dict | None = None,
):
    """Follow the request log and raise an alert for each day of a range that isn't answered by its deadline.

    A deadline has passed once the log holds a later request. Alerts are appended to the log at ``alerts_root``: one when a day
    is found overdue, another when it is answered or its requests turn out otherwise, since the log can arrive in any
    order. The state is a row for each day. Each micro-batch writes its own folder, so that one done again after a restart
    neither loses nor repeats an alert.
    """

    def process(days: DataFrame, epoch: int) -> None:
        days = days.persist()
        try:
            latest = days.agg(F.max("latest")).first()[0]
            now = day_range(spark, start, end, "feed_date").join(days, "feed_date", "left").where(
                deadline(F.col("feed_date"), hours) <= F.lit(latest)
            )
            found = now.select(
                "feed_date",
                F.coalesce("requests", F.lit(0)).alias("requests"),
                "answered_at",
                (F.coalesce("in_time", F.lit(0)) > 0).alias("withdrawn"),
            )
            same = F.struct("requests", "answered_at", "withdrawn")
            if path_exists(spark, alerts_root):
                earlier = read_alert_log(spark, alerts_root).where(F.col("epoch") < epoch)
                known = earlier.groupBy("feed_date").agg(F.max_by(same, "epoch").alias("known"))
                found = found.join(known, "feed_date", "left").where(
                    (F.col("known").isNull() & ~F.col("withdrawn")) | (F.col("known").isNotNull() & ~same.eqNullSafe(F.col("known")))
                )
            else:
                found = found.where("NOT withdrawn")
            # Only the new alerts, a row per day at most, meet in one task.
            found.select("feed_date", "requests", "answered_at", "withdrawn").repartition(1).write.mode("overwrite").parquet(
                f"{alerts_root}/epoch={epoch}"
            )
        finally:
            days.unpersist()

    log = spark.readStream.schema(FEED_FETCHES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(log_root)
    query = _start(answers_by_day(log, hours), process, checkpoint, trigger, output_mode="complete")
    if trigger is None:
        query.awaitTermination()
    return query
