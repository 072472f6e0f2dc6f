"""Streams that feed and maintain the versioned table."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.fs import path_exists, remove_own_folder
from perigee.operators.batch import load_batch
from perigee.operators.versions import latest_versions
from perigee.plans.maintenance import upsert_current
from perigee.schemas import KEY, PAYLOAD, RAW, VERSIONED
from perigee.sources.versions import append_versions, read_versions

log = logging.getLogger(__name__)

STAMP_SCHEMA = "epoch long, version long, committed boolean"


def _start(stream: DataFrame, process, checkpoint: str, trigger: dict | None, output_mode: str = "append"):
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option(
        "checkpointLocation", f"{checkpoint}/stream"
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


class BatchStamps:
    """Load stamps of micro-batches, kept beside the stream checkpoint.

    Each batch gets a stamp later than every earlier one, even when two
    batches run within one second. A batch that is re-run after a failure
    reuses its stamp, and is skipped when it was committed. Only the last
    stamp and that of the batch at hand ever reach the driver.
    """

    NEW, PENDING, COMMITTED = "new", "pending", "committed"

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.path = f"{checkpoint}/stamps"

    def _last_and_own(self, epoch: int) -> tuple[int, int | None, bool]:
        """The latest stamp of all, and this batch's stamp and whether it was committed."""
        if not path_exists(self.spark, self.path):
            return 0, None, False
        own = F.col("epoch") == epoch
        last, version, committed = (
            self.spark.read.schema(STAMP_SCHEMA)
            .parquet(self.path)
            .agg(F.max("version"), F.max(F.when(own, F.col("version"))), F.bool_or(own & F.col("committed")))
            .first()
        )
        return last or 0, version, bool(committed)

    def stamp_for(self, epoch: int) -> tuple[int, str]:
        """The batch's stamp and whether it is new, pending from a failed run, or committed."""
        last, version, committed = self._last_and_own(epoch)
        if version is not None:
            return version, self.COMMITTED if committed else self.PENDING
        now = int(_dt.datetime.now(_dt.timezone.utc).timestamp())
        version = max(now, last + 1)
        self._write(epoch, version, False)
        return version, self.NEW

    def commit(self, epoch: int, version: int) -> None:
        self._write(epoch, version, True)

    def _write(self, epoch: int, version: int, committed: bool) -> None:
        rows = [(epoch, version, committed)]
        self.spark.createDataFrame(rows, STAMP_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def drop_superseded_days(spark: SparkSession, batch: DataFrame, table_root: str) -> DataFrame:
    """Drop batch rows that a row already stored for the same key outranks.

    Within one load the later feed day wins, then the greater payload. Raw
    files can arrive out of day order, and one day can span several files in
    different micro-batches; without this a row arriving late would win by its
    newer stamp alone. Rows that an interrupted run of the same batch stored
    are dropped too, so the batch can be loaded again. Only the months the batch
    touches are read, reduced to its keys and then to one best row per key.
    """
    if not path_exists(spark, table_root):
        return batch
    months = [r["approach_month"] for r in batch.select("approach_month").distinct().collect()]
    if not months:
        return batch
    order = ["feed_date", *PAYLOAD]
    stored = (
        read_versions(spark, table_root)
        .where(F.col("approach_month").isin(months))
        .join(batch.select(*KEY), KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.max(F.struct(*order)).alias("_stored"))
    )
    mine = F.struct(*[F.col(c) for c in order])
    kept = batch.join(stored, KEY, "left").where(F.col("_stored").isNull() | (mine > F.col("_stored")))
    return kept.drop("_stored")


def load_incremental(
    spark: SparkSession,
    raw_root: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 64,
    trigger: dict | None = None,
):
    """Load raw rows landed since the last run into the versioned table.

    Reads the raw landing zone as a file stream with the fixed raw schema;
    every micro-batch is loaded by the rules of a batch load and stamped with
    its own, strictly increasing load time. With the default ``availableNow``
    trigger the call returns once all available input is processed; a second
    run on the same checkpoint appends nothing.
    """
    stamps = BatchStamps(spark, checkpoint)

    def process(df: DataFrame, epoch: int) -> None:
        version, state = stamps.stamp_for(epoch)
        if state == BatchStamps.COMMITTED:
            return
        at = _dt.datetime.fromtimestamp(version, _dt.timezone.utc)
        # The cleaned micro-batch is read twice (its months, then the append); its size is
        # bounded by the files per trigger.
        cleaned = load_batch(df, at).persist()
        try:
            append_versions(drop_superseded_days(spark, cleaned, table_root), table_root)
        finally:
            cleaned.unpersist()
        stamps.commit(epoch, version)

    stream = spark.readStream.schema(RAW).option("maxFilesPerTrigger", max_files_per_trigger).parquet(raw_root)
    query = _start(stream, process, checkpoint, trigger)
    if trigger is None:
        query.awaitTermination()
    return query


def maintain_current_table(
    spark: SparkSession,
    versions_root: str,
    current_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 64,
    trigger: dict | None = None,
):
    """Keep a table of current rows up to date while versioned rows are appended.

    Each micro-batch is reduced to its best row per key and merged into the
    current table, rewriting only the months it touches. The merge is
    idempotent, so a batch replayed after a restart changes nothing; the
    result does not depend on arrival order or batch boundaries.
    """

    def process(df: DataFrame, epoch: int) -> None:
        # One row per key of the micro-batch; read for its months and for the merge.
        best = latest_versions(df).persist()
        try:
            if not path_exists(spark, current_root):
                append_versions(best, current_root)
                return
            staging = f"{checkpoint}/staging/epoch-{epoch}"
            upsert_current(spark, current_root, best, staging)
            remove_own_folder(spark, staging)
        finally:
            best.unpersist()

    stream = (
        spark.readStream.schema(VERSIONED).option("maxFilesPerTrigger", max_files_per_trigger).parquet(versions_root)
    )
    query = _start(stream, process, checkpoint, trigger)
    if trigger is None:
        query.awaitTermination()
    return query


def running_counts_by_day(
    spark: SparkSession,
    versions_root: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 64,
    trigger: dict | None = None,
):
    """Keep the number of current rows per approach date while versioned rows stream in.

    The state is the set of (date, id) pairs seen, deduplicated in the state
    store, and a count per date on top of it. After each micro-batch the full
    per-date table (one row per date) replaces ``out_root``.
    """

    def process(df: DataFrame, epoch: int) -> None:
        # A shuffle of one row per date: coalesced, a single task would count all state partitions and hold their memory.
        df.select("close_approach_date", F.col("count").alias("row_count")).repartition(1).write.mode(
            "overwrite"
        ).parquet(out_root)

    stream = (
        spark.readStream.schema(VERSIONED).option("maxFilesPerTrigger", max_files_per_trigger).parquet(versions_root)
    )
    counts = stream.dropDuplicates(["close_approach_date", "neo_id"]).groupBy("close_approach_date").count()
    query = _start(counts, process, checkpoint, trigger, output_mode="complete")
    if trigger is None:
        query.awaitTermination()
    return query
