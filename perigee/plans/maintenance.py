"""Table maintenance: compaction of superseded versions and upserts into a current table.

Both rewrite whole month partitions. The new partitions are first written to
a staging folder and read back from there, so the rewrite never reads the
files it replaces, and the final write replaces only the months concerned
(dynamic partition overwrite). Neither is atomic across months: run them with
one writer and no concurrent reader of the months being replaced. A run that
stopped while it replaced months is finished from its complete staging folder
by the next one with the same ``staging_root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.fs import create_marker, path_exists
from perigee.operators.versions import latest_versions
from perigee.schemas import VERSIONED
from perigee.sources.versions import read_versions, replace_months


APPLIED = "_APPLIED"


def finish_replacement(spark: SparkSession, table_root: str, staging_root: str) -> bool:
    """Replace the months of a complete staging folder that may not all have reached the table.

    Returns whether there was such a folder. A staging folder is complete once its
    write has left ``_SUCCESS`` there, and done with once ``_APPLIED`` stands beside it.
    """
    if not path_exists(spark, f"{staging_root}/_SUCCESS") or path_exists(spark, f"{staging_root}/{APPLIED}"):
        return False
    replace_months(spark.read.schema(VERSIONED).parquet(staging_root), table_root)
    create_marker(spark, f"{staging_root}/{APPLIED}")
    return True


def _stage_and_replace(spark: SparkSession, rows: DataFrame, table_root: str, staging_root: str) -> None:
    # Replaces the whole folder whatever the session says: months and markers of an earlier use must go.
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("approach_month")
        .parquet(staging_root)
    )
    finish_replacement(spark, table_root, staging_root)


def compact_versions(spark: SparkSession, table_root: str, months, staging_root: str) -> None:
    """Keep only the current row of each key in the chosen month partitions.

    The current view is unchanged, since every version of a key sits in its
    approach date's month; compacting again changes nothing.
    """
    finish_replacement(spark, table_root, staging_root)
    months = sorted({int(m) for m in months})
    chosen = read_versions(spark, table_root).where(F.col("approach_month").isin(months))
    _stage_and_replace(spark, latest_versions(chosen), table_root, staging_root)


def months_of(batch: DataFrame) -> list[int]:
    """The month partitions a batch touches (at most one per month of history)."""
    return sorted(r["approach_month"] for r in batch.select("approach_month").distinct().collect())


def upsert_current(spark: SparkSession, current_root: str, batch: DataFrame, staging_root: str) -> list[int]:
    """Merge a batch into the current table at ``current_root``, rewriting only the months it touches.

    Per key the higher version wins (then the later feed day and the greater
    payload); keys absent from the batch keep their row. Returns the months
    rewritten.
    """
    finish_replacement(spark, current_root, staging_root)
    months = months_of(batch)
    if not months:
        return months
    existing = read_versions(spark, current_root).where(F.col("approach_month").isin(months))
    merged = latest_versions(existing.unionByName(batch.select(*existing.columns)))
    _stage_and_replace(spark, merged, current_root, staging_root)
    return months
