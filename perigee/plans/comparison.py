"""Two copies of the versioned table compared by digests, and the wrong one repaired."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.schemas import KEY, VERSIONED_COLUMNS
from perigee.sources.versions import read_versions, replace_months

log = logging.getLogger(__name__)


class CopyError(RuntimeError):
    """Raised when a copy still differs from its original after the repair."""


def _digest() -> list[Column]:
    """The number of rows and two sums of their hashes: equal for equal collections of rows, in any order."""
    # Hashes skip nulls, so their places are hashed too.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in VERSIONED_COLUMNS))
    hashes = (F.xxhash64(F.lit(seed), *VERSIONED_COLUMNS, nulls).cast("decimal(38,0)") for seed in (1, 2))
    return [F.count("*").alias("n"), *(F.sum(h).alias(f"sum{i}") for i, h in enumerate(hashes))]


def _differing(original: DataFrame, copy: DataFrame, part: str) -> list:
    """The values of ``part`` whose rows differ between the tables."""
    ours, theirs = (table.groupBy(part).agg(F.struct(*_digest()).alias("digest")) for table in (original, copy))
    both = ours.alias("a").join(theirs.alias("b"), part, "full").where("NOT (a.digest <=> b.digest)")
    return sorted(r[0] for r in both.select(part).collect())


def differing_keys(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Keys whose rows differ, with the original's rows that the copy lacks and the copy's that the original lacks.

    Rows are compared by all columns, repeats counted. Digests are compared by month first and by date within the
    months that differ; only the dates that still differ are compared row by row.
    """
    months = _differing(original, copy, "approach_month")
    original, copy = (t.where(F.col("approach_month").isin(months)) for t in (original, copy))
    dates = _differing(original, copy, "close_approach_date")
    sides = [
        t.where(F.col("close_approach_date").isin(dates)).select(*VERSIONED_COLUMNS, F.lit(sign).alias("sign"))
        for t, sign in ((original, 1), (copy, -1))
    ]
    surplus = sides[0].union(sides[1]).groupBy(*VERSIONED_COLUMNS).agg(F.sum("sign").alias("surplus")).where("surplus <> 0")
    return surplus.groupBy(*KEY).agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("extra_rows")
    )


def repair_copy(spark: SparkSession, original: DataFrame, copy_root: str) -> list[int]:
    """Replace the months of the copy at ``copy_root`` that differ from the original, and no others; returns them.

    Raises ``CopyError`` if anything still differs afterwards.
    """
    months = _differing(original, read_versions(spark, copy_root), "approach_month")
    if months:
        replace_months(original.where(F.col("approach_month").isin(months)), copy_root)
    left = _differing(original, read_versions(spark, copy_root), "approach_month")
    if left:
        raise CopyError(f"{copy_root} still differs from its original in {left}")
    log.info("repaired %d month(s) of %s", len(months), copy_root)
    return months
