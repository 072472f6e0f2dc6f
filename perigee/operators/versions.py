"""Latest-version reads of the versioned table and the analyses built on them.

The current row of a key is chosen by one grouped ``max`` over a struct whose
leading fields are the tie-break chain (see ``perigee.functions.ordering``).
Spark plans it as a partial aggregation before the shuffle and a final one
after it, so repeated versions of a hot key collapse map-side. Filters on key
columns placed after the choice are pushed below it by the optimizer; filters
on other columns (the hazard flag) correctly stay above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.functions.dates import utc_timestamp
from perigee.functions.ordering import row_struct
from perigee.schemas import KEY


def latest_versions(df: DataFrame, keys=KEY, order=None) -> DataFrame:
    """One row per key: the greatest by ``order`` (default: version, feed day, payload).

    Exact repeats collapse to one row; the columns and their order are kept.
    """
    best, fields = row_struct(df, keys, order)
    chosen = df.groupBy(*keys).agg(F.max(best).alias("_best"))
    return chosen.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields]).select(*df.columns)


def current_as_of(df: DataFrame, moment) -> DataFrame:
    """The current view as it stood at ``moment``: only rows loaded by then take part."""
    return latest_versions(df.where(F.col("updated_at") <= utc_timestamp(moment)))


def keys_changed_since(df: DataFrame, moment) -> DataFrame:
    """Keys whose current row was loaded after ``moment``, with flag and distance before and after.

    Both the current row and the row current at ``moment`` come from one
    grouped aggregation, so the table is shuffled once.
    """
    best, fields = row_struct(df, KEY)
    loaded_by = F.col("updated_at") <= utc_timestamp(moment)
    per_key = df.groupBy(*KEY).agg(
        F.max(best).alias("now"),
        F.max(F.when(loaded_by, best)).alias("then"),
    )
    return per_key.where(F.col("now.updated_at") > utc_timestamp(moment)).select(
        *KEY,
        F.when(F.col("then").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
        F.col("then.is_potentially_hazardous").alias("prev_flag"),
        F.col("now.is_potentially_hazardous").alias("new_flag"),
        F.col("then.miss_distance_km").alias("prev_miss_km"),
        F.col("now.miss_distance_km").alias("new_miss_km"),
    )


def version_ties(df: DataFrame) -> DataFrame:
    """Keys whose highest ``_version`` is carried by two or more distinct rows.

    Three combining aggregations rather than one shuffle by key: grouping by
    the whole row first spreads a hot key's rows over tasks by their values,
    so no task ever holds all versions of one key.
    """
    distinct_rows = df.dropDuplicates()
    per_version = distinct_rows.groupBy(*KEY, "_version").agg(F.count(F.lit(1)).alias("variants"))
    top = per_version.groupBy(*KEY).agg(F.max(F.struct("_version", "variants")).alias("top"))
    return top.where(F.col("top.variants") >= 2).select(
        *KEY, F.col("top._version").alias("_version"), F.col("top.variants").alias("variants")
    )


def hazard_flag_changes(df: DataFrame) -> DataFrame:
    """Keys with a superseded row whose hazard flag differs from the current one.

    A row whose flag differs from the current row's necessarily differs from
    the current row, so it is enough that the key holds two flag values.
    """
    best, _ = row_struct(df, KEY)
    per_key = df.groupBy(*KEY).agg(
        F.max(best).alias("cur"),
        F.min("is_potentially_hazardous").alias("lo"),
        F.max("is_potentially_hazardous").alias("hi"),
    )
    return per_key.where(F.col("lo") != F.col("hi")).select(
        *KEY,
        F.when(F.col("cur.is_potentially_hazardous") == 0, F.lit("withdrawn"))
        .otherwise(F.lit("raised"))
        .alias("change"),
        F.col("cur._version").alias("current_version"),
    )


def key_version_history(df: DataFrame) -> DataFrame:
    """Per key: stored rows, distinct versions, load-time span and distinct feed days."""
    return df.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("_version").alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.count_distinct("feed_date").alias("feed_days"),
    )


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a table of current rows, key by key, by version.

    Keys absent from the batch keep their row; nothing is deleted. Merging the
    same batch twice gives the same table.
    """
    return latest_versions(current.unionByName(batch.select(*current.columns)))
