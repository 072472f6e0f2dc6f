"""Reports over the current view.

Each report takes the current rows (``latest_versions`` of the versioned
table) so that filters see only the row each key holds now: a key whose flag
was withdrawn by a later version never shows in its old, hazardous state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.functions.dates import as_date

HAZARD_COLUMNS = ["name", "diameter_max_km", "miss_distance_km", "relative_velocity_kmh"]


def utc_today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def _between(df: DataFrame, start, end) -> DataFrame:
    end = utc_today() if end is None else end
    return df.where(F.col("close_approach_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def approaches_on(current: DataFrame, day=None) -> DataFrame:
    """All columns of the current approaches on ``day`` (today in UTC by default)."""
    day = utc_today() if day is None else day
    return current.where(F.col("close_approach_date") == F.lit(as_date(day)))


def hazardous_between(current: DataFrame, start, end=None) -> DataFrame:
    """Current hazardous approaches of an inclusive date range, with size, distance and speed."""
    kept = _between(current, start, end).where(F.col("is_potentially_hazardous") == 1)
    return kept.select("neo_id", "close_approach_date", *HAZARD_COLUMNS)


def closest_hazardous(current: DataFrame, start, end=None) -> DataFrame:
    """The flagship report: hazardous approaches of a period, nearest miss first.

    A missing distance was landed as 0.0, so such rows come first.
    """
    return hazardous_between(current, start, end).orderBy(F.asc_nulls_last("miss_distance_km")).select(
        *HAZARD_COLUMNS
    )


def closest_hazardous_top(current: DataFrame, start, end=None, n: int = 10) -> DataFrame:
    """The ``n`` nearest current hazardous approaches, ranked 1 to ``n``.

    Planned as a per-partition top-``n`` followed by one merge of at most
    ``n`` rows per partition; the rank is numbered over those ``n`` rows only.
    """
    order = [F.asc_nulls_last("miss_distance_km"), F.asc("neo_id"), F.asc("close_approach_date")]
    top = hazardous_between(current, start, end).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "neo_id", "close_approach_date", *HAZARD_COLUMNS)


def closest_approach_per_day(current: DataFrame, start, end=None) -> DataFrame:
    """Per approach date, the current approach with the smallest miss distance (ties: smaller id)."""
    best = F.min(F.struct("miss_distance_km", "neo_id", "name", "is_potentially_hazardous"))
    per_day = _between(current, start, end).groupBy("close_approach_date").agg(best.alias("b"))
    return per_day.select(
        "close_approach_date",
        F.col("b.neo_id").alias("neo_id"),
        F.col("b.name").alias("name"),
        F.col("b.miss_distance_km").alias("miss_distance_km"),
        F.col("b.is_potentially_hazardous").alias("is_potentially_hazardous"),
    )


def count_by_day(versions: DataFrame, start=None, end=None) -> DataFrame:
    """Current rows per approach date.

    Each key has exactly one current row, so the count is the number of
    distinct ids on the date; no version needs resolving. Superseded versions
    and repeats collapse in the partial aggregation before the shuffle.
    """
    df = versions
    if start is not None or end is not None:
        df = _between(df, start, end)
    per_key = df.select("close_approach_date", "neo_id").distinct()
    return per_key.groupBy("close_approach_date").agg(F.count(F.lit(1)).alias("row_count"))


# Upper bounds (km, exclusive) of the estimated maximum diameter classes, smallest first;
# 0.14 km is the size from which an object can count as potentially hazardous.
SIZE_CLASSES = [("under_140m", 0.14), ("140m_to_1km", 1.0), ("over_1km", None)]


def size_class(diameter: Column) -> Column:
    """The size class of an estimated maximum diameter in km; 0 stands for one the feed didn't give."""
    expr = F.when(F.coalesce(diameter, F.lit(0.0)) == 0, F.lit("unknown"))
    for label, bound in SIZE_CLASSES:
        if bound is None:
            expr = expr.otherwise(F.lit(label))
        else:
            expr = expr.when(diameter < bound, F.lit(label))
    return expr


def hazardous_by_size(current: DataFrame) -> DataFrame:
    """Per month and size class: current hazardous approaches and the closest of them."""
    hazardous = current.where(F.col("is_potentially_hazardous") == 1)
    return hazardous.groupBy("approach_month", size_class(F.col("diameter_max_km")).alias("size_class")).agg(
        F.count(F.lit(1)).alias("approaches"), F.min("miss_distance_km").alias("closest_miss_km")
    )


def approach_returns(current: DataFrame) -> DataFrame:
    """Each current approach with the object's previous one at the same body.

    ``days_since`` and ``miss_change_km`` (negative: it came closer) are NULL for the first.
    An object has one current row a date, so its window holds at most a row per date.
    """
    history = Window.partitionBy("neo_id", "orbiting_body").orderBy("close_approach_date")
    previous = F.lag("close_approach_date").over(history)
    return current.select(
        "neo_id",
        "close_approach_date",
        "orbiting_body",
        "miss_distance_km",
        previous.alias("previous_date"),
        F.date_diff("close_approach_date", previous).alias("days_since"),
        (F.col("miss_distance_km") - F.lag("miss_distance_km").over(history)).alias("miss_change_km"),
    )


def count_by_month(current: DataFrame) -> DataFrame:
    """Per month partition: current approaches, current hazardous approaches, distinct objects."""
    return current.groupBy("approach_month").agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count(F.when(F.col("is_potentially_hazardous") == 1, True)).alias("hazardous_rows"),
        F.count_distinct("neo_id").alias("objects"),
    )


def object_summary(current: DataFrame) -> DataFrame:
    """Per object: approaches, hazardous approaches, closest miss, first and last dates."""
    return current.groupBy("neo_id").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count(F.when(F.col("is_potentially_hazardous") == 1, True)).alias("hazardous_approaches"),
        F.min("miss_distance_km").alias("closest_miss_km"),
        F.min("close_approach_date").alias("first_date"),
        F.max("close_approach_date").alias("last_date"),
    )


def count_by_orbiting_body(current: DataFrame) -> DataFrame:
    """Current approaches per month and orbiting body; NULL forms its own group."""
    return current.groupBy("approach_month", "orbiting_body").agg(F.count(F.lit(1)).alias("approaches"))


def approx_objects_by_month(versions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct objects per month, from a HyperLogLog++ sketch.

    Every key with a row has a current row, so this needs no version
    resolution: a single aggregation whose partial sketches merge after the
    shuffle. ``relative_sd`` 0.01 keeps estimates well within 5%.
    """
    return versions.groupBy("approach_month").agg(
        F.approx_count_distinct("neo_id", rsd=relative_sd).cast("double").alias("objects")
    )


def miss_distance_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month, approximate 50th, 90th and 99th percentiles of current miss distances.

    ``percentile_approx`` keeps a mergeable sketch per month; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the month's rows.
    """
    q = F.percentile_approx("miss_distance_km", [0.5, 0.9, 0.99], accuracy).alias("q")
    return current.groupBy("approach_month").agg(q).select(
        "approach_month",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
