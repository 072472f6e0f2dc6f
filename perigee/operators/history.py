"""What was known when: the states of each object, and how loads changed the months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perigee.functions.dates import month_key
from perigee.functions.ordering import row_struct
from perigee.schemas import KEY

STATE = ["name", "diameter_min_km", "diameter_max_km", "is_potentially_hazardous"]


def object_history(versions: DataFrame) -> DataFrame:
    """The successive states of each object with their periods of validity, by ``_version``.

    At a version the state is that of the row with the latest approach date, then with the greatest values.
    ``to_version`` is null for the state that still holds. An object has one row a version before its
    history is put in order, so even a hot one has no more than there were loads.
    """
    latest = F.max(F.struct("close_approach_date", *STATE)).alias("latest")
    states = versions.groupBy("neo_id", "_version").agg(latest).select("neo_id", "_version", F.struct(*(f"latest.{c}" for c in STATE)).alias("state"))
    in_order = Window.partitionBy("neo_id").orderBy("_version")
    before = F.lag("state").over(in_order)
    changes = states.withColumn("same", before.eqNullSafe(F.col("state"))).where("NOT same")
    return changes.select(
        "neo_id",
        F.col("_version").alias("from_version"),
        F.lead("_version").over(in_order).alias("to_version"),
        *(f"state.{c}" for c in STATE),
    )


def monthly_restatements(versions: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Per load date and approach month what the loads of that date changed in the current view.

    ``load_date`` is the UTC date of ``updated_at``. Rows are given for a month where a key is new or has
    another row than a date earlier: ``added`` and ``replaced`` keys, the change in hazardous ones, and the month's
    ``current_rows`` and ``hazardous_rows`` by then. With ``since`` only the dates from then on are given;
    all loads before count as one.
    """
    best, _ = row_struct(versions, KEY)
    load_date = F.to_date("updated_at")
    if since:
        load_date = F.greatest(load_date, F.lit(since - dt.timedelta(days=1)))
    per_date = versions.groupBy(*KEY, load_date.alias("load_date")).agg(F.max(best).alias("best"))
    by_key = Window.partitionBy(*KEY).orderBy("load_date")
    views = per_date.withColumn("now", F.max("best").over(by_key)).withColumn("then", F.lag("now").over(by_key))
    changed = views.where("NOT (now <=> then)")
    hazardous = [F.coalesce((F.col(f"{view}.is_potentially_hazardous") == 1).cast("long"), F.lit(0)) for view in ("now", "then")]
    monthly = changed.groupBy("load_date", month_key(F.col("close_approach_date")).alias("approach_month")).agg(
        F.count(F.when(F.col("then").isNull(), True)).alias("added"),
        F.count("then").alias("replaced"),
        F.sum(hazardous[0] - hazardous[1]).alias("hazardous_change"),
    )
    so_far = Window.partitionBy("approach_month").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    report = monthly.withColumn("current_rows", F.sum("added").over(so_far)).withColumn(
        "hazardous_rows", F.sum("hazardous_change").over(so_far)
    )
    return report.where(F.col("load_date") >= F.lit(since)) if since else report


def headline_changes(versions: DataFrame, start, end, size: int = 10) -> DataFrame:
    """When an approach entered or left the list of the ``size`` closest hazardous ones of a period, date by date.

    A key's row holds from the date of the load that made it current to the next such date. Of the rows that
    hold through a whole month of loads only the ``size`` closest can be on a list in it; with these, and those that come or go
    in the month, the lists of its dates are made. So the work grows with the changes, not with dates times approaches.
    """
    best, _ = row_struct(versions, KEY)
    day = F.to_date("updated_at")
    first, last = versions.agg(F.min(day), F.max(day)).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    in_period = versions.where(F.col("close_approach_date").between(F.lit(start), F.lit(end)))
    by_key = Window.partitionBy(*KEY).orderBy("since")
    views = in_period.groupBy(*KEY, day.alias("since")).agg(F.max(best).alias("best")).withColumn("now", F.max("best").over(by_key))
    held = (
        views.withColumn("until", F.coalesce(F.date_sub(F.lead("since").over(by_key), 1), F.lit(last)))
        .where("now.is_potentially_hazardous = 1")
        .select(*KEY, "since", "until", F.col("now.miss_distance_km").alias("distance"))
    )
    months = F.explode(F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    by_month = held.select("*", months).withColumn("whole", (F.col("since") <= F.col("month")) & (F.col("until") >= F.last_day("month")))
    closeness = [F.col("distance").asc_nulls_last(), "neo_id", "close_approach_date"]
    place = F.row_number().over(Window.partitionBy("month", "whole").orderBy(*closeness))
    lasting = by_month.where("whole").withColumn("place", place).where(F.col("place") <= size).drop("place")
    dates = F.explode(F.sequence(F.greatest("since", "month"), F.least("until", F.last_day("month")))).alias("date")
    listed = (
        lasting.union(by_month.where("NOT whole"))
        .select(*KEY, "distance", dates)
        .withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*closeness)))
        .where(F.col("rank") <= size)
    )
    by_date = Window.partitionBy(*KEY).orderBy("date")
    placed = listed.select(
        *KEY,
        "date",
        "rank",
        F.lag("date").over(by_date).eqNullSafe(F.date_sub("date", 1)).alias("was_on"),
        F.lead("date").over(by_date).eqNullSafe(F.date_add("date", 1)).alias("stays_on"),
    )
    entered = placed.where("NOT was_on").select(F.col("date").alias("changed_on"), *KEY, F.lit("entered").alias("change"), "rank")
    left = placed.where(~F.col("stays_on") & (F.col("date") < F.lit(last))).select(
        F.date_add("date", 1).alias("changed_on"), *KEY, F.lit("left").alias("change"), "rank"
    )
    return entered.union(left)
