"""Reports kept as tables that each load brings up to date: monthly restatements, and summaries per month."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.fs import path_exists
from perigee.functions.dates import month_key
from perigee.operators.history import monthly_restatements
from perigee.operators.versions import latest_versions

RESTATEMENTS = (
    "load_date date, approach_month int, added long, replaced long, hazardous_change long, "
    "current_rows long, hazardous_rows long"
)
SUMMARIES = "approaches long, objects binary, distances map<int,long>, month int"

#: Distances are counted in classes, each of whose bounds is this many times the one before.
STEP = 1.04
#: The class of a distance of 0.0, below all others.
ZERO = -1_000_000
#: The distinct-count sketches have 2^14 registers: a standard error of 0.8 %.
REGISTERS = 14


def _replace_parts(rows: DataFrame, part: str, root: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(root)


def read_restatements(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{RESTATEMENTS}, load_month int").parquet(root).drop("load_month")


def update_restatements(spark: SparkSession, versions: DataFrame, root: str) -> None:
    """Bring the monthly restatements at ``root`` up to date with the loads in ``versions``.

    The report is stored by the month of the load. Its last stored month may have been incomplete and is done anew,
    with all later ones; of ``versions`` only the approach months that these loads touch are read.
    """
    since = None
    if path_exists(spark, root):
        last = read_restatements(spark, root).agg(F.max("load_date")).first()[0]
        since = last and last.replace(day=1)
    if since:
        recent = versions.where(F.col("updated_at") >= F.lit(since).cast("timestamp")).select("approach_month").distinct()
        versions = versions.where(F.col("approach_month").isin([r.approach_month for r in recent.collect()]))
    report = monthly_restatements(versions, since).withColumn("load_month", month_key(F.col("load_date")))
    _replace_parts(report.repartition("load_month"), "load_month", root)


def summarise_months(versions: DataFrame, root: str, months: list[int] | None = None) -> None:
    """Store a small summary of the current approaches of each month, or renew those of ``months``.

    It holds their number, a sketch of the distinct ids, and how many distances lie in each class.
    """
    month = month_key(F.col("close_approach_date"))
    if months is not None:
        versions = versions.where(F.col("approach_month").isin(months))
    current = latest_versions(versions).withColumn("month", month)
    distance = F.col("miss_distance_km")
    of_class = F.when(distance > 0, F.ceil(F.log(distance) / log(STEP))).otherwise(ZERO).cast("int").alias("class")
    counts = current.groupBy("month", of_class).agg(F.count("*").alias("n"))
    distances = counts.groupBy("month").agg(
        F.sum("n").alias("approaches"), F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("distances")
    )
    objects = current.groupBy("month").agg(F.hll_sketch_agg("neo_id", F.lit(REGISTERS)).alias("objects"))
    _replace_parts(distances.join(objects, "month").select("approaches", "objects", "distances", "month"), "month", root)


def periods(spark: SparkSession, root: str) -> DataFrame:
    """For every period between two stored months: approaches, distinct objects and the median distance, the latter two estimated.

    Reads nothing but the summaries. The median is at most half a class off, 2 %.
    """
    months = spark.read.schema(SUMMARIES).parquet(root)
    bounds = months.select(F.col("month").alias("from_month")).join(
        months.select(F.col("month").alias("to_month")), F.expr("from_month <= to_month")
    )
    parts = bounds.join(months, F.expr("month BETWEEN from_month AND to_month"))
    period = ["from_month", "to_month"]
    totals = parts.groupBy(*period).agg(
        F.sum("approaches").alias("approaches"), F.hll_sketch_estimate(F.hll_union_agg("objects")).cast("double").alias("objects")
    )
    classes = parts.select(*period, F.explode("distances").alias("class", "n")).groupBy(*period, "class").agg(F.sum("n").alias("n"))
    in_order = F.array_sort(F.collect_list(F.struct("class", "n"))).alias("classes")
    # Goes through the classes until they hold half of all rows.
    halfway = F.expr(
        "aggregate(classes, named_struct('seen', 0L, 'class', CAST(NULL AS int)), (a, c) -> named_struct("
        "'seen', a.seen + c.n, 'class', IF(2 * a.seen < approaches, c.class, a.class))).class"
    )
    median = F.when(halfway == ZERO, 0.0).otherwise(F.pow(F.lit(STEP), halfway - 0.5))
    return totals.join(classes.groupBy(*period).agg(in_order), period).select(
        *period, "approaches", "objects", median.alias("median_miss_km")
    )
