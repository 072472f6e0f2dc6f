"""Record approaches, and the busiest stretches of days."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.operators.versions import latest_versions

MEASURES = ["miss_distance_km", "diameter_max_km", "relative_velocity_kmh"]


def unbeaten(points: list[tuple[float, float, float]]) -> list[tuple[float, float, float]]:
    """Of distinct (distance, size, speed), those that no other beats: as close, as large and as fast, but not equal.

    Goes through them from the closest on and keeps the staircase of the sizes and speeds met so far
    that no other exceeds in both: sizes rise along it while speeds fall.
    """
    kept, sizes, speeds = [], [], []
    for distance, size, speed in sorted(points, key=lambda p: (p[0], -p[1], -p[2])):
        at = bisect_left(sizes, size)
        if at < len(sizes) and speeds[at] >= speed:
            continue
        end = at + (at < len(sizes) and sizes[at] == size)
        start = at
        while start and speeds[start - 1] <= speed:
            start -= 1
        sizes[start:end], speeds[start:end] = [size], [speed]
        kept.append((distance, size, speed))
    return kept


def unbeaten_approaches(versions: DataFrame) -> DataFrame:
    """Current approaches that no other beats in closeness, size and speed together.

    A distance of 0.0 stands for one that the feed didn't give, so those rows take no part. Each task keeps
    what its own share leaves unbeaten, then groups of shares are merged, and last the few that are
    left of all groups; only distinct measures travel.
    """
    current = latest_versions(versions).where("miss_distance_km <> 0").na.drop(subset=MEASURES)
    measures = current.select(*MEASURES).distinct()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        front: list[tuple[float, float, float]] = []
        for batch in batches:
            front = unbeaten([*front, *zip(*(column.to_pylist() for column in batch.columns))])
        columns = zip(*front) if front else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.float64()) for column in columns], MEASURES)

    schema = ", ".join(f"{name} double" for name in MEASURES)
    groups = isqrt(int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    front = measures.mapInArrow(keep, schema)
    for tasks in (groups, 1):
        front = front.repartition(tasks).mapInArrow(keep, schema)
    return current.join(front, MEASURES, "left_semi").select(
        "neo_id", "close_approach_date", "name", "diameter_max_km", "relative_velocity_kmh", "miss_distance_km"
    )


def busiest_days(versions: DataFrame, days: int = 7) -> DataFrame:
    """Per year the ``days`` successive days, all within it, that have the most current approaches; the first on a tie.

    Every date adds its count to each stretch that it belongs to, so nothing but one row a date is shuffled.
    """
    per_day = latest_versions(versions).groupBy(F.col("close_approach_date").alias("day")).agg(
        F.count("*").alias("approaches"), F.count(F.when(F.col("is_potentially_hazardous") == 1, True)).alias("hazardous")
    )
    starts = F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("starts_on")
    stretches = per_day.select(F.year("day").alias("year"), starts, "approaches", "hazardous").where(
        (F.year("starts_on") == F.col("year")) & (F.year(F.date_add("starts_on", days - 1)) == F.col("year"))
    )
    summed = stretches.groupBy("year", "starts_on").agg(F.sum("approaches").alias("approaches"), F.sum("hazardous").alias("hazardous"))
    best = F.max(F.struct("approaches", (-F.unix_date("starts_on")).alias("early"), "starts_on", "hazardous")).alias("best")
    return summed.groupBy("year").agg(best).select("year", "best.starts_on", "best.approaches", "best.hazardous")
