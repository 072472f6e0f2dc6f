"""The saved feed responses as a source of their own: every approach that they list, as a table or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.functions.json import ARRAY, coerce_number
from perigee.operators.feed import DIAMETER, parse_pages
from perigee.schemas import FEED_FETCHES
from perigee.sources.raw import filter_days


def listed_approaches(responses: DataFrame) -> DataFrame:
    """One row per approach of each object that sound JSON responses list for their own day.

    An object without approaches gives one row without ``approach_pos``. Nothing is filled in: what is absent,
    null or of another type is null. Works row by row, so ``responses`` may be a stream.
    """
    parsed = parse_pages(responses).select("fetch_id", "feed_date", "fetched_at", F.posexplode_outer("objects").alias("pos", "obj"))
    approaches = F.posexplode_outer(F.try_variant_get("obj", "$.close_approach_data", ARRAY)).alias("approach_pos", "approach")
    rows = parsed.where("pos IS NOT NULL").select("*", approaches)

    def text(column: str, path: str):
        return F.try_variant_get(column, path, "string")

    def flag(path: str):
        return F.try_variant_get("obj", path, "boolean")

    obj, approach = F.col("obj"), F.col("approach")
    return rows.select(
        "fetch_id",
        "pos",
        "approach_pos",
        "feed_date",
        "fetched_at",
        text("obj", "$.id").alias("neo_id"),
        text("obj", "$.name").alias("name"),
        coerce_number(obj, "$.absolute_magnitude_h").alias("absolute_magnitude_h"),
        coerce_number(obj, f"{DIAMETER}.estimated_diameter_min").alias("diameter_min_km"),
        coerce_number(obj, f"{DIAMETER}.estimated_diameter_max").alias("diameter_max_km"),
        flag("$.is_potentially_hazardous_asteroid").alias("is_potentially_hazardous"),
        flag("$.is_sentry_object").alias("is_sentry_object"),
        text("approach", "$.close_approach_date").alias("close_approach_date"),
        coerce_number(approach, "$.relative_velocity.kilometers_per_hour").alias("relative_velocity_kmh"),
        coerce_number(approach, "$.miss_distance.kilometers").alias("miss_distance_km"),
        text("approach", "$.orbiting_body").alias("orbiting_body"),
    )


def read_feed(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The approaches listed in the responses at ``root`` for an inclusive range of feed days; no other day is read."""
    return listed_approaches(filter_days(spark.read.schema(FEED_FETCHES).parquet(root), "feed_date", start, end))


def stream_feed(spark: SparkSession, root: str, start=None, end=None, max_files_per_trigger: int = 64) -> DataFrame:
    """``read_feed`` as a stream that follows the responses as their files arrive.

    A query on it resumes from its checkpoint, without gaps or repeats.
    """
    arriving = spark.readStream.schema(FEED_FETCHES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(root)
    return listed_approaches(filter_days(arriving, "feed_date", start, end))
