"""Table schemas and column groups of the close-approach data model.

Three stages hold the data: fetched feed pages (one JSON body per page), raw
rows landed per feed day, and the append-only versioned table from which the
current view is read. The grain of the last two is one approach of one object
on one date; the key is (neo_id, close_approach_date).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = ["neo_id", "close_approach_date"]

# Payload columns in schema order. Their order is also the tie-break order
# when two rows of one key share the highest version.
PAYLOAD = [
    "name",
    "diameter_min_km",
    "diameter_max_km",
    "is_potentially_hazardous",
    "relative_velocity_kmh",
    "miss_distance_km",
    "orbiting_body",
]

FEED_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("feed_date", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

RAW = StructType(
    [
        StructField("neo_id", StringType()),
        StructField("name", StringType()),
        StructField("diameter_min_km", DoubleType()),
        StructField("diameter_max_km", DoubleType()),
        StructField("is_potentially_hazardous", LongType()),
        StructField("close_approach_date", StringType()),
        StructField("relative_velocity_kmh", DoubleType()),
        StructField("miss_distance_km", DoubleType()),
        StructField("orbiting_body", StringType()),
        StructField("feed_date", DateType()),
    ]
)

VERSIONED = StructType(
    [
        StructField("neo_id", StringType()),
        StructField("name", StringType()),
        StructField("diameter_min_km", DoubleType()),
        StructField("diameter_max_km", DoubleType()),
        StructField("is_potentially_hazardous", ShortType()),
        StructField("close_approach_date", DateType()),
        StructField("relative_velocity_kmh", DoubleType()),
        StructField("miss_distance_km", DoubleType()),
        StructField("orbiting_body", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("_version", LongType()),
        StructField("feed_date", DateType()),
        StructField("approach_month", IntegerType()),
    ]
)

RAW_COLUMNS = RAW.fieldNames()
VERSIONED_COLUMNS = VERSIONED.fieldNames()

FEED_FETCHES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("run_id", LongType()),
        StructField("attempt", IntegerType()),
        StructField("feed_date", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "feed_fetches": FEED_FETCHES,
    "feed_pages": FEED_PAGES,
    "raw_approaches": RAW,
    "approach_versions": VERSIONED,
}
