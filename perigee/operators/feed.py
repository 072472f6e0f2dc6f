"""Feed pages to raw rows.

A page is one fetched response: ``{"near_earth_objects": {"yyyy-MM-dd": [object, ...]}}``.
Only the array under the page's own feed day counts; other date keys are
ignored. Each body is parsed once into a VARIANT, and every field is read by
path, so the whole flattening is built-in column expressions that stay in
the JVM and in generated code.

Defaults apply only where a key is absent: 0.0 for numbers, 0 for the flag,
the feed day for the approach date and ``Earth`` for the orbiting body. An
explicit JSON null in the id, name, date or body stays NULL. Records that
cannot be flattened (see ``object_reason``) fail their whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perigee.functions.dates import day_start_seconds, day_text, hours_since_day_start, parse_day
from perigee.functions.json import ARRAY, OBJECT, coerce_number, json_is_null, json_mistyped, json_present
from perigee.schemas import RAW_COLUMNS, RAW

FIRST = "$.close_approach_data[0]"
DIAMETER = "$.estimated_diameter.kilometers"
# Numeric leaves read from each object, with their feed paths.
NUMBER_PATHS = {
    "diameter_min_km": f"{DIAMETER}.estimated_diameter_min",
    "diameter_max_km": f"{DIAMETER}.estimated_diameter_max",
    "relative_velocity_kmh": f"{FIRST}.relative_velocity.kilometers_per_hour",
    "miss_distance_km": f"{FIRST}.miss_distance.kilometers",
}
# Parents that raise when explicitly null, although an absent parent takes defaults.
NULLABLE_PARENTS = [
    "$.estimated_diameter",
    DIAMETER,
    FIRST,
    f"{FIRST}.relative_velocity",
    f"{FIRST}.miss_distance",
]


# Session setting that lets a body repeat an object key; the last value wins, as in common JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed body ``doc``, the day key text and the day's object array ``objects``.

    ``objects`` is NULL when the page is not a usable 200 response, when the
    day key is absent, or when its value is null; it may be an empty array.
    Sets ``REPEATED_KEYS`` in the session, where Spark looks it up.
    """
    pages.sparkSession.conf.set(REPEATED_KEYS, "true")
    day = day_text(F.col("feed_date"))
    usable = (F.col("http_status") == 200) & F.col("doc").isNotNull()
    return (
        pages.withColumn("doc", F.try_parse_json("body"))
        .withColumn("day_key", day)
        .withColumn(
            "objects",
            F.when(usable, F.try_variant_get(F.col("doc"), _day_path(day), ARRAY)),
        )
    )


def _day_path(day: Column) -> Column:
    return F.concat(F.lit("$.near_earth_objects['"), day, F.lit("']"))


def page_reason(parsed: DataFrame | None = None) -> Column:
    """Why a whole page fails ingest, or NULL: bad status, unparsable body, null object map, or a wrong type.

    The last is a body or object map that is no object, or a value for the day that is neither an array nor null.
    """
    doc = F.col("doc")
    wrong_type = (
        F.try_variant_get(doc, "$", OBJECT).isNull()
        | json_mistyped(doc, "$.near_earth_objects", OBJECT)
        | json_mistyped(doc, _day_path(F.col("day_key")), ARRAY)
    )
    return (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(F.col("doc").isNull(), F.lit("unparsable_body"))
        .when(json_is_null(F.col("doc"), "$.near_earth_objects"), F.lit("null_objects"))
        .when(wrong_type, F.lit("wrong_type"))
    )


def object_reason(obj: Column) -> Column:
    """Why an object fails ingest, or NULL for a valid object; the first reason that applies.

    The order is: a missing id key, a missing name key, an empty or null
    approach array, an explicitly null parent object, a null hazard flag, a
    diameter, speed or distance that is present but null or not numeric, and
    an approach array, parent object or flag that is of another type: defaults
    stand for absent keys only.
    """
    approaches = F.try_variant_get(obj, "$.close_approach_data", "array<variant>")
    no_approach = json_is_null(obj, "$.close_approach_data") | (F.coalesce(F.array_size(approaches), F.lit(-1)) == 0)
    null_parent = F.lit(False)
    for path in NULLABLE_PARENTS:
        null_parent = null_parent | json_is_null(obj, path)
    bad_number = F.lit(False)
    for path in NUMBER_PATHS.values():
        bad_number = bad_number | (json_present(obj, path) & coerce_number(obj, path).isNull())
    wrong_type = json_mistyped(obj, "$.close_approach_data", ARRAY) | json_mistyped(
        obj, "$.is_potentially_hazardous_asteroid", "boolean"
    )
    for path in NULLABLE_PARENTS:
        wrong_type = wrong_type | json_mistyped(obj, path, OBJECT)
    return (
        F.when(~json_present(obj, "$.id"), F.lit("missing_id"))
        .when(~json_present(obj, "$.name"), F.lit("missing_name"))
        .when(no_approach, F.lit("no_approach"))
        .when(null_parent, F.lit("null_parent"))
        .when(json_is_null(obj, "$.is_potentially_hazardous_asteroid"), F.lit("null_flag"))
        .when(bad_number, F.lit("bad_number"))
        .when(wrong_type, F.lit("wrong_type"))
    )


def with_page_counts(parsed: DataFrame) -> DataFrame:
    """Add per page ``n_objects`` (objects under its day) and ``n_bad`` (records that fail).

    A failing page counts as one bad record; otherwise every invalid object
    does. Counted inside the page row with a higher-order filter, so no object
    is exploded or shuffled.
    """
    bad_objects = F.array_size(F.filter(F.col("objects"), lambda o: object_reason(o).isNotNull()))
    return parsed.withColumn("n_objects", F.coalesce(F.array_size("objects"), F.lit(0))).withColumn(
        "n_bad",
        F.when(page_reason().isNotNull(), F.lit(1)).otherwise(F.coalesce(bad_objects, F.lit(0))),
    )


def _slots(parsed: DataFrame, *columns) -> DataFrame:
    """Each page as ``slot`` 0 and the elements of its day array as slots 1, 2, ... with ``obj``.

    The element put in front gives a page without objects a row too. It also keeps
    Spark from adding a filter on the array below the generator, in which each
    body would be parsed again.
    """
    marker = F.array(F.parse_json(F.lit("null")))
    no_objects = F.array().cast("array<variant>")
    elements = F.concat(marker, F.coalesce(F.col("objects"), no_objects))
    return parsed.select("page_id", "feed_date", "day_key", *columns, F.posexplode(elements).alias("slot", "obj"))


def explode_objects(parsed: DataFrame) -> DataFrame:
    """One row per element of each page's day array, valid or not, with ``pos`` and ``obj``."""
    return _slots(parsed).where("slot > 0").select(
        "page_id", "feed_date", "day_key", (F.col("slot") - 1).cast("int").alias("pos"), "obj"
    )


def object_ids(exploded: DataFrame) -> DataFrame:
    """Position, id as text and name of each exploded object."""
    return exploded.select(
        "page_id",
        "feed_date",
        "pos",
        F.try_variant_get("obj", "$.id", "string").alias("neo_id"),
        F.try_variant_get("obj", "$.name", "string").alias("name"),
    )


def _text_or_default(obj: Column, path: str, default: Column) -> Column:
    return F.when(json_present(obj, path), F.try_variant_get(obj, path, "string")).otherwise(default)


def flatten_columns(obj: Column, day_key: Column) -> dict[str, Column]:
    """The nine raw columns of a valid object, with the feed's defaults for absent keys."""
    numbers = {name: F.coalesce(coerce_number(obj, path), F.lit(0.0)) for name, path in NUMBER_PATHS.items()}
    flag = F.try_variant_get(obj, "$.is_potentially_hazardous_asteroid", "boolean")
    return {
        "neo_id": F.try_variant_get(obj, "$.id", "string"),
        "name": F.try_variant_get(obj, "$.name", "string"),
        "diameter_min_km": numbers["diameter_min_km"],
        "diameter_max_km": numbers["diameter_max_km"],
        "is_potentially_hazardous": F.coalesce(flag.cast("bigint"), F.lit(0).cast("bigint")),
        "close_approach_date": _text_or_default(obj, f"{FIRST}.close_approach_date", day_key),
        "relative_velocity_kmh": numbers["relative_velocity_kmh"],
        "miss_distance_km": numbers["miss_distance_km"],
        "orbiting_body": _text_or_default(obj, f"{FIRST}.orbiting_body", F.lit("Earth")),
    }


def flatten_objects(exploded: DataFrame) -> DataFrame:
    """Valid exploded objects as raw columns, keyed by page and position."""
    valid = exploded.where(object_reason(F.col("obj")).isNull())
    cols = flatten_columns(F.col("obj"), F.col("day_key"))
    return valid.select("page_id", "pos", *[cols[c].alias(c) for c in RAW_COLUMNS[:-1]], "feed_date")


def records(parsed: DataFrame) -> DataFrame:
    """One row per page (``pos`` NULL) and one per object under the page's day, in one pass.

    ``reason`` is the page's failure on page rows and the object's on object
    rows; valid objects also carry their nine raw columns.
    """
    exploded = _slots(parsed, page_reason().alias("page_reason"))
    is_page = F.col("slot") == 0
    reason = F.when(is_page, F.col("page_reason")).otherwise(object_reason(F.col("obj")))
    cols = flatten_columns(F.col("obj"), F.col("day_key"))
    valid = ~is_page & reason.isNull()
    return exploded.select(
        "page_id",
        "feed_date",
        F.when(~is_page, F.col("slot") - 1).cast("int").alias("pos"),
        reason.alias("reason"),
        *[F.when(valid, cols[c]).alias(c) for c in RAW_COLUMNS[:-1]],
    )


def status_of_records(recs: DataFrame) -> DataFrame:
    """Per feed day from ``records``: pages, objects, bad records and ok/empty/failed."""
    per_day = recs.groupBy("feed_date").agg(
        F.count(F.when(F.col("pos").isNull(), True)).alias("pages"),
        F.count("pos").alias("objects"),
        F.count("reason").alias("bad_records"),
    )
    status = (
        F.when(F.col("bad_records") > 0, F.lit("failed"))
        .when(F.col("objects") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return per_day.withColumn("status", status)


def cast_raw(flat: DataFrame) -> DataFrame:
    """The fixed raw column order and types, ready to land."""
    return flat.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW.fields])


def invalid_records(parsed: DataFrame) -> DataFrame:
    """Failing pages (``pos`` NULL) and failing objects of usable pages, one reason each."""
    exploded = _slots(parsed, page_reason().alias("page_reason"))
    is_page = F.col("slot") == 0
    reason = F.when(is_page, F.col("page_reason")).when(F.col("page_reason").isNull(), object_reason(F.col("obj")))
    return exploded.select(
        "page_id", F.when(~is_page, F.col("slot") - 1).cast("int").alias("pos"), "feed_date", reason.alias("reason")
    ).where("reason IS NOT NULL")


def first_approaches(exploded: DataFrame) -> DataFrame:
    """Per object: number of approaches, first approach date as written, whether it is another day."""
    first_date = F.try_variant_get("obj", f"{FIRST}.close_approach_date", "string")
    return exploded.select(
        "page_id",
        "pos",
        F.array_size(F.try_variant_get("obj", "$.close_approach_data", "array<variant>")).cast("int").alias("n_approaches"),
        first_date.alias("first_date"),
        F.coalesce(first_date != F.col("day_key"), F.lit(False)).alias("other_day"),
    )


def discarded_approaches(parsed: DataFrame) -> DataFrame:
    """Approaches after an object's first that no landed row has: the feed lists them, ingest leaves them out.

    Counts the objects of days without a broken record. Per id and date: ``listings``,
    ``closest_miss_km`` and ``first_feed_date``.
    """
    failed = day_status(parsed).where("status = 'failed'").select("feed_date")
    objects = explode_objects(parsed).join(failed, "feed_date", "left_anti")
    neo_id = F.try_variant_get("obj", "$.id", "string").alias("neo_id")
    approaches = F.try_variant_get("obj", "$.close_approach_data", "array<variant>")
    listed = objects.select(neo_id, "feed_date", F.posexplode(approaches).alias("place", "approach")).where("place > 0")
    date = parse_day(F.try_variant_get("approach", "$.close_approach_date", "string"))
    others = (
        listed.select("neo_id", date.alias("close_approach_date"), "feed_date", "approach")
        .where("neo_id IS NOT NULL AND close_approach_date IS NOT NULL")
        .groupBy("neo_id", "close_approach_date")
        .agg(
            F.count("*").alias("listings"),
            F.min(coerce_number(F.col("approach"), "$.miss_distance.kilometers")).alias("closest_miss_km"),
            F.min("feed_date").alias("first_feed_date"),
        )
    )
    landed = flatten_objects(objects).select("neo_id", parse_day(F.col("close_approach_date")).alias("close_approach_date"))
    return others.join(landed, ["neo_id", "close_approach_date"], "left_anti")


def page_summary(parsed: DataFrame) -> DataFrame:
    """Per page: parses or not, declared count, objects under its day, other date keys."""
    neo = F.try_variant_get("doc", "$.near_earth_objects", "map<string,variant>")
    day_value = F.try_element_at(neo, F.col("day_key"))
    day_array = F.try_variant_get(day_value, "$", "array<variant>")
    has_day = F.array_contains(F.map_keys(neo), F.col("day_key"))
    return parsed.select(
        "page_id",
        "feed_date",
        "http_status",
        F.col("doc").isNotNull().alias("is_json"),
        F.try_variant_get("doc", "$.element_count", "bigint").alias("element_count"),
        F.when(neo.isNotNull(), F.coalesce(F.array_size(day_array), F.lit(0))).cast("int").alias("day_objects"),
        F.when(neo.isNotNull(), F.array_size(F.map_keys(neo)) - F.when(has_day, 1).otherwise(0))
        .cast("int")
        .alias("other_keys"),
    )


def element_count_mismatches(parsed: DataFrame) -> DataFrame:
    """Pages whose declared ``element_count`` differs from the objects under all their date keys.

    A mismatch points at a truncated, re-paged or hand-edited response.
    Counted inside each page row; pages without a count or an object map are
    not judged.
    """
    neo = F.try_variant_get("doc", "$.near_earth_objects", "map<string,variant>")
    sizes = F.transform(
        F.map_values(neo), lambda v: F.coalesce(F.array_size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0))
    )
    carried = F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, n: acc + n)
    declared = F.try_variant_get("doc", "$.element_count", "bigint")
    usable = (F.col("http_status") == 200) & neo.isNotNull() & declared.isNotNull()
    found = F.when(usable, F.struct(declared.alias("element_count"), carried.alias("carried_objects")))
    # Generated from an array, so that the filter can't move below and parse each body again.
    counted = parsed.select("page_id", "feed_date", F.explode(F.array(found)).alias("found"))
    return counted.select("page_id", "feed_date", "found.*").where("element_count != carried_objects")


def invalid_by_reason(parsed: DataFrame) -> DataFrame:
    """Per feed day and reason: broken records and the pages they came from."""
    return invalid_records(parsed).groupBy("feed_date", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("page_id").alias("pages")
    )


def day_status(parsed: DataFrame) -> DataFrame:
    """Per feed day: pages, objects under the day's key, bad records and ok/empty/failed."""
    counted = with_page_counts(parsed)
    per_day = counted.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n_objects").cast("long").alias("objects"),
        F.sum("n_bad").cast("long").alias("bad_records"),
    )
    status = (
        F.when(F.col("bad_records") > 0, F.lit("failed"))
        .when(F.col("objects") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return per_day.withColumn("status", status)


def late_pages(pages: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Feed days with a page fetched at or after 00:00 UTC ``late_after_days`` days later."""
    late = F.unix_seconds("fetched_at") >= day_start_seconds(F.col("feed_date"), late_after_days)
    per_day = pages.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(late, True)).alias("late_pages"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_day.where(F.col("late_pages") > 0).withColumn(
        "max_delay_hours", hours_since_day_start(F.col("last_fetched_at"), F.col("feed_date"))
    )
