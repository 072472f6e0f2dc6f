"""What the feed's JSON is made of, and sizes for objects that it lists without one."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.functions.json import coerce_number, json_present
from perigee.operators.feed import NUMBER_PATHS, explode_objects, object_reason

SIZES = ["diameter_min_km", "diameter_max_km"]
TYPES = {str: "string", bool: "boolean", type(None): "null", list: "array"}


class Members(list):
    """The members of a JSON object, repeated keys included."""


def _no_number(text: str):
    raise ValueError(f"not JSON: {text}")


def value_types(body: str) -> Counter:
    """How often each (path, type) occurs in a JSON text; nothing if it doesn't parse.

    Keys under the top ``near_earth_objects`` are dates and count as one, ``*``.
    """
    found: Counter = Counter()
    try:
        waiting = [("$", json.loads(body, object_pairs_hook=Members, parse_constant=_no_number))]
    except (ValueError, RecursionError):
        return found
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, Members):
            found[path, "object"] += 1
            dates = path == "$.near_earth_objects"
            waiting += [(f"{path}.{'*' if dates else key}", member) for key, member in value]
        else:
            found[path, TYPES.get(type(value), "number")] += 1
            if isinstance(value, list):
                waiting += [(f"{path}[]", member) for member in value]
    return found


def structure_profile(responses: DataFrame) -> DataFrame:
    """Per path and JSON type in the sound responses: values, responses that hold one, and when these were fetched.

    Each task counts what it reads, so a row per path and type is shuffled. Needs ``http_status``, ``body`` and ``fetched_at``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bodies, first, last = Counter(), Counter(), {}, {}
            for micros, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = value_types(body)
                values += found
                for key in found:
                    bodies[key] += 1
                    first[key], last[key] = min(first.get(key, micros), micros), max(last.get(key, micros), micros)
            rows = [(*key, n, bodies[key], first[key], last[key]) for key, n in values.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("path", pa.string()), ("type", pa.string()), *((c, pa.int64()) for c in ("n", "bodies", "first", "last"))])
    read = responses.where("http_status = 200 AND body IS NOT NULL").select(F.unix_micros("fetched_at"), "body")
    counted = read.mapInArrow(count, "path string, type string, n long, bodies long, first long, last long")
    return counted.groupBy("path", "type").agg(
        F.sum("n").alias("occurrences"),
        F.sum("bodies").alias("responses"),
        F.timestamp_micros(F.min("first")).alias("first_fetched_at"),
        F.timestamp_micros(F.max("last")).alias("last_fetched_at"),
    )


def missing_sizes(parsed: DataFrame) -> DataFrame:
    """Estimated diameters of valid objects that have a magnitude H but lack a diameter, which ingest lands as 0.0.

    Diameters are a constant times 10^(-H/5). The median over all objects that have both gives the constant for
    minimum and for maximum diameters, so that rounding and single wrong sizes don't matter.
    """
    obj = F.col("obj")
    objects = explode_objects(parsed).where(object_reason(obj).isNull())
    sized = objects.select(
        "page_id",
        "pos",
        F.try_variant_get("obj", "$.id", "string").alias("neo_id"),
        coerce_number(obj, "$.absolute_magnitude_h").alias("absolute_magnitude_h"),
        *(coerce_number(obj, NUMBER_PATHS[size]).alias(size) for size in SIZES),
        (~json_present(obj, NUMBER_PATHS[SIZES[0]]) | ~json_present(obj, NUMBER_PATHS[SIZES[1]])).alias("lacking"),
    ).where("absolute_magnitude_h IS NOT NULL")
    falls = F.pow(F.lit(10.0), F.col("absolute_magnitude_h") / 5)
    constants = sized.agg(*(F.percentile_approx(F.when(F.col(size) > 0, F.col(size) * falls), 0.5, 10_000) for size in SIZES)).first()
    estimates = [(F.lit(c).cast("double") / falls).alias(size) for c, size in zip(constants, SIZES)]
    return sized.where("lacking").select("page_id", "pos", "neo_id", "absolute_magnitude_h", *estimates)
