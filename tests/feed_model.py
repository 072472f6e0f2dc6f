"""A plain-Python model of feed flattening, used to check the Spark operators.

It walks each page with the ``json`` module, one object at a time, and states
the rules directly: defaults only for absent keys, explicit nulls kept, the
first approach only, and the first failing reason of each record.
"""

from __future__ import annotations

import json

ABSENT = object()


def _get(d, key):
    if isinstance(d, dict) and key in d:
        return d[key]
    return ABSENT


def _number(v):
    if v is ABSENT:
        return ABSENT
    if v is None or isinstance(v, bool):
        return None if v is None else float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def parse(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return ABSENT


def page_reason(status, doc, day):
    if status != 200:
        return "http_status"
    if doc is ABSENT:
        return "unparsable_body"
    if isinstance(doc, dict) and "near_earth_objects" in doc and doc["near_earth_objects"] is None:
        return "null_objects"
    days = doc.get("near_earth_objects", {}) if isinstance(doc, dict) else None
    if not isinstance(days, dict) or not isinstance(days.get(day), (list, type(None))):
        return "wrong_type"
    return None


def day_objects(doc, day):
    """The day's array, or None when absent, null or not usable."""
    if not isinstance(doc, dict):
        return None
    neo = doc.get("near_earth_objects")
    if not isinstance(neo, dict):
        return None
    arr = neo.get(day)
    return arr if isinstance(arr, list) else None


def object_reason(o):
    if not isinstance(o, dict):
        return "missing_id"
    if "id" not in o:
        return "missing_id"
    if "name" not in o:
        return "missing_name"
    cad = _get(o, "close_approach_data")
    if cad is None or (isinstance(cad, list) and len(cad) == 0):
        return "no_approach"
    ed = _get(o, "estimated_diameter")
    km = _get(ed, "kilometers")
    first = cad[0] if isinstance(cad, list) and cad else ABSENT
    rv = _get(first, "relative_velocity")
    md = _get(first, "miss_distance")
    if ed is None or km is None or first is None or rv is None or md is None:
        return "null_parent"
    if _get(o, "is_potentially_hazardous_asteroid") is None:
        return "null_flag"
    for v in (
        _get(km, "estimated_diameter_min"),
        _get(km, "estimated_diameter_max"),
        _get(rv, "kilometers_per_hour"),
        _get(md, "kilometers"),
    ):
        if v is not ABSENT and _number(v) is None:
            return "bad_number"
    parents = [v for v in (ed, km, first, rv, md) if v is not ABSENT]
    flag = _get(o, "is_potentially_hazardous_asteroid")
    if cad is not ABSENT and not isinstance(cad, list) or not all(isinstance(v, dict) for v in parents):
        return "wrong_type"
    if flag is not ABSENT and str(flag).lower() not in ("true", "false", "0", "1"):
        return "wrong_type"
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def flatten(o, day):
    ed = _get(o, "estimated_diameter")
    km = _get(ed, "kilometers")
    cad = _get(o, "close_approach_data")
    first = cad[0] if isinstance(cad, list) and cad else ABSENT

    def num(v):
        n = _number(v)
        return 0.0 if n is ABSENT else n

    flag = _get(o, "is_potentially_hazardous_asteroid")
    date = _get(first, "close_approach_date")
    body = _get(first, "orbiting_body")
    return {
        "neo_id": _text(o["id"]),
        "name": _text(o["name"]),
        "diameter_min_km": num(_get(km, "estimated_diameter_min")),
        "diameter_max_km": num(_get(km, "estimated_diameter_max")),
        "is_potentially_hazardous": 0 if flag is ABSENT else int(bool(flag)),
        "close_approach_date": day if date is ABSENT else _text(date),
        "relative_velocity_kmh": num(_get(_get(first, "relative_velocity"), "kilometers_per_hour")),
        "miss_distance_km": num(_get(_get(first, "miss_distance"), "kilometers")),
        "orbiting_body": "Earth" if body is ABSENT else _text(body),
    }


def model(pages):
    """From (page_id, feed_date, http_status, body) tuples: invalid rows, flat rows, day status."""
    invalid, flat, days = [], [], {}
    for page_id, feed_date, status, body in pages:
        day = feed_date.isoformat()
        stat = days.setdefault(feed_date, {"pages": 0, "objects": 0, "bad": 0})
        stat["pages"] += 1
        doc = parse(body)
        reason = page_reason(status, doc, day)
        if reason:
            invalid.append((page_id, None, feed_date, reason))
            stat["bad"] += 1
            continue
        arr = day_objects(doc, day) or []
        stat["objects"] += len(arr)
        for pos, o in enumerate(arr):
            r = object_reason(o)
            if r:
                invalid.append((page_id, pos, feed_date, r))
                stat["bad"] += 1
            else:
                row = flatten(o, day)
                row.update(page_id=page_id, pos=pos, feed_date=feed_date)
                flat.append(row)
    return invalid, flat, days
