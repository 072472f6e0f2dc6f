"""JSON access on VARIANT columns.

Feed bodies are parsed once with ``try_parse_json`` and then read by path.
VARIANT keeps the two cases the feed's defaults depend on apart: an absent key
gives SQL NULL, while an explicit JSON ``null`` gives a VARIANT null. A child
of a JSON-null parent reads as absent, so callers that must tell the two apart
test the parent first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``, ``$['key']``, ``$[0]``); SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def json_present(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, whether or not its value is null."""
    return json_field(v, path).isNotNull()


def json_is_null(v: Column, path: str = "$") -> Column:
    """True when the key at ``path`` exists and holds an explicit JSON null."""
    return F.coalesce(F.is_variant_null(json_field(v, path)), F.lit(False))


# Types that the value at a path can be asked for.
OBJECT, ARRAY = "map<string,variant>", "array<variant>"


def json_mistyped(v: Column, path: Column | str, to: str) -> Column:
    """True when the value at ``path`` exists and isn't null, but can't be read as ``to``."""
    return json_present(v, path) & ~json_is_null(v, path) & F.try_variant_get(v, path, to).isNull()


# Text that reads as a number; Spark's own cast would also take type suffixes such as "1d".
NUMBER = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*(e[+-]?[0-9]+)?|\.[0-9]+(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"


def coerce_number(v: Column, path: str = "$", to: str = "double") -> Column:
    """A JSON number or numeric text as ``to``; NULL when absent, null or not numeric."""
    return F.when(F.try_variant_get(v, path, "string").rlike(NUMBER), F.try_variant_get(v, path, to))
