"""The order that decides which row of a key is current.

The highest ``_version`` wins. Versions have one-second resolution and can
tie, and Parquet has no insertion order to break the tie, so ties go to the
later ``feed_date`` and then to the greater payload, compared column by column
in schema order (text by code point, NULL below any value). Spark's struct
ordering is exactly this lexicographic order with NULL lowest, so the current
row is ``max(struct(order columns, other columns))`` per key: one aggregation
that combines partial results before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perigee.schemas import PAYLOAD

# Tie-break chain, most significant first. Columns a frame lacks are skipped.
VERSION_ORDER = ["_version", "feed_date", *PAYLOAD, "updated_at", "approach_month"]
# Within one load batch there is no version yet: the later feed day wins.
BATCH_ORDER = ["feed_date", *PAYLOAD]


def current_row_order(columns, order=None) -> list[str]:
    """The tie-break columns present in ``columns``, most significant first."""
    chain = VERSION_ORDER if order is None else order
    return [c for c in chain if c in columns]


def row_struct(df: DataFrame, keys, order=None) -> tuple[Column, list[str]]:
    """A struct of all non-key columns, ordering columns first, and its field order."""
    ordered = current_row_order(df.columns, order)
    rest = [c for c in df.columns if c not in keys and c not in ordered]
    fields = ordered + rest
    return F.struct(*[F.col(c) for c in fields]), fields
