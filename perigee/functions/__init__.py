"""Column expressions shared by the operators: JSON access, numbers, dates,
version stamps and the current-row ordering."""

from perigee.functions.dates import (
    day_path,
    day_text,
    epoch_seconds,
    hours_since_day_start,
    month_key,
    parse_day,
    utc_timestamp,
)
from perigee.functions.json import (
    coerce_number,
    json_field,
    json_present,
    json_is_null,
)
from perigee.functions.ordering import current_row_order, row_struct

__all__ = [
    "coerce_number",
    "current_row_order",
    "day_path",
    "day_text",
    "epoch_seconds",
    "hours_since_day_start",
    "json_field",
    "json_is_null",
    "json_present",
    "month_key",
    "parse_day",
    "row_struct",
    "utc_timestamp",
]
