"""Column expressions built from Spark's native functions (no Python per row)."""

from tablekit.functions.columns import (
    ENGLISH_MONTHS,
    ENGLISH_WEEKDAYS,
    is_decimal_text,
    is_integer_text,
    iso_utc_timestamp,
    lookup,
    month_name,
    once_per_row,
    round_half_up,
    safe_divide,
    strict_iso_date,
    utc_date,
    utc_text_timestamp,
    weekday_name,
)
from tablekit.functions.json_fields import json_field, json_object, json_type_ok

__all__ = [
    "ENGLISH_MONTHS", "ENGLISH_WEEKDAYS", "is_decimal_text", "is_integer_text",
    "iso_utc_timestamp", "lookup", "month_name", "once_per_row", "round_half_up", "safe_divide",
    "strict_iso_date", "utc_date", "utc_text_timestamp", "weekday_name", "json_field", "json_object",
    "json_type_ok",
]
