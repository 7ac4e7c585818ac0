"""Column expressions used across the jobs. All are built-in Spark expressions (codegen, no UDFs)."""

from starforge.functions.calendar import (
    calendar_parts,
    date_key,
    epoch_ms_to_timestamp,
    is_weekend,
    weekday_sunday_zero,
)
from starforge.functions.text import is_blank, text_to_number

__all__ = [
    "calendar_parts",
    "date_key",
    "epoch_ms_to_timestamp",
    "is_blank",
    "is_weekend",
    "text_to_number",
    "weekday_sunday_zero",
]
