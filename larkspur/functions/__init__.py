"""Column functions: each takes and returns a native Spark ``Column``; no Python UDFs."""

from larkspur.functions.arrays import array_median
from larkspur.functions.records import rows_to_json
from larkspur.functions.timecols import (
    duration_hours,
    hour_of_day,
    month_of_year,
    utc_date,
    utc_hour_start,
    utc_text,
)
from larkspur.functions.truthiness import presence_flag, presence_flag_of

__all__ = [
    "array_median",
    "duration_hours",
    "hour_of_day",
    "month_of_year",
    "presence_flag",
    "presence_flag_of",
    "rows_to_json",
    "utc_date",
    "utc_hour_start",
    "utc_text",
]
