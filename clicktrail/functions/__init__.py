"""Column expressions shared by all analyses."""

from clicktrail.functions.time import (
    event_time,
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_hour_start,
    utc_week_start,
)

__all__ = [
    "event_time",
    "utc_date",
    "utc_day_of_week",
    "utc_hour",
    "utc_hour_start",
    "utc_week_start",
]
