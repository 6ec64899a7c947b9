"""Row-level views of landed click events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import event_time, event_time_sql, utc_date, utc_day_of_week, utc_hour


def with_event_time(events: DataFrame, name: str = "event_timestamp") -> DataFrame:
    """Add the parsed event time of the ``timestamp`` text."""
    return events.withColumn(name, event_time("timestamp"))


def calendar_enrichment(events: DataFrame) -> DataFrame:
    """Add ``event_timestamp``, ``hour`` (0-23) and ``day_of_week`` (1 = Sunday), all UTC."""
    ts = event_time("timestamp")
    return events.withColumns(
        {"event_timestamp": ts, "hour": utc_hour(ts), "day_of_week": utc_day_of_week(ts)}
    )


def identified_user_events(events: DataFrame) -> DataFrame:
    """Keep events with a user id (only null is dropped)."""
    return events.where(F.col("user_id").isNotNull())


def event_time_parse(events: DataFrame) -> DataFrame:
    """One row per distinct event-time text with its parsed timestamp."""
    return events.select("timestamp").distinct().withColumn("event_timestamp", event_time("timestamp"))


def with_event_date(events: DataFrame, name: str = "event_date") -> DataFrame:
    """Add the UTC date of the event time (null when the time is invalid)."""
    return events.withColumn(name, utc_date(event_time("timestamp")))


# Reference queries in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
CALENDAR_ENRICHMENT_SQL = f"""
SELECT *, hour(event_timestamp)::INT AS hour, (dayofweek(event_timestamp) + 1)::INT AS day_of_week
FROM (SELECT *, {event_time_sql()} AS event_timestamp FROM click_events)
"""

EVENT_TIME_PARSE_SQL = f"""
SELECT timestamp, {event_time_sql()} AS event_timestamp FROM (SELECT DISTINCT timestamp FROM click_events)
"""

IDENTIFIED_USER_EVENTS_SQL = "SELECT * FROM click_events WHERE user_id IS NOT NULL"
