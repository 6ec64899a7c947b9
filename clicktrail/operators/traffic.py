"""Traffic profiles of landed events by time, country and operating system.

Event time comes from the ``timestamp`` text (see ``functions.time``); hours,
weekdays and dates are UTC.  Rows whose time does not parse form their own null
group where a report keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.text import os_family
from clicktrail.functions.time import event_time, event_time_sql, utc_date, utc_day_of_week, utc_hour, utc_hour_start


def _clicks_and_dwell():
    return [F.count(F.lit(1)).alias("total_clicks"), F.avg("duration_seconds").alias("avg_duration")]


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Events and mean dwell time by UTC hour of day, all dates pooled."""
    return (
        events.select(utc_hour(event_time("timestamp")).alias("hour"), "duration_seconds")
        .groupBy("hour")
        .agg(*_clicks_and_dwell())
        .orderBy(F.asc_nulls_first("hour"))
    )


def weekday_traffic(events: DataFrame) -> DataFrame:
    """Events and mean dwell time by UTC day of week (1 = Sunday), all weeks pooled."""
    return (
        events.select(utc_day_of_week(event_time("timestamp")).alias("day_of_week"), "duration_seconds")
        .groupBy("day_of_week")
        .agg(*_clicks_and_dwell())
        .orderBy(F.asc_nulls_first("day_of_week"))
    )


def weekday_hour_traffic(events: DataFrame) -> DataFrame:
    """Heat map: events and mean dwell time per (day of week, hour)."""
    ts = event_time("timestamp")
    return (
        events.select(utc_day_of_week(ts).alias("day_of_week"), utc_hour(ts).alias("hour"), "duration_seconds")
        .groupBy("day_of_week", "hour")
        .agg(*_clicks_and_dwell())
    )


def traffic_by_date_hour(events: DataFrame) -> DataFrame:
    """Events, distinct users and revenue for each UTC date-hour with events."""
    ts = event_time("timestamp")
    return (
        events.select(ts.alias("t"), "user_id", "conversion_value")
        .where(F.col("t").isNotNull())
        .groupBy(utc_hour_start("t").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("conversion_value").alias("revenue"),
        )
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and events per UTC calendar day."""
    ts = event_time("timestamp")
    return (
        events.select(ts.alias("t"), "user_id")
        .where(F.col("t").isNotNull())
        .groupBy(utc_date("t").alias("date"))
        .agg(F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))
    )


def traffic_by_country(events: DataFrame) -> DataFrame:
    """Events, distinct users and revenue per country code exactly as sent."""
    return events.groupBy("country").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.sum("conversion_value").alias("revenue"),
    )


def traffic_by_os(events: DataFrame) -> DataFrame:
    """Events, distinct sessions and converting events per operating-system family."""
    return (
        events.select(os_family("user_agent").alias("os"), "session_id", "conversion_value")
        .groupBy("os")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(F.col("conversion_value") > 0).alias("conversions"),
        )
    )


# Reference queries in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
_TIMED = f"(SELECT *, {event_time_sql()} AS t FROM click_events)"

HOURLY_TRAFFIC_SQL = f"""
SELECT hour(t)::INT AS hour, count(*)::BIGINT AS total_clicks, avg(duration_seconds) AS avg_duration
FROM {_TIMED} GROUP BY 1
"""

WEEKDAY_TRAFFIC_SQL = f"""
SELECT (dayofweek(t) + 1)::INT AS day_of_week, count(*)::BIGINT AS total_clicks,
       avg(duration_seconds) AS avg_duration
FROM {_TIMED} GROUP BY 1
"""

WEEKDAY_HOUR_TRAFFIC_SQL = f"""
SELECT (dayofweek(t) + 1)::INT AS day_of_week, hour(t)::INT AS hour, count(*)::BIGINT AS total_clicks,
       avg(duration_seconds) AS avg_duration
FROM {_TIMED} GROUP BY 1, 2
"""

TRAFFIC_BY_DATE_HOUR_SQL = f"""
SELECT date_trunc('hour', t) AS hour_start, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users, sum(conversion_value) AS revenue
FROM {_TIMED} WHERE t IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT t::DATE AS date, count(DISTINCT user_id)::BIGINT AS active_users, count(*)::BIGINT AS events
FROM {_TIMED} WHERE t IS NOT NULL GROUP BY 1
"""

TRAFFIC_BY_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
       sum(conversion_value) AS revenue
FROM click_events GROUP BY country
"""

TRAFFIC_BY_OS_SQL = """
SELECT CASE WHEN user_agent IS NULL THEN NULL
            WHEN contains(user_agent, 'Android') THEN 'android'
            WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') THEN 'ios'
            WHEN contains(user_agent, 'Windows') THEN 'windows'
            WHEN contains(user_agent, 'Mac OS X') THEN 'macos'
            WHEN contains(user_agent, 'Linux') OR contains(user_agent, 'X11') THEN 'linux'
            ELSE 'other' END AS os,
       count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions,
       sum(CASE WHEN conversion_value > 0 THEN 1 ELSE 0 END)::BIGINT AS conversions
FROM click_events GROUP BY 1
"""
