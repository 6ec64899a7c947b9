"""Per-user activity, acquisition and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import event_time, event_time_sql, utc_date, utc_week_start


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user: events, distinct sessions, first and last activity, revenue, converting events."""
    v = F.col("conversion_value")
    return (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", "session_id", "conversion_value", event_time("timestamp").alias("t"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("t").alias("first_seen"),
            F.max("t").alias("last_seen"),
            F.sum(v).alias("revenue"),
            F.count_if(v > 0).alias("conversions"),
        )
    )


def top_users_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most events, ties by user id, with their distinct sessions."""
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"))
    )
    order = [F.desc("events"), F.asc("user_id")]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "user_id", "events", "sessions")


def _active(events: DataFrame, period) -> DataFrame:
    """Distinct (user, period) pairs of identified, timed rows; at most one row per user and period."""
    return (
        events.select("user_id", event_time("timestamp").alias("t"))
        .where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
        .select("user_id", period(F.col("t")).alias("period"))
        .distinct()
    )


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct users on their first day, and the others."""
    days = _active(events, utc_date)
    first = F.min("period").over(Window.partitionBy("user_id"))
    return (
        days.withColumn("first_day", first)
        .groupBy(F.col("period").alias("date"))
        .agg(
            F.count_if(F.col("period") == F.col("first_day")).alias("new_users"),
            F.count_if(F.col("period") != F.col("first_day")).alias("returning_users"),
        )
    )


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Users per first-visit week (Monday, UTC) active again ``week_offset`` weeks later."""
    weeks = _active(events, utc_week_start)
    cohort = weeks.withColumn("cohort_week", F.min("period").over(Window.partitionBy("user_id")))
    counts = cohort.groupBy(
        "cohort_week",
        (F.datediff("period", "cohort_week") / 7).cast("int").alias("week_offset"),
    ).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size)


# Reference queries in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
_TIMED = f"(SELECT *, {event_time_sql()} AS t FROM click_events)"

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions,
       min(t) AS first_seen, max(t) AS last_seen, sum(conversion_value) AS revenue,
       sum(CASE WHEN conversion_value > 0 THEN 1 ELSE 0 END)::BIGINT AS conversions
FROM {_TIMED} WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_USERS_BY_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY events DESC, user_id)::INT AS rank, user_id, events, sessions
FROM (SELECT user_id, count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions
      FROM click_events WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY rank LIMIT 20
"""

NEW_VS_RETURNING_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, t::DATE AS d FROM {_TIMED} WHERE user_id IS NOT NULL AND t IS NOT NULL),
f AS (SELECT user_id, min(d) AS first_day FROM a GROUP BY user_id)
SELECT d AS date, sum(CASE WHEN d = first_day THEN 1 ELSE 0 END)::BIGINT AS new_users,
       sum(CASE WHEN d <> first_day THEN 1 ELSE 0 END)::BIGINT AS returning_users
FROM a JOIN f USING (user_id) GROUP BY d
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', t)::DATE AS w FROM {_TIMED}
           WHERE user_id IS NOT NULL AND t IS NOT NULL),
c AS (SELECT user_id, min(w) AS cohort_week FROM a GROUP BY user_id),
g AS (SELECT cohort_week, ((w - cohort_week) // 7)::INT AS week_offset, count(*)::BIGINT AS users
      FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.*, (SELECT count(*) FROM c WHERE c.cohort_week = g.cohort_week)::BIGINT AS cohort_size FROM g
"""
