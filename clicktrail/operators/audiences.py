"""Who visits when, and from where: stored daily audiences, shared audiences of referrers, and busiest moments.

Distinct visitors do not add up over days, nor do percentiles.  Sketches do: each date
keeps one small sketch of its visitors and one of its dwell times, and any range of
dates merges those instead of reading its events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import MICROS_PER_DAY, event_time, utc_date
from clicktrail.operators.sessions import GAP_SESSIONS_SQL

#: Binary logarithms of sketch sizes; the standard error of either is below 1%.
VISITOR_BITS = 14
AUDIENCE_BITS = 14
#: Rank error of dwell-time percentiles is about 0.3%.
DWELL_SIZE = 1000
MICROS_PER_MINUTE = 60_000_000


def refresh_daily_audiences(events: DataFrame, folder: str, dates: list[dt.date] | None = None) -> None:
    """Store one summary for each UTC date of event time: rows, visitors and dwell times.

    ``dates`` names those that received events since the last time.  Only their summaries are
    replaced, from all their events, so a refresh that runs twice changes nothing.
    """
    dated = events.select("user_id", "duration_seconds", utc_date(event_time("timestamp")).alias("date")).where("date is not null")
    if dates is not None:
        dated = dated.where(F.col("date").isin(dates))
    dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("duration_seconds").alias("timed"),
        F.hll_sketch_agg("user_id", VISITOR_BITS).alias("visitors"),
        F.kll_sketch_agg_bigint(F.col("duration_seconds").cast("long"), DWELL_SIZE).alias("dwell"),
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(folder)


def audience_between(spark: SparkSession, folder: str, ranges: DataFrame | None = None) -> DataFrame:
    """Events, distinct visitors and dwell-time percentiles for date ranges, from the stored summaries alone.

    ``ranges`` has ``from_date`` and ``to_date``, both included; without it every range between two stored dates is answered.
    """
    days = spark.read.parquet(folder)
    if ranges is None:
        ranges = days.select(F.col("date").alias("from_date")).join(days.select(F.col("date").alias("to_date")), F.col("from_date") <= F.col("to_date"))
    merged = ranges.join(days, F.col("date").between(F.col("from_date"), F.col("to_date"))).groupBy("from_date", "to_date").agg(
        F.sum("events").alias("events"),
        F.sum("timed").alias("timed"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("approx_users"),
        F.kll_merge_agg_bigint(F.when(F.col("timed") > 0, F.col("dwell")), DWELL_SIZE).alias("dwell"),
    )
    percentiles = [F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("dwell", F.lit(q))).cast("int").alias(name)
                   for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))]
    return merged.select("from_date", "to_date", "events", "approx_users", *percentiles)


def referrer_audience_overlap(events: DataFrame) -> DataFrame:
    """For every two referrers: visitors that both brought, and those that only one of them did."""
    audiences = events.where("referrer is not null and user_id is not null").groupBy("referrer").agg(
        F.theta_sketch_agg("user_id", AUDIENCE_BITS).alias("users"))
    a = audiences.select(F.col("referrer").alias("referrer_a"), F.col("users").alias("a"))
    b = audiences.select(F.col("referrer").alias("referrer_b"), F.col("users").alias("b"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, F.col("referrer_a") < F.col("referrer_b")).select(
        "referrer_a", "referrer_b", size(F.theta_intersection("a", "b")).alias("approx_both"),
        size(F.theta_difference("a", "b")).alias("approx_only_a"), size(F.theta_difference("b", "a")).alias("approx_only_b"))


def peak_visitors_per_day(visits: DataFrame) -> DataFrame:
    """The most visitors on the site at once on each UTC date, and the first instant at which they were.

    ``visits`` has ``session_start`` and ``session_end``, both included, and no two visits of a visitor overlap.  Arrivals
    and departures are summed up for each instant, then for each minute.  The visitors present when
    a minute begins come from the sums of the minutes before, so no task orders a whole day's visits.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    days = F.sequence(F.floor(start / MICROS_PER_DAY), F.floor(end / MICROS_PER_DAY))
    stays = visits.select(start.alias("start"), end.alias("end"), F.explode(days).alias("day")).select(
        "day", F.greatest("start", F.col("day") * MICROS_PER_DAY).alias("start"), F.least("end", (F.col("day") + 1) * MICROS_PER_DAY - 1).alias("end"))
    moves = stays.select("day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change")))).alias("m"))
    instants = moves.groupBy("day", "m.at").agg(F.sum("m.change").alias("change")).withColumn("minute", F.floor(F.col("at") / MICROS_PER_MINUTE))
    so_far = Window.partitionBy("day", "minute").orderBy("at")
    minutes = instants.withColumn("present", F.sum("change").over(so_far)).groupBy("day", "minute").agg(
        F.sum("change").alias("change"), F.max(F.struct("present", (-F.col("at")).alias("earlier"))).alias("top"))
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    there = F.col("top.present") + F.coalesce(F.sum("change").over(before), F.lit(0))
    peaks = minutes.select("day", F.struct(there.alias("present"), "top.earlier").alias("peak")).groupBy("day").agg(F.max("peak").alias("peak"))
    return peaks.select(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("peak.present").alias("peak_visitors"),
                        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_time"))


# Reference query in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
PEAK_VISITORS_PER_DAY_SQL = f"""
WITH visits AS ({GAP_SESSIONS_SQL}),
stays AS (SELECT day::DATE AS date, greatest(session_start, day) AS s, least(session_end, day + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS e
          FROM visits, unnest(generate_series(date_trunc('day', session_start), date_trunc('day', session_end), INTERVAL 1 DAY)) AS d(day)),
moves AS (SELECT date, s AS moment, 1 AS change FROM stays UNION ALL SELECT date, e + INTERVAL 1 MICROSECOND, -1 FROM stays),
instants AS (SELECT date, moment, sum(change) AS change FROM moves GROUP BY 1, 2),
present AS (SELECT date, moment, sum(change) OVER (PARTITION BY date ORDER BY moment) AS n FROM instants)
SELECT date, max(n)::BIGINT AS peak_visitors, arg_max(moment, (n, -epoch_us(moment))) AS peak_time FROM present GROUP BY date
"""
