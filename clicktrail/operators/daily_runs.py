"""A daily traffic report kept up to date by one run for each landing day.

Events keep landing for days after they happened, so each run changes the report
of several dates.  A run stores what landed on its day under ``<table>/landed``, as one row for each date and
user, and marks users who are new to a date.  Then it replaces those dates in the report under
``<table>/report``, which is partitioned by date, and leaves all others as they are.  Running a
day again replaces the same rows and dates with the same content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import MICROS_PER_DAY, event_time, event_time_sql, utc_date
from clicktrail.workspace import path_exists

EPOCH = dt.date(1970, 1, 1)
LANDED = "user_id string, events bigint, revenue double, new_to_date boolean, run_date date, date date"


def landing_days(events: DataFrame) -> list[dt.date]:
    """The UTC dates on which events landed, in order: one value for each day of the table's life."""
    return sorted(r.day for r in events.select(utc_date("processing_time").alias("day")).distinct().collect())


def run_landing_day(events: DataFrame, run_date: dt.date, table: str) -> None:
    """Add the events that landed on ``run_date`` to the report kept in ``table``."""
    spark = events.sparkSession
    midnight = (run_date - EPOCH).days * MICROS_PER_DAY
    landed = F.col("processing_time")
    today = (
        events.where((landed >= F.timestamp_micros(F.lit(midnight)))
                     & (landed < F.timestamp_micros(F.lit(midnight + MICROS_PER_DAY))))
        .select("user_id", "conversion_value", event_time("timestamp").alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy(utc_date("t").alias("date"), "user_id")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("conversion_value").alias("revenue"))
    )
    first_seen = F.col("user_id").isNotNull()
    landed_rows, this_run = f"{table}/landed", f"{table}/landed/run_date={run_date}"
    if path_exists(spark, landed_rows):
        known = spark.read.schema(LANDED).parquet(landed_rows).where((F.col("run_date") < F.lit(run_date)) & F.col("new_to_date"))
        today = today.join(known.select("date", "user_id", F.lit(True).alias("known")), ["date", "user_id"], "left")
        first_seen = first_seen & F.col("known").isNull()
    today.select("date", "user_id", "events", "revenue", first_seen.alias("new_to_date")).write.mode("overwrite").partitionBy(
        "date").parquet(this_run)
    touched = [r.date for r in spark.read.schema(LANDED).option("basePath", landed_rows).parquet(this_run).select("date").distinct().collect()]
    if touched:
        # Only the folders of these dates are read and replaced.
        _totals(spark.read.schema(LANDED).parquet(landed_rows).where(F.col("date").isin(touched))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{table}/report")


def _totals(landed_rows: DataFrame) -> DataFrame:
    return landed_rows.groupBy("date").agg(
        F.sum("events").alias("events"), F.count_if("new_to_date").alias("active_users"), F.sum("revenue").alias("revenue")).coalesce(1)


def reported_by_run(spark: SparkSession, table: str) -> DataFrame:
    """What every run reported: for each date it touched, the new events and the totals of all events landed so far."""
    so_far = Window.partitionBy("date").orderBy("run_date")
    return (
        spark.read.schema(LANDED).parquet(f"{table}/landed").groupBy("run_date", "date")
        .agg(F.sum("events").alias("new_events"), F.count_if("new_to_date").alias("new_users"), F.sum("revenue").alias("added"))
        .select(
            "run_date",
            "date",
            "new_events",
            F.sum("new_events").over(so_far).alias("events"),
            F.sum("new_users").over(so_far).alias("active_users"),
            F.sum("added").over(so_far).alias("revenue"),
        )
    )


def current_report(spark: SparkSession, table: str) -> DataFrame:
    """The report as of the latest run: events, distinct users and revenue per date."""
    return spark.read.parquet(f"{table}/report").select("date", "events", "active_users", "revenue")


# Reference query in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
DAILY_REPORT_RUNS_SQL = f"""
WITH e AS (SELECT processing_time::DATE AS run_date, ({event_time_sql()})::DATE AS date, user_id, conversion_value
           FROM click_events),
r AS (SELECT run_date, date, count(*)::BIGINT AS new_events FROM e WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT r.run_date, r.date, r.new_events, count(*)::BIGINT AS events,
       count(DISTINCT e.user_id)::BIGINT AS active_users, sum(e.conversion_value) AS revenue
FROM r JOIN e ON e.date = r.date AND e.run_date <= r.run_date GROUP BY 1, 2, 3
"""
