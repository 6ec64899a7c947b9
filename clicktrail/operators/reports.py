"""The batch report bundle and the chart series exported from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators import conversion, sessions, traffic
from clicktrail.operators.conversion import CONVERSION_BY_DEVICE_SQL
from clicktrail.operators.traffic import HOURLY_TRAFFIC_SQL

def report_bundle(events: DataFrame) -> dict[str, DataFrame]:
    """Journeys, entry and exit pages, conversion by referrer and device, hour and weekday traffic.

    Each report scans only the columns it needs, so the input is never held in memory.
    """
    return {
        "session_journeys": sessions.session_journeys(events),
        "entry_pages": sessions.entry_pages(events),
        "exit_pages": sessions.exit_pages(events),
        "conversion_by_referrer": conversion.conversion_by_referrer(events),
        "conversion_by_device": conversion.conversion_by_device(events),
        "hourly_traffic": traffic.hourly_traffic(events),
        "weekday_traffic": traffic.weekday_traffic(events),
    }


# Rows shown per report: the ten leading entry and exit pages, all 24 hours, 20 rows otherwise.
DISPLAY_ROWS = {"entry_pages": 10, "exit_pages": 10, "hourly_traffic": 24}


def show_bundle(bundle: dict[str, DataFrame], rows: int = 20) -> None:
    """Print the leading rows of every report (entry and exit pages ranked by sessions)."""
    for name, df in bundle.items():
        print(f"== {name}")
        if name in ("entry_pages", "exit_pages"):
            df = df.orderBy(F.desc("count"), F.asc_nulls_first(df.columns[0]))
        df.show(DISPLAY_ROWS.get(name, rows), truncate=False)


def write_bundle(bundle: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write every report of a bundle as a Parquet table under ``root``."""
    paths = {}
    for name, df in bundle.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def chart_series(hourly: DataFrame, by_device: DataFrame) -> DataFrame:
    """Long table of the two chart series: clicks by hour, revenue by device."""
    clicks = hourly.select(
        F.lit("hourly_clicks").alias("series"),
        F.col("hour").cast("string").alias("x"),
        F.col("total_clicks").cast("double").alias("y"),
    )
    revenue = by_device.select(
        F.lit("device_revenue").alias("series"),
        F.col("device_type").alias("x"),
        F.col("total_revenue").cast("double").alias("y"),
    )
    return clicks.unionByName(revenue)


# Reference query in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
CHART_SERIES_SQL = f"""
SELECT 'hourly_clicks' AS series, CAST(hour AS VARCHAR) AS x, total_clicks::DOUBLE AS y FROM ({HOURLY_TRAFFIC_SQL})
UNION ALL
SELECT 'device_revenue' AS series, device_type AS x, total_revenue AS y FROM ({CONVERSION_BY_DEVICE_SQL})
"""
