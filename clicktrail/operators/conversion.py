"""Conversion and bounce measures per referrer, device or both.

``total_visits`` counts events, not sessions.  ``avg_conversion`` is the mean of
all non-null values, zeros included, so it is revenue per event.  An event
converts when ``conversion_value > 0``; a bounce is the event's own flag.
Rates are unrounded percentages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE = "conversion_value"


def _rate(part: str, whole: str) -> Column:
    return F.col(part) * F.lit(100.0) / F.col(whole)


def conversion_by(events: DataFrame, key: str, with_rate: bool = True) -> DataFrame:
    """Visits, revenue, mean value per event and (optionally) conversions and rate per ``key``."""
    v = F.col(VALUE)
    measures = [
        F.count(F.lit(1)).alias("total_visits"),
        F.sum(v).alias("total_revenue"),
        F.avg(v).alias("avg_conversion"),
    ]
    if with_rate:
        measures.append(F.count_if(v > 0).alias("conversions"))
    out = events.groupBy(key).agg(*measures)
    if with_rate:
        out = out.withColumn("conversion_rate", _rate("conversions", "total_visits"))
    return out


def conversion_by_referrer(events: DataFrame) -> DataFrame:
    return conversion_by(events, "referrer").orderBy(
        F.desc("conversion_rate"), F.asc_nulls_first("referrer")
    )


def conversion_by_device(events: DataFrame) -> DataFrame:
    return conversion_by(events, "device_type", with_rate=False).orderBy(
        F.desc_nulls_last("total_revenue"), F.asc_nulls_first("device_type")
    )


def bounce_rate_by(events: DataFrame, key: str = "referrer") -> DataFrame:
    """Events, bounces and bounce rate per ``key``; a null flag is not a bounce."""
    return (
        events.groupBy(key)
        .agg(F.count(F.lit(1)).alias("total_visits"), F.count_if(F.col("is_bounce")).alias("bounces"))
        .withColumn("bounce_rate", _rate("bounces", "total_visits"))
    )


_LEVELS = {0: "referrer_device", 1: "referrer", 2: "device", 3: "all"}


def conversion_cube(events: DataFrame) -> DataFrame:
    """Conversion measures by referrer and device with every subtotal.

    The events are aggregated once to the finest (referrer, device) level; the
    subtotals roll up from that small table, so the raw rows are never expanded.
    """
    v = F.col(VALUE)
    finest = events.groupBy("referrer", "device_type").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum(v).alias("revenue"),
        F.count_if(v > 0).alias("converting"),
    )
    level = F.lit(None).cast("string")
    gid = F.grouping_id("referrer", "device_type")
    rolled = finest.cube("referrer", "device_type").agg(
        gid.alias("gid"),
        F.sum("visits").alias("total_visits"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("converting").alias("conversions"),
    )
    for g, name in _LEVELS.items():
        level = F.when(F.col("gid") == g, F.lit(name)).otherwise(level)
    return rolled.select(
        level.alias("level"),
        "referrer",
        "device_type",
        F.col("total_visits").cast("bigint").alias("total_visits"),
        "total_revenue",
        F.col("conversions").cast("bigint").alias("conversions"),
        _rate("conversions", "total_visits").alias("conversion_rate"),
    )


# Reference queries in DuckDB SQL over a view named ``click_events``.
CONVERSION_BY_REFERRER_SQL = """
SELECT referrer, count(*)::BIGINT AS total_visits, sum(conversion_value) AS total_revenue,
       avg(conversion_value) AS avg_conversion,
       sum(CASE WHEN conversion_value > 0 THEN 1 ELSE 0 END)::BIGINT AS conversions,
       sum(CASE WHEN conversion_value > 0 THEN 1 ELSE 0 END) * 100.0 / count(*) AS conversion_rate
FROM click_events GROUP BY referrer
"""

CONVERSION_BY_DEVICE_SQL = """
SELECT device_type, count(*)::BIGINT AS total_visits, sum(conversion_value) AS total_revenue,
       avg(conversion_value) AS avg_conversion
FROM click_events GROUP BY device_type
"""

BOUNCE_RATE_BY_REFERRER_SQL = """
SELECT referrer, count(*)::BIGINT AS total_visits,
       sum(CASE WHEN is_bounce THEN 1 ELSE 0 END)::BIGINT AS bounces,
       sum(CASE WHEN is_bounce THEN 1 ELSE 0 END) * 100.0 / count(*) AS bounce_rate
FROM click_events GROUP BY referrer
"""

CONVERSION_CUBE_SQL = """
SELECT CASE grouping(referrer, device_type) WHEN 0 THEN 'referrer_device' WHEN 1 THEN 'referrer'
            WHEN 2 THEN 'device' ELSE 'all' END AS level,
       referrer, device_type, count(*)::BIGINT AS total_visits, sum(conversion_value) AS total_revenue,
       sum(CASE WHEN conversion_value > 0 THEN 1 ELSE 0 END)::BIGINT AS conversions,
       sum(CASE WHEN conversion_value > 0 THEN 1 ELSE 0 END) * 100.0 / count(*) AS conversion_rate
FROM click_events GROUP BY CUBE (referrer, device_type)
"""
