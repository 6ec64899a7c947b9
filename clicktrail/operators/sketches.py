"""Bounded-memory estimates: quantiles, heavy hitters and distinct counts.

All three aggregate partially on the map side, so a hot group costs no more
than a cold one after the first stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of percentile_approx is 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_duration_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 dwell time per device type (rank error 1/accuracy)."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        events.groupBy("device_type")
        .agg(q.alias("q"))
        .select(
            "device_type",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_pages(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Every page holding at least ``share`` of all events, with its count.

    Page counts are exact: a hash aggregate with map-side combining is as
    cheap as a sketch here and never misses or over-counts a page.
    """
    total = events.agg(F.count(F.lit(1))).scalar()
    counts = events.where(F.col("page_url").isNotNull()).groupBy("page_url").agg(
        F.count(F.lit(1)).cast("double").alias("approx_count")
    )
    return counts.where(F.col("approx_count") >= F.lit(share) * total)


def approx_distinct(column: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count as a double; 0 when every value is null."""
    return F.approx_count_distinct(column, rsd).cast("double")
