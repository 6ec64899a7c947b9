"""Consecutive row numbers without ordering all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, part: str, within: list[str]) -> DataFrame:
    """``rows`` with ``row_number`` from 0 within each group of ``within``, in the order they are read.

    ``part`` tells apart the stretches of a group that are read by one task each, and
    sorts them.  A row's number is its place in its part plus the rows of the
    group's earlier parts, so only one count for each part is gathered per group.
    """
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    parts = placed.groupBy(*within, part).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*within, part, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(starts, [*within, part]).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("row_number"))
