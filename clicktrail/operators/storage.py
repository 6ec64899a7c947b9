"""Writing landed events: date-partitioned tables and an idempotent event history merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.time import event_time, utc_date
from clicktrail.operators.quality import copies_together
from clicktrail.schema import EVENT_FIELDS, LANDED_FIELDS
from clicktrail.workspace import path_exists


def write_by_event_date(events: DataFrame, path: str) -> None:
    """Write landed events partitioned by the UTC date of their event time, replacing earlier output.

    Rows are clustered by date before writing, so each task writes files of
    few dates.  The clustering is a ``rebalance``: adaptive execution splits a
    date that holds many rows into several tasks of the advisory partition
    size, so a busy day is never written by one task.  Rows without a valid
    event time go to the null-date partition.
    """
    dated = events.select(*LANDED_FIELDS, utc_date(event_time("timestamp")).alias("event_date"))
    (
        dated.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_by_event_date(spark: SparkSession, path: str, first=None, last=None) -> DataFrame:
    """Read a date-partitioned event table; a date range prunes the partitions read."""
    df = spark.read.parquet(path)
    if first is not None:
        df = df.where(F.col("event_date") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("event_date") <= F.lit(last))
    return df.select(*LANDED_FIELDS, "event_date")


def _same_event(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in EVENT_FIELDS])


def merge_event_history(spark: SparkSession, sources: list[DataFrame], target: str) -> DataFrame:
    """Merge event sources into the history table at ``target``; each distinct event is stored once.

    Sources carry the 13 event fields.  Distinct events (null equal to null)
    are counted across the sources.  Only events that are new, or that now have
    more copies than stored, are appended, so running the merge again with the
    same inputs, or after a stop part-way, adds nothing.  Returns the merged
    table, each event with its highest count.
    """
    union = reduce(DataFrame.unionByName, [s.select(*EVENT_FIELDS) for s in sources])
    fresh = copies_together(union).groupBy(*EVENT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    stored = spark.read.parquet(target) if path_exists(spark, target) else None
    if stored is not None:
        fresh = fresh.join(stored, _same_event(fresh, stored) & (stored["copies"] >= fresh["copies"]), "left_anti")
    fresh.write.mode("append").parquet(target)
    merged = spark.read.parquet(target)
    # The first merge stores each event once; only later ones add rows for events that have more copies now.
    return merged if stored is None else copies_together(merged).groupBy(*EVENT_FIELDS).agg(F.max("copies").alias("copies"))
