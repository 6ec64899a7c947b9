"""Sending events to the click topic at a fixed rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.numbering import number_rows
from clicktrail.sources.messages import encode_events


def paced_topic_handler(folder: str, start: dt.datetime, events_per_second: float = 10, topic: str = "clickstream"):
    """``foreachBatch`` handler that writes events as records of a topic folder, evenly spaced in time.

    Records have the Kafka source shape.  Offsets go on from batch to batch, and the
    record at offset n carries the time ``start + n / events_per_second``.  A batch
    that runs again replaces its own records.
    """

    def handle(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        sent = spark.read.parquet(folder).where(F.col("batch_id") < batch_id).count() if batch_id else 0
        records = number_rows(encode_events(events).withColumn("task", F.spark_partition_id()), "task", [])
        offset = F.col("row_number") + F.lit(sent)
        records.select(
            "key", "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"), offset.alias("offset"),
            F.timestamp_micros(F.unix_micros(F.lit(start)) + F.round(offset * (1_000_000 / events_per_second)).cast("long")).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return handle
