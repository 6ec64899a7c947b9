"""Jobs that write tables: the report bundle, date-partitioned events, the merged history, topic folders."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import audiences, conversion, daily_runs, forecast, reports, storage, traffic
from clicktrail.sources import messages as msg
from clicktrail.sources.tables import click_events, click_messages
from clicktrail.streaming import runner
from clicktrail.streaming.producer import paced_topic_handler
from clicktrail.workspace import job_folder


def batch_report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and write the seven batch reports over one input; returns each report's row count."""
    root = job_folder(spark, "batch_report")
    paths = reports.write_bundle(reports.report_bundle(click_events(spark, tables_dir)), root)
    counts = [
        spark.read.parquet(path).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = click_events(spark, tables_dir)
    return reports.chart_series(traffic.hourly_traffic(events), conversion.conversion_by_device(events))


def partition_events_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events rewritten into a table partitioned by event date, read back."""
    path = f"{job_folder(spark, 'events_by_date')}/table"
    storage.write_by_event_date(click_events(spark, tables_dir), path)
    return storage.read_by_event_date(spark, path)


def event_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events and decodable topic records merged into one history, each distinct event once."""
    target = f"{job_folder(spark, 'event_history')}/table"
    decoded = msg.decoded_events(click_messages(spark, tables_dir))
    return storage.merge_event_history(spark, [click_events(spark, tables_dir), decoded], target)


def encode_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events encoded as broker messages and written to a topic folder (Kafka record shape)."""
    folder = f"{job_folder(spark, 'encoded_topic')}/clickstream"
    encoded = msg.encode_events(click_events(spark, tables_dir))
    topic = encoded.select(
        "key",
        "value",
        F.lit("clickstream").alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    topic.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select("key", "value")


def rate_event_stream(spark: SparkSession, tables_dir: str, events_per_second: int = 5) -> DataFrame:
    """Send the landed events to a topic folder as a stream, ``events_per_second`` of them for each second of broker time.

    Broker time starts where the landed table ends.
    """
    root = job_folder(spark, "event_producer")
    events = click_events(spark, tables_dir)
    start = events.agg(F.max("processing_time")).first()[0] or dt.datetime.now()
    # A pattern, because the stream source takes a plain path for a folder.
    stream = spark.readStream.schema(events.schema).parquet(f"{tables_dir.rstrip('/')}/click_events.parque[t]")
    runner.finish(runner.foreach_batch(stream, "event_producer", f"{root}/checkpoint",
                                       paced_topic_handler(f"{root}/clickstream", start, events_per_second)))
    return spark.read.parquet(f"{root}/clickstream").drop("batch_id")


def daily_report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily traffic report run once for each landing day, and what every run reported."""
    table = f"{job_folder(spark, 'daily_report')}/table"
    events = click_events(spark, tables_dir)
    for day in daily_runs.landing_days(events):
        daily_runs.run_landing_day(events, day, table)
    return daily_runs.reported_by_run(spark, table)


def date_range_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors and dwell-time percentiles of every date range, from newly stored daily summaries."""
    folder = job_folder(spark, "daily-audiences")
    audiences.refresh_daily_audiences(click_events(spark, tables_dir), folder)
    return audiences.audience_between(spark, folder)


def purchase_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2025, 6, 23)) -> DataFrame:
    """Chance of a purchase after a visit's first three page views, for visits since ``cutoff``, by a stored model of those before."""
    return forecast.purchase_forecast(click_events(spark, tables_dir), f"{job_folder(spark, 'purchase_forecast')}/model", cutoff)
