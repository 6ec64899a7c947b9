"""Batch jobs over the broker records ``click_messages`` and the offset log ``stream_commits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import offsets, quality
from clicktrail.sources import messages
from clicktrail.sources.tables import click_messages, stream_commits


def decode_full_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record with partition, offset and the 13 decoded event fields."""
    return messages.decode_messages(click_messages(spark, tables_dir))


def decode_compact_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record with partition, offset and the 8 compact fields."""
    return messages.decode_compact(click_messages(spark, tables_dir))


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the topic with its broker time and decoded fields."""
    return messages.topic_replay(click_messages(spark, tables_dir))


def raw_envelope_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every record as UTF-8 text, with the broker time."""
    return messages.raw_envelope(click_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records an ingest job must set aside, each with its first failed check."""
    return quality.quarantine_bad_messages(click_messages(spark, tables_dir))


def dedupe_repeated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per set of byte-identical retries, with the number of copies."""
    return quality.dedupe_repeated_messages(click_messages(spark, tables_dir))


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared payload members that appear and declared members that are missing."""
    return quality.schema_drift_fields(click_messages(spark, tables_dir))


def event_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per bucket of broker time minus event time."""
    return quality.event_lateness_profile(click_messages(spark, tables_dir))


def partition_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, payload bytes and offset range per topic partition and broker hour."""
    return quality.partition_throughput(click_messages(spark, tables_dir))


def resume_after_stop(spark: SparkSession, tables_dir: str, query_name: str = "page_totals") -> DataFrame:
    """Records the restarted stream query ``query_name`` still has to read, from its offset log."""
    return offsets.resume_after_stop(
        stream_commits(spark, tables_dir), click_messages(spark, tables_dir), query_name
    )


def commit_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset runs each stream query's committed batches never read, or read twice."""
    return offsets.commit_log_audit(stream_commits(spark, tables_dir), click_messages(spark, tables_dir))


def report_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream query and day: how old records were when it read them, and how many it never read."""
    return offsets.report_freshness(stream_commits(spark, tables_dir), click_messages(spark, tables_dir))
