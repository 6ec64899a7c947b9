"""Broker records: decoding, raw views and encoding.

Records have the Kafka source shape (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  Payloads are
UTF-8 JSON objects, one click event each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.json import decode_columns, decode_payload_columns, payload_decodes, payload_text
from clicktrail.functions.text import utf8_text
from clicktrail.functions.time import event_time
from clicktrail.schema import COMPACT_SCHEMA, EVENT_FIELDS, EVENT_SCHEMA


def decode_messages(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """One row per record: partition, offset and the decoded fields (all null when undecodable)."""
    return decode_payload_columns(messages, "value", schema, keep=["partition", "offset"])


def decode_compact(messages: DataFrame) -> DataFrame:
    """Decode with the 8-field compact schema."""
    return decode_messages(messages, COMPACT_SCHEMA)


def decoded_events(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Only records whose payload decodes, with the 13 fields and ``extra`` envelope columns."""
    decodable = messages.where(payload_decodes("value"))
    return decode_columns(decodable, payload_text("value"), EVENT_SCHEMA, keep=list(extra or []))


def topic_replay(messages: DataFrame) -> DataFrame:
    """Every record with its broker timestamp and decoded fields."""
    renamed = messages.withColumnRenamed("timestamp", "broker_timestamp")
    return decode_payload_columns(renamed, "value", EVENT_SCHEMA, keep=["partition", "offset", "broker_timestamp"])


def raw_envelope(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (U+FFFD for invalid bytes) with the broker timestamp."""
    return messages.select(
        "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"), "timestamp"
    )


def raw_payload(messages: DataFrame) -> DataFrame:
    """The value alone as UTF-8 text."""
    return messages.select("partition", "offset", utf8_text("value").alias("value"))


def with_event_time(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("event_timestamp", event_time("timestamp"))


def encode_events(events: DataFrame) -> DataFrame:
    """Unkeyed UTF-8 JSON messages, one per event; null fields are left out of the object."""
    body = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]))
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
    )
