"""Declared schemas of click events and of the broker envelope."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a live click event, in declared order.
TEXT_FIELDS = [
    "timestamp",
    "user_id",
    "session_id",
    "page_url",
    "referrer",
    "user_agent",
    "ip_address",
    "country",
    "city",
    "device_type",
]

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [
        T.StructField("duration_seconds", T.IntegerType()),
        T.StructField("is_bounce", T.BooleanType()),
        T.StructField("conversion_value", T.DoubleType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# The 8-field compact event used by the history export and the running-totals job.
COMPACT_FIELDS = [
    "timestamp",
    "user_id",
    "session_id",
    "page_url",
    "referrer",
    "device_type",
    "duration_seconds",
    "conversion_value",
]
COMPACT_SCHEMA = T.StructType([EVENT_SCHEMA[name] for name in COMPACT_FIELDS])

# A landed event: the 13 fields plus the micro-batch time it landed at.
LANDED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("processing_time", T.TimestampType())]
)
LANDED_FIELDS = [f.name for f in LANDED_SCHEMA.fields]

# Records as Spark's Kafka source yields them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One physical line of a JSON Lines history export file.
HISTORY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Offset log of stream queries: one row per micro-batch and topic partition.
COMMIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("committed", T.BooleanType()),
    ]
)
