"""Data-quality jobs on broker records and landed events.

Quarantine reasons, schema drift, producer retries, repeated deliveries,
lateness of events at the broker and per-partition throughput.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.json import payload_decodes, payload_text, with_wrong_kind
from clicktrail.functions.text import utf8_text
from clicktrail.functions.time import event_time, utc_hour_start
from clicktrail.schema import EVENT_FIELDS, EVENT_SCHEMA, LANDED_FIELDS

TIMESTAMP_ONLY = T.StructType([EVENT_SCHEMA["timestamp"]])
#: Events that one task groups by all their fields; it holds about 1 KB of memory for each.
EVENTS_A_TASK = 100_000


def quarantine_reason(messages: DataFrame) -> DataFrame:
    """Every record with ``reason``: the first failed check, or null when it passes.

    Checks in order: ``tombstone`` (no value), ``undecodable`` (not UTF-8 holding
    one JSON object), ``bad_type`` (a declared member of the wrong JSON kind),
    ``no_event_time`` (event time missing or invalid).
    """
    staged = messages.withColumn("_decodes", payload_decodes("value"))
    text = F.when(F.col("_decodes"), payload_text("value"))
    checked = with_wrong_kind(staged, text, "_wrong_kind").withColumn(
        "_time_text", F.from_json(text, TIMESTAMP_ONLY)["timestamp"]
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("_decodes"), F.lit("undecodable"))
        .when(F.col("_wrong_kind"), F.lit("bad_type"))
        .when(event_time("_time_text").isNull(), F.lit("no_event_time"))
    )
    return checked.withColumn("reason", reason).drop("_decodes", "_wrong_kind", "_time_text")


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Records an ingest job must set aside, each with one reason and its payload text.

    Failing rows are kept by exploding a one-or-zero element array rather than
    by a filter: a filter on ``reason`` would be pushed below the checks and
    re-evaluate every JSON parse inside it.
    """
    return quarantine_reason(messages).select(
        "partition",
        "offset",
        F.explode(F.array_compact(F.array("reason"))).alias("reason"),
        utf8_text("value").alias("value"),
    )


def dedupe_repeated_messages(messages: DataFrame) -> DataFrame:
    """One row per set of records with equal key and value bytes: the earliest copy and the count.

    Payloads are not shuffled whole.  A first pass groups records by a 64-bit
    hash of key and value plus both lengths (about 30 bytes per record); a
    record alone in its hash group has no copy.  Only the records sharing a
    hash group (retries, and the rare hash collision) go through a second,
    exact grouping on the bytes themselves.
    """
    first = F.min(F.struct("offset", "partition"))
    records = messages.where(F.col("value").isNotNull()).select(
        "partition",
        "offset",
        "key",
        "value",
        F.xxhash64("key", "value").alias("h"),
        F.octet_length("value").alias("value_len"),
        F.coalesce(F.octet_length("key"), F.lit(-1)).alias("key_len"),
    )
    signature = ["h", "value_len", "key_len"]
    by_signature = records.groupBy(*signature).agg(F.count(F.lit(1)).alias("n"), first.alias("first"))
    alone = by_signature.where(F.col("n") == 1).select(
        F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"), F.col("n").alias("copies")
    )
    shared = by_signature.where(F.col("n") > 1).select(*signature)
    exact = (
        records.join(shared, signature, "left_semi")
        .groupBy("key", "value")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"), "copies")
    )
    return alone.unionByName(exact)


def copies_together(events: DataFrame) -> DataFrame:
    """``events`` dealt out so that all copies of one are in one task, ready to be grouped by all fields without another shuffle.

    Most events have no copy.  Grouping them where they are read would hold all
    rows of a file part in one task's memory and save next to nothing.
    The number of tasks grows with the events, so that what one task holds does not.
    """
    tasks = events.count() // EVENTS_A_TASK + 1
    # Grouping takes 0.0 and -0.0 as equal, dealing out does not; so the amount has no say in it.
    return events.repartition(tasks, *[c for c in EVENT_FIELDS if c != "conversion_value"])


def dedupe_landed_events(events: DataFrame) -> DataFrame:
    """One row per distinct event (13 fields, null equal to null): earliest landing and copies."""
    return copies_together(events).groupBy(*EVENT_FIELDS).agg(
        F.min("processing_time").alias("processing_time"), F.count(F.lit(1)).alias("copies")
    ).select(*LANDED_FIELDS, "copies")


def schema_drift_fields(messages: DataFrame) -> DataFrame:
    """Undeclared members that appear and declared members that are missing, with counts.

    Member names come from ``json_object_keys``; the missing-member counts are
    one global aggregate, so no row is ever expanded per declared field.
    """
    decoded = messages.where(payload_decodes("value")).select(
        F.array_distinct(F.json_object_keys(payload_text("value"))).alias("keys"), "timestamp"
    )
    declared = F.array(*[F.lit(n) for n in EVENT_FIELDS])
    undeclared = (
        decoded.select(F.explode(F.array_except("keys", declared)).alias("field"), "timestamp")
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))
        .select("field", F.lit("undeclared").alias("status"), "messages", "first_seen")
    )
    measures = []
    for i, name in enumerate(EVENT_FIELDS):
        lacks = ~F.array_contains("keys", name)
        measures += [F.count_if(lacks).alias(f"n{i}"), F.min(F.when(lacks, F.col("timestamp"))).alias(f"t{i}")]
    wide = decoded.agg(*measures)
    pairs = ", ".join(f"'{name}', n{i}, t{i}" for i, name in enumerate(EVENT_FIELDS))
    missing = (
        wide.selectExpr(f"stack({len(EVENT_FIELDS)}, {pairs}) as (field, messages, first_seen)")
        .where(F.col("messages") > 0)
        .select("field", F.lit("missing").alias("status"), "messages", "first_seen")
    )
    return undeclared.unionByName(missing)


LATENESS_BUCKETS = [
    ("<1m", 60),
    ("1m-10m", 600),
    ("10m-1h", 3600),
    ("1h-1d", 86400),
]


def event_lateness_profile(messages: DataFrame) -> DataFrame:
    """Records per bucket of broker time minus event time."""
    text = F.when(payload_decodes("value"), payload_text("value"))
    timed = messages.select("timestamp", F.from_json(text, TIMESTAMP_ONLY)["timestamp"].alias("_time_text")).select(
        "timestamp", event_time("_time_text").alias("_event_time")
    )
    ts = F.col("_event_time")
    late = F.unix_micros(F.col("timestamp")) - F.unix_micros(ts)
    bucket = F.when(ts.isNull(), F.lit("no_event_time")).when(late < 0, F.lit("early"))
    for name, seconds in LATENESS_BUCKETS:
        bucket = bucket.when(late < seconds * 1_000_000, F.lit(name))
    bucket = bucket.otherwise(F.lit(">=1d"))
    return timed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))


def partition_throughput(messages: DataFrame) -> DataFrame:
    """Records, payload bytes and offset range per topic partition and broker-time hour."""
    return messages.groupBy("partition", utc_hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


# Reference query in DuckDB SQL over a view named ``click_events``.
DEDUPE_LANDED_EVENTS_SQL = f"""
SELECT {", ".join(EVENT_FIELDS)}, min(processing_time) AS processing_time, count(*)::BIGINT AS copies
FROM click_events GROUP BY ALL
"""


# Reference query in DuckDB SQL (session time zone UTC) over a view named ``click_messages``.
PARTITION_THROUGHPUT_SQL = """
SELECT partition, date_trunc('hour', timestamp) AS hour, count(*)::BIGINT AS messages,
       sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM click_messages GROUP BY 1, 2
"""
