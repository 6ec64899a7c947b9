"""Date-partitioned tables, the event history merge, encoding round trips and event generation."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clicktrail.functions.json import payload_decodes
from clicktrail.functions.time import event_time, utc_date
from clicktrail.operators import storage
from clicktrail.schema import EVENT_FIELDS, LANDED_FIELDS
from clicktrail.sources import messages, synthetic
from clicktrail.sources.tables import click_events, click_messages


def _multiset(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def test_partition_by_date_round_trip_and_rerun(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="clicktrail-bydate-") + "/table"
    events = click_events(spark, sf_dir)
    storage.write_by_event_date(events, path)
    storage.write_by_event_date(events, path)
    back = storage.read_by_event_date(spark, path)
    want = events.select(*LANDED_FIELDS, utc_date(event_time("timestamp")).alias("event_date"))
    assert _multiset(back) == _multiset(want)


def test_date_range_prunes_partitions(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="clicktrail-bydate-") + "/table"
    storage.write_by_event_date(click_events(spark, sf_dir), path)
    plan = storage.read_by_event_date(spark, path, "2025-06-10", "2025-06-11")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_history_merge_is_idempotent(spark, sf_dir):
    target = tempfile.mkdtemp(prefix="clicktrail-merge-") + "/table"
    landed = click_events(spark, sf_dir)
    decoded = messages.decoded_events(click_messages(spark, sf_dir))
    first = _multiset(storage.merge_event_history(spark, [landed, decoded], target))
    second = _multiset(storage.merge_event_history(spark, [landed, decoded], target))
    assert first == second
    merged = spark.read.parquet(target)
    total = landed.count() + click_messages(spark, sf_dir).where(payload_decodes("value")).count()
    assert merged.agg(F.sum("copies")).first()[0] == total
    assert merged.count() == merged.select(*EVENT_FIELDS).distinct().count()


def test_encode_then_decode_returns_the_events(spark, sf_dir):
    events = click_events(spark, sf_dir)
    encoded = messages.encode_events(events)
    assert encoded.where(F.col("key").isNotNull()).count() == 0
    decoded = messages.decode_messages(encoded.select("key", "value", F.lit(0).alias("partition"), F.lit(0).alias("offset")))
    assert _multiset(decoded.select(*EVENT_FIELDS)) == _multiset(events.select(*EVENT_FIELDS))


def test_generation_repeats_for_a_seed(spark):
    ids = spark.range(500)
    times = F.lit(dt.datetime(2025, 6, 2)) + F.make_interval(secs=F.col("id").cast("decimal(18,6)"))
    a = synthetic.live_events(ids, times, seed=3)
    b = synthetic.live_events(spark.range(500).repartition(7), times, seed=3)
    assert _multiset(a) == _multiset(b)
    rows = a.collect()
    assert {r["page_url"] for r in rows} <= set(synthetic.LIVE_PAGES)
    assert all(5 <= r["duration_seconds"] <= 300 for r in rows)
    assert all(r["conversion_value"] == 0 or 0 <= r["conversion_value"] <= 500 for r in rows)


def test_history_profile(spark):
    rows = synthetic.history_events(spark, 1000, dt.datetime(2025, 6, 30)).collect()
    assert len(rows) == 1000
    assert {r["referrer"] for r in rows} <= set(synthetic.HISTORY_REFERRERS)
    assert all(r["user_id"].startswith("user_") for r in rows)
