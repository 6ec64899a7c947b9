"""Live basket jobs: alerts across stops and restarts, and purchases matched with basket views."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from clicktrail.schema import ENVELOPE_SCHEMA
from clicktrail.streaming import baskets, consumer
from clicktrail.streaming.sources import record_folder_stream
from tests import rules

START = dt.datetime(2025, 6, 2, 8)
HALF_HOUR = dt.timedelta(minutes=30)


def record(offset, user, minute, page, value, sent):
    """A made-up click event: when it happened and when the broker got it, in minutes after the start."""
    at = START + dt.timedelta(minutes=minute)
    event = {"timestamp": at.isoformat(), "user_id": user, "session_id": "s", "page_url": page, "conversion_value": value}
    return None, json.dumps(event).encode(), "clickstream", 0, offset, START + dt.timedelta(minutes=sent), 0


def land(spark, folder, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def expected_matches(records):
    opened, bought = defaultdict(list), []
    for r in records:
        time, user, page, value = rules.decode(r["value"], ["timestamp", "user_id", "page_url", "conversion_value"])
        at, sent = rules.event_time(time), r["timestamp"].replace(tzinfo=None)
        if user is None or at is None or sent - at > dt.timedelta(hours=4):
            continue
        place = (r["partition"], r["offset"])
        if page == "/basket":
            opened[user].append((*place, at))
        if value is not None and value > 0:
            bought.append((*place, user, at, value))
    return sorted((bp, bo, pp, po, user, b, p, value) for pp, po, user, p, value in bought
                  for bp, bo, b in opened[user] if b <= p <= b + HALF_HOUR)


def test_alerts_go_on_after_a_restart(spark, tmp_path):
    topic, root = tmp_path / "topic", str(tmp_path / "job")
    land(spark, topic, [record(0, "late", 0, "/basket", 0, 0), record(1, "gone", 1, "/basket", 0, 1)])

    def run(*batches):
        query = consumer.start_basket_alerts(record_folder_stream(spark, str(topic)), root)
        try:
            query.processAllAvailable()
            for rows in batches:
                land(spark, topic, rows)
                query.processAllAvailable()
        finally:
            query.stop()
        return sorted(r.user_id for r in baskets.current_alerts(spark, f"{root}/visits").collect())

    assert run([record(2, "new", 50, "/basket", 0, 50)]) == ["gone", "late"]
    written = spark.read.parquet(f"{root}/visits").where("user_id is not null").groupBy("batch_id").count()
    assert {r.batch_id: r["count"] for r in written.collect()} == {0: 2, 1: 1}
    assert run([record(3, "late", 30, "/done", 9.5, 79)]) == ["gone"]
    assert run([record(4, "other", 0, "/", 0, 80)]) == ["gone", "new"]


def test_escaped_payloads_match(spark):
    # Made-up payloads that spell the page or the member's name with escape sequences.
    texts = [r'"page_url": "\/basket"', r'"page_url": "/basket"', r'"conversion_value": 5', '"conversion_value" : 0.05', '"conversion_value": 0.0']
    rows = [(None, ('{"timestamp": "2025-06-02T08:00:00", "user_id": "a", %s}' % t).encode(), "clickstream", 0, i, START, 0) for i, t in enumerate(texts)]
    got = baskets.basket_purchase_matches(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()
    assert sorted((r.basket_offset, r.purchase_offset) for r in got) == [(0, 2), (0, 3), (1, 2), (1, 3)]
