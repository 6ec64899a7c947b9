"""What live jobs leave behind over several micro-batches: results, retries, compaction, paced records."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from clicktrail.plans import broker, storage
from clicktrail.schema import ENVELOPE_SCHEMA, EVENT_FIELDS
from clicktrail.sources.messages import decoded_events
from clicktrail.sources.tables import click_events, click_messages
from clicktrail.streaming import runner
from tests import rules as ref


@pytest.fixture(scope="module")
def decoded(small_dir):
    """Every record of the small topic, decoded by the plain-Python rules."""
    records = pq.read_table(os.path.join(small_dir, "click_messages.parquet")).to_pylist()
    return [(r, dict(zip(ref.FULL, ref.decode(r["value"])))) for r in records]


def _windows(decoded, minutes, field):
    groups = defaultdict(list)
    for _, event in decoded:
        t = ref.event_time(event["timestamp"])
        if t is not None:
            start = t - dt.timedelta(minutes=t.minute % minutes, seconds=t.second, microseconds=t.microsecond)
            groups[start, event[field]].append(event)
    return groups


def test_replay_decodes_every_record(spark, small_dir, decoded):
    want = {(r["partition"], r["offset"]): tuple(event[f] for f in EVENT_FIELDS) for r, event in decoded}
    got = {(r.partition, r.offset): tuple(r[f] for f in EVENT_FIELDS) for r in broker.topic_replay(spark, small_dir).collect()}
    assert got == want


def _record(offset, minute, value, key=None):
    return (key, value, "clickstream", 0, offset, dt.datetime(2025, 6, 2, 10) + dt.timedelta(minutes=minute), 0)


def _add(spark, folder, records):
    spark.createDataFrame(records, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_refresh_leaves_the_last_result_readable(spark, tmp_path):
    store = runner.complete_result_handler(str(tmp_path))
    for batch_id in range(4):
        store(spark.range(batch_id + 1), batch_id)
        assert runner.latest_result(spark, str(tmp_path)).count() == batch_id + 1
    assert sorted(os.listdir(tmp_path)) == ["batch_id=2", "batch_id=3"]
    os.makedirs(tmp_path / "batch_id=4")  # a refresh that has only begun
    assert runner.latest_result(spark, str(tmp_path)).count() == 4


def test_producer_sends_every_event_at_its_pace(spark, small_dir):
    sent = storage.rate_event_stream(spark, small_dir, events_per_second=4)
    events = click_events(spark, small_dir).select(*EVENT_FIELDS)
    back = decoded_events(sent)
    assert back.exceptAll(events).count() == events.exceptAll(back).count() == 0
    records = sorted((r.offset, r.timestamp) for r in sent.select("offset", "timestamp").collect())
    assert [o for o, _ in records] == list(range(events.count()))
    assert all(t - records[0][1] == dt.timedelta(seconds=o / 4) for o, t in records)


def test_report_bundle_writes_all_reports(spark, small_dir, capsys):
    from clicktrail.operators.reports import report_bundle, show_bundle

    events = pq.read_table(os.path.join(small_dir, "click_events.parquet")).to_pylist()
    sizes = defaultdict(int)
    for e in events:
        sizes[e["session_id"]] += 1
    times = [t for e in events if (t := ref.event_time(e["timestamp"]))]
    got = {r.report: r.rows for r in storage.batch_report_bundle(spark, small_dir).collect()}
    assert set(got) == {"session_journeys", "entry_pages", "exit_pages", "conversion_by_referrer", "conversion_by_device",
                        "hourly_traffic", "weekday_traffic"}
    assert got["session_journeys"] == sum(n > 1 for n in sizes.values())
    assert got["conversion_by_referrer"] == len({e["referrer"] for e in events})
    assert got["conversion_by_device"] == len({e["device_type"] for e in events})
    assert got["hourly_traffic"] - len({t.hour for t in times}) in (0, 1)  # events without a time may have a row of their own
    show_bundle(report_bundle(click_events(spark, small_dir)))
    shown = capsys.readouterr().out
    assert all(f"== {name}" in shown for name in got)
