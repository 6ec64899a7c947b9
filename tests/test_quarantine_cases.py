"""Quarantine reasons for made-up payloads, one per check."""

from __future__ import annotations

import datetime as dt

from clicktrail.operators.quality import quarantine_bad_messages
from clicktrail.schema import ENVELOPE_SCHEMA

# Made-up broker payloads for the test, several of them deliberately broken.
CASES = [
    (None, "tombstone"),
    (b'{"user_id": "\xff\xfe"}', "undecodable"),
    (b'{"timestamp": "2025-06-03T10:00:00", "user_id": "u"', "undecodable"),
    (b"", "undecodable"),
    (b'{"timestamp": "2025-06-03T10:00:00", "user_id": "a\tb"}', "undecodable"),
    (b"[1, 2]", "undecodable"),
    (b'{"timestamp": "2025-06-03T10:00:00", "duration_seconds": "45"}', "bad_type"),
    (b'{"timestamp": "2025-06-03T10:00:00", "duration_seconds": 12.5}', "bad_type"),
    (b'{"timestamp": "2025-06-03T10:00:00", "user_id": 7}', "bad_type"),
    (b'{"timestamp": "2025-06-03T10:00:00", "is_bounce": "yes"}', "bad_type"),
    (b'{"timestamp": "2025-06-03T10:00:00", "conversion_value": "12.50"}', "bad_type"),
    (b'{"timestamp": 1749812345.678, "user_id": "u"}', "bad_type"),
    (b'{"user_id": "u"}', "no_event_time"),
    (b'{"timestamp": "2025-06-31T25:61:00"}', "no_event_time"),
    (b'{"timestamp": "NaN", "extra": {"nested": 1}}', "no_event_time"),
    (b'{"timestamp": "2025-06-03 10:00:00.5", "conversion_value": 0, "app_version": "2.1"}', None),
    (b'{"timestamp": "2025-06-03T10:00:00Z", "user_id": null, "is_bounce": true}', None),
]


def test_each_check(spark):
    now = dt.datetime(2025, 6, 3, 12, 0)
    rows = [(None, v, "clickstream", 0, i, now, 0) for i, (v, _) in enumerate(CASES)]
    got = {r["offset"]: r["reason"] for r in quarantine_bad_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()}
    want = {i: reason for i, (_, reason) in enumerate(CASES) if reason}
    assert got == want
