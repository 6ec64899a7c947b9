"""Broker-record jobs checked row by row against the plain-Python rules in ``tests.rules``."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clicktrail.plans import broker
from tests import rules as ref
from tests.compare import close


def _messages(folder):
    return pq.read_table(os.path.join(folder, "click_messages.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf_dir):
    return os.path.join(os.path.dirname(sf_dir), request.param)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def test_decode_full_schema(spark, folder):
    want = {(r["partition"], r["offset"]): ref.decode(r["value"]) for r in _messages(folder)}
    got = broker.decode_full_schema(spark, folder).collect()
    assert len(got) == len(want)
    bad = []
    for row in got:
        key = (row["partition"], row["offset"])
        values = tuple(row[n] for n in ref.FULL)
        if not close(tuple(map(_norm, values)), tuple(map(_norm, want[key]))):
            bad.append((key, values, want[key]))
    assert not bad, bad[:3]


def test_decode_compact_schema(spark, folder):
    want = {(r["partition"], r["offset"]): ref.decode(r["value"], ref.COMPACT) for r in _messages(folder)}
    got = broker.decode_compact_schema(spark, folder).collect()
    assert len(got) == len(want)
    bad = [r for r in got if not close(tuple(r[n] for n in ref.COMPACT), want[(r["partition"], r["offset"])])]
    assert not bad, bad[:3]


def test_quarantine_bad_messages(spark, folder):
    want = {}
    for r in _messages(folder):
        reason = ref.quarantine_reason(r["value"])
        if reason:
            text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
            want[(r["partition"], r["offset"])] = (reason, text)
    got = {(r["partition"], r["offset"]): (r["reason"], r["value"])
           for r in broker.quarantine_bad_messages(spark, folder).collect()}
    assert got == want


def test_raw_envelope_view(spark, folder):
    def text(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    want = {(r["partition"], r["offset"]): (text(r["key"]), text(r["value"])) for r in _messages(folder)}
    got = {(r["partition"], r["offset"]): (r["key"], r["value"]) for r in broker.raw_envelope_view(spark, folder).collect()}
    assert got == want


def test_dedupe_repeated_messages(spark, folder):
    groups = {}
    for r in _messages(folder):
        if r["value"] is None:
            continue
        k = (None if r["key"] is None else bytes(r["key"]), bytes(r["value"]))
        groups.setdefault(k, []).append((r["offset"], r["partition"]))
    want = sorted((min(v)[1], min(v)[0], len(v)) for v in groups.values())
    got = sorted((r["partition"], r["offset"], r["copies"]) for r in broker.dedupe_repeated_messages(spark, folder).collect())
    assert got == want


def test_schema_drift_fields(spark, folder):
    counts, first = Counter(), {}
    for r in _messages(folder):
        obj = ref.parse_object(r["value"])
        if obj is None:
            continue
        keys = set(obj)
        hits = [(k, "undeclared") for k in keys if k not in ref.FULL]
        hits += [(k, "missing") for k in ref.FULL if k not in keys]
        for h in hits:
            counts[h] += 1
            first[h] = min(first.get(h, r["timestamp"]), r["timestamp"])
    want = {k: (n, first[k].replace(tzinfo=None)) for k, n in counts.items()}
    got = {(r["field"], r["status"]): (r["messages"], r["first_seen"].replace(tzinfo=None))
           for r in broker.schema_drift_fields(spark, folder).collect()}
    assert got == want


def test_event_lateness_profile(spark, folder):
    want = Counter()
    for r in _messages(folder):
        obj = ref.parse_object(r["value"])
        ts = obj.get("timestamp") if obj else None
        t = ref.event_time(ts) if isinstance(ts, str) else None
        if t is None:
            want["no_event_time"] += 1
            continue
        late = (r["timestamp"].replace(tzinfo=None) - t).total_seconds()
        bucket = "early" if late < 0 else "<1m" if late < 60 else "1m-10m" if late < 600 else \
            "10m-1h" if late < 3600 else "1h-1d" if late < 86400 else ">=1d"
        want[bucket] += 1
    got = {r["bucket"]: r["messages"] for r in broker.event_lateness_profile(spark, folder).collect()}
    assert got == dict(want)
