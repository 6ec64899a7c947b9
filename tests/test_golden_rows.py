"""Batch reports on nine made-up events with nulls, a junk time, a time tie and a refund."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.operators import conversion, sessions, traffic
from clicktrail.schema import LANDED_SCHEMA

# Made-up events, out of time order on purpose; 2024-01-07 is a Sunday.
ROWS = [
    ("2024-01-07T10:01:00", "u1", "s1", "/cart", "google.com", "desktop", 20, False, 0.0),
    ("2024-01-07T10:00:00", "u1", "s1", "/home", "google.com", "desktop", 10, False, 0.0),
    ("2024-01-07T10:04:59.999999", "u1", "s1", "/checkout", "google.com", "desktop", 30, False, 100.0),
    ("2024-01-07T10:00:30", "u2", "s2", "/home", "direct", "mobile", 5, True, 0.0),
    ("2024-01-07T10:05:00", "u3", "s3", "/products", "direct", "mobile", None, None, None),
    ("2024-01-07T10:05:00", "u3", "s3", "/cart", "direct", "mobile", 40, False, 50.0),
    ("2024-01-13T23:59:59", None, "s4", "/home", None, "tablet", 60, True, None),
    ("junk", "u5", "s5", "/about", "email", "tablet", 15, False, None),
    ("2024-01-07T10:00:45", "u2", "s2", None, "direct", "mobile", 25, False, -10.0),
]


@pytest.fixture(scope="module")
def events(spark):
    full = [
        (t, u, s, p, r, "agent", "10.0.0.1", "DE", "Berlin", d, dur, b, v, dt.datetime(2024, 1, 14))
        for (t, u, s, p, r, d, dur, b, v) in ROWS
    ]
    return spark.createDataFrame(full, LANDED_SCHEMA)


def _set(df):
    out = set()
    for r in df.collect():
        out.add(tuple(round(x, 2) if isinstance(x, float) else tuple(x) if isinstance(x, list) else x for x in r))
    return out


def test_journeys(events):
    assert _set(sessions.session_journeys(events)) == {
        ("s1", ("/home", "/cart", "/checkout"), 3, 60),
        ("s2", ("/home",), 2, 30),
        ("s3", ("/cart", "/products"), 2, 40),
    }


def test_entry_and_exit_pages(events):
    assert _set(sessions.entry_pages(events)) == {("/home", 3), ("/about", 1), ("/cart", 1)}
    assert _set(sessions.exit_pages(events)) == {(None, 1), ("/about", 1), ("/checkout", 1), ("/home", 1), ("/products", 1)}


def test_conversion(events):
    assert _set(conversion.conversion_by_referrer(events)) == {
        ("google.com", 3, 100.0, 33.33, 1, 33.33),
        ("direct", 4, 40.0, 13.33, 1, 25.0),
        (None, 1, None, None, 0, 0.0),
        ("email", 1, None, None, 0, 0.0),
    }
    assert _set(conversion.conversion_by_device(events)) == {
        ("desktop", 3, 100.0, 33.33),
        ("mobile", 4, 40.0, 13.33),
        ("tablet", 2, None, None),
    }


def test_hour_and_weekday(events):
    assert _set(traffic.hourly_traffic(events)) == {(None, 1, 15.0), (10, 7, 21.67), (23, 1, 60.0)}
    assert _set(traffic.weekday_traffic(events)) == {(None, 1, 15.0), (1, 7, 21.67), (7, 1, 60.0)}


def test_results_ignore_row_order(events):
    shuffled = events.repartition(5).sortWithinPartitions("session_id")
    for report in (sessions.session_journeys, sessions.entry_pages, sessions.exit_pages):
        assert _set(report(shuffled)) == _set(report(events))
