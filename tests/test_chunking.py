"""Hot-key splitting by time chunks never changes a result."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.operators import sessions
from clicktrail.schema import LANDED_SCHEMA


@pytest.fixture(scope="module")
def long_sessions(spark):
    # Made-up events: one long session spanning hours with gaps, ties on time,
    # rows without a valid time and a null page, plus a short session.
    start = dt.datetime(2025, 6, 2, 8, 0)
    pages = ["/", "/shop", "/basket", "/checkout", "/checkout/confirm", "/help"]
    rows = []
    for i in range(400):
        t = start + dt.timedelta(seconds=37 * i + (3600 if i > 200 else 0))
        rows.append((t.isoformat(), "u1", "s1", pages[i % len(pages)], 5 + i % 50))
        if i % 50 == 0:
            rows.append((t.isoformat(), "u1", "s1", pages[(i + 1) % len(pages)], 7))
    rows += [("junk", "u1", "s1", "/shop", 3), (None, "u1", "s1", "/", 4), ("2025-06-02T09:00:00", "u1", "s1", None, 5)]
    rows += [("2025-06-03T10:00:00", "u2", "s2", "/", 10), ("2025-06-03T10:31:00", "u2", "s2", "/shop", 10)]
    full = [(t, u, s, p, "ref", "agent", "ip", "DE", "city", "desktop", d, False, 0.0, dt.datetime(2025, 6, 4))
            for (t, u, s, p, d) in rows]
    return spark.createDataFrame(full, LANDED_SCHEMA)


def _set(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_transitions_do_not_depend_on_chunks(long_sessions):
    whole = _set(sessions.page_transitions(long_sessions, chunk_minutes=None))
    for minutes in (1, 7, 60):
        assert _set(sessions.page_transitions(long_sessions, chunk_minutes=minutes)) == whole


def test_gap_sessions_do_not_depend_on_chunks(long_sessions):
    base = _set(sessions.gap_sessions(long_sessions, chunk_minutes=1))
    for minutes in (3, 45, 24 * 60):
        assert _set(sessions.gap_sessions(long_sessions, chunk_minutes=minutes)) == base
    assert len(base) == 4  # two visits of u1 (an hour-long gap) and two of u2 (31 minutes apart)
