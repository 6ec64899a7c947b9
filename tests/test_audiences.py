"""Stored daily audiences, referrer overlap and busiest moments against exact counts."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from itertools import combinations

from clicktrail.functions.time import event_time, utc_date
from clicktrail.operators import audiences
from clicktrail.plans import landed, storage
from clicktrail.sources.tables import click_events
from tests.compare import assert_same_rows


def close_count(estimate, exact):
    return abs(estimate - exact) <= (0.05 * exact if exact >= 100 else 2)


def near_rank(values, value, q):
    """Whether ``value`` stands within 1% of the position that ``q`` asks for."""
    places = [i for i, v in enumerate(values, 1) if v == value]
    return min(abs(i - math.ceil(q * len(values))) for i in places) <= max(1, 0.01 * len(values))


def test_any_date_range_is_answered_from_daily_summaries(spark, small_dir):
    days = defaultdict(list)
    for r in click_events(spark, small_dir).select(utc_date(event_time("timestamp")).alias("date"), "user_id", "duration_seconds").where("date is not null").collect():
        days[r.date].append((r.user_id, r.duration_seconds))
    got = {(r.from_date, r.to_date): r for r in storage.date_range_audience(spark, small_dir).collect()}
    assert got.keys() == {(a, b) for a in days for b in days if a <= b}
    for (first, last), r in got.items():
        rows = [x for day, own in days.items() if first <= day <= last for x in own]
        assert r.events == len(rows) and close_count(r.approx_users, len({u for u, _ in rows} - {None}))
        values = sorted(d for _, d in rows if d is not None)
        assert all(near_rank(values, v, q) for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99))) if values else r.p50 is None


def test_a_refresh_replaces_only_the_dates_it_names(spark, tmp_path):
    schema = "timestamp string, user_id string, duration_seconds int"
    old = [("2025-06-02T10:00:00", "a", 5), ("2025-06-03T10:00:00", "a", None), ("no time", "b", 1)]
    folder = str(tmp_path / "days")
    audiences.refresh_daily_audiences(spark.createDataFrame(old, schema), folder)
    before = {f: os.path.getmtime(os.path.join(folder, "date=2025-06-02", f)) for f in os.listdir(os.path.join(folder, "date=2025-06-02"))}
    late = spark.createDataFrame([*old, ("2025-06-03T11:00:00", "b", 7)], schema)
    for _ in range(2):
        audiences.refresh_daily_audiences(late, folder, [dt.date(2025, 6, 3)])
    assert before == {f: os.path.getmtime(os.path.join(folder, "date=2025-06-02", f)) for f in os.listdir(os.path.join(folder, "date=2025-06-02"))}
    rows = sorted(tuple(r) for r in audiences.audience_between(spark, folder).collect())
    second, third = dt.date(2025, 6, 2), dt.date(2025, 6, 3)
    assert [(a, b, n, round(u), *p) for a, b, n, u, *p in rows] == [(second, second, 1, 1, 5, 5, 5), (second, third, 3, 2, 5, 7, 7), (third, third, 2, 2, 7, 7, 7)]


def test_referrer_overlap(spark, small_dir):
    users = defaultdict(set)
    for r in click_events(spark, small_dir).where("referrer is not null and user_id is not null").select("referrer", "user_id").distinct().collect():
        users[r.referrer].add(r.user_id)
    got = {(r.referrer_a, r.referrer_b): r for r in landed.referrer_audience_overlap(spark, small_dir).collect()}
    assert got.keys() == set(combinations(sorted(users, key=str.encode), 2))
    for (a, b), r in got.items():
        allowed = max(2, 0.05 * len(users[a] | users[b]))
        exact = (len(users[a] & users[b]), len(users[a] - users[b]), len(users[b] - users[a]))
        assert all(abs(x - y) <= allowed for x, y in zip((r.approx_both, r.approx_only_a, r.approx_only_b), exact))


def test_busiest_moments(spark, sf_dir, duck):
    assert_same_rows(landed.peak_visitors_per_day(spark, sf_dir), duck, audiences.PEAK_VISITORS_PER_DAY_SQL)


def test_visits_over_midnight_and_at_one_instant(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    visits = [("2025-06-02T23:50:00", "2025-06-03T00:10:00"), ("2025-06-02T23:50:00", "2025-06-02T23:50:00"), ("2025-06-03T00:10:00", "2025-06-03T00:20:00")]
    df = spark.createDataFrame([(at(a), at(b)) for a, b in visits], "session_start timestamp, session_end timestamp")
    got = sorted((r.date, r.peak_visitors, r.peak_time) for r in audiences.peak_visitors_per_day(df).collect())
    assert got == [(dt.date(2025, 6, 2), 2, at("2025-06-02T23:50:00")), (dt.date(2025, 6, 3), 2, at("2025-06-03T00:10:00"))]
