"""Attribution, recommendations, read delays, daily runs and basket alerts against reference SQL and plain rules."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from clicktrail.operators import attribution, daily_runs, offsets, recommendations
from clicktrail.plans import broker, landed, storage
from clicktrail.schema import COMMIT_LOG_SCHEMA, ENVELOPE_SCHEMA
from clicktrail.sources.tables import click_events
from tests import rules
from tests.compare import assert_same_rows, rows_of_spark

CASES = [
    (landed.revenue_attribution, attribution.REVENUE_ATTRIBUTION_SQL),
    (landed.items_viewed_together, recommendations.ITEMS_VIEWED_TOGETHER_SQL),
    (broker.report_freshness, offsets.REPORT_FRESHNESS_SQL),
    (storage.daily_report_runs, daily_runs.DAILY_REPORT_RUNS_SQL),
]
HALF_HOUR = dt.timedelta(minutes=30)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_dir, job, sql, name):
    folder = os.path.join(os.path.dirname(sf_dir), name)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["click_events", "click_messages", "stream_commits"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    assert_same_rows(job(spark, folder), con, sql)


def test_delays_do_not_depend_on_the_bucket_width(spark):
    t = dt.datetime(2025, 6, 2, 12)
    # Made-up log: offsets 5..14 are read after a minute, 10..19 again later, 20..24 never.
    commits = spark.createDataFrame(
        [("q", "r", 0, "clickstream", 0, 5, 15, t + dt.timedelta(minutes=1), True),
         ("q", "r", 1, "clickstream", 0, 10, 20, t + dt.timedelta(minutes=2), True),
         ("q", "r", 2, "clickstream", 0, 20, 25, t + dt.timedelta(minutes=3), False)], COMMIT_LOG_SCHEMA)
    messages = spark.createDataFrame([(None, b"{}", "clickstream", 0, o, t, 0) for o in range(25)], ENVELOPE_SCHEMA)
    for bucket in (3, 1 << 20):
        assert [tuple(r) for r in offsets.report_freshness(commits, messages, bucket).collect()] == [
            ("q", t.date(), 25, 10, 80.0, 120.0)]


def test_running_a_landing_day_again_changes_nothing(spark, small_dir, tmp_path):
    events, table = click_events(spark, small_dir), str(tmp_path / "daily")
    days = daily_runs.landing_days(events)[:4]
    for day in days:
        daily_runs.run_landing_day(events, day, table)
    before = rows_of_spark(daily_runs.reported_by_run(spark, table))
    daily_runs.run_landing_day(events, days[1], table)
    assert rows_of_spark(daily_runs.reported_by_run(spark, table)) == before
    newest = {}
    for run_date, date, _, total, users, _ in sorted(before):
        newest[date] = (total, users)
    assert {r.date: (r.events, r.active_users) for r in daily_runs.current_report(spark, table).collect()} == newest


def test_a_run_rewrites_only_the_dates_it_touches(spark, tmp_path):
    # Made-up rows: the second landing day brings a late event for one of two dates.
    rows = [("2025-06-02T10:00:00", "a", 1.0, dt.datetime(2025, 6, 3, 1)), ("2025-06-03T00:30:00", "a", None, dt.datetime(2025, 6, 3, 1)),
            ("2025-06-03T10:00:00", "b", 2.0, dt.datetime(2025, 6, 4, 1)), ("no time", "b", 2.0, dt.datetime(2025, 6, 5, 1))]
    events = spark.createDataFrame(rows, "timestamp string, user_id string, conversion_value double, processing_time timestamp")
    table = str(tmp_path / "daily")
    files = lambda date: sorted(os.listdir(f"{table}/report/date={date}"))
    daily_runs.run_landing_day(events, dt.date(2025, 6, 3), table)
    second, third = files("2025-06-02"), files("2025-06-03")
    for day in (4, 5):
        daily_runs.run_landing_day(events, dt.date(2025, 6, day), table)
    assert files("2025-06-02") == second and files("2025-06-03") != third
    assert sorted(tuple(r) for r in daily_runs.current_report(spark, table).collect()) == [
        (dt.date(2025, 6, 2), 1, 1, 1.0), (dt.date(2025, 6, 3), 2, 2, 2.0)]


def expected_alerts(records):
    opened, bought = {}, defaultdict(list)
    for r in records:
        time, user, session, page, value = rules.decode(r["value"], ["timestamp", "user_id", "session_id", "page_url", "conversion_value"])
        at, visit = rules.event_time(time), (user, session)
        if at is None or None in visit:
            continue
        if page == "/basket":
            opened[visit] = max(at, opened.get(visit, at))
        if value is not None and value > 0:
            bought[visit].append(at)
    now = max(r["timestamp"] for r in records).replace(tzinfo=None)
    return sorted((*v, t) for v, t in opened.items()
                  if t + HALF_HOUR <= now and not any(t <= b <= t + HALF_HOUR for b in bought[v]))
