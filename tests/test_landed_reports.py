"""Reports over landed events compared with their DuckDB reference queries."""

from __future__ import annotations

import os

import duckdb
import pytest

from clicktrail.operators import conversion, events, quality, sessions, traffic, users
from clicktrail.plans import landed
from tests.compare import assert_same_rows

CASES = [
    (landed.conversion_by_referrer, conversion.CONVERSION_BY_REFERRER_SQL),
    (landed.conversion_by_device, conversion.CONVERSION_BY_DEVICE_SQL),
    (landed.bounce_rate_by_referrer, conversion.BOUNCE_RATE_BY_REFERRER_SQL),
    (landed.conversion_cube, conversion.CONVERSION_CUBE_SQL),
    (landed.hourly_traffic, traffic.HOURLY_TRAFFIC_SQL),
    (landed.weekday_traffic, traffic.WEEKDAY_TRAFFIC_SQL),
    (landed.weekday_hour_traffic, traffic.WEEKDAY_HOUR_TRAFFIC_SQL),
    (landed.traffic_by_date_hour, traffic.TRAFFIC_BY_DATE_HOUR_SQL),
    (landed.daily_active_users, traffic.DAILY_ACTIVE_USERS_SQL),
    (landed.traffic_by_country, traffic.TRAFFIC_BY_COUNTRY_SQL),
    (landed.traffic_by_os, traffic.TRAFFIC_BY_OS_SQL),
    (landed.calendar_enrichment, events.CALENDAR_ENRICHMENT_SQL),
    (landed.event_time_parse, events.EVENT_TIME_PARSE_SQL),
    (landed.identified_user_events, events.IDENTIFIED_USER_EVENTS_SQL),
    (landed.session_journeys, sessions.SESSION_JOURNEYS_SQL),
    (landed.entry_pages, sessions.ENTRY_PAGES_SQL),
    (landed.exit_pages, sessions.EXIT_PAGES_SQL),
    (landed.top_entry_pages, sessions.TOP_ENTRY_PAGES_SQL),
    (landed.top_exit_pages, sessions.TOP_EXIT_PAGES_SQL),
    (landed.top_page_sequences, sessions.TOP_PAGE_SEQUENCES_SQL),
    (landed.session_summary, sessions.SESSION_SUMMARY_SQL),
    (landed.session_length_histogram, sessions.SESSION_LENGTH_HISTOGRAM_SQL),
    (landed.landing_page_conversion, sessions.LANDING_PAGE_CONVERSION_SQL),
    (landed.session_collision_report, sessions.SESSION_COLLISION_REPORT_SQL),
    (landed.page_transitions, sessions.PAGE_TRANSITIONS_SQL),
    (landed.conversion_funnel, sessions.CONVERSION_FUNNEL_SQL),
    (landed.gap_sessions, sessions.GAP_SESSIONS_SQL),
    (landed.user_activity_summary, users.USER_ACTIVITY_SUMMARY_SQL),
    (landed.top_users_by_events, users.TOP_USERS_BY_EVENTS_SQL),
    (landed.new_vs_returning_users, users.NEW_VS_RETURNING_USERS_SQL),
    (landed.weekly_retention_cohorts, users.WEEKLY_RETENTION_COHORTS_SQL),
    (landed.dedupe_landed_events, quality.DEDUPE_LANDED_EVENTS_SQL),
]


@pytest.fixture(scope="module")
def odd(sf_dir):
    folder = os.path.join(os.path.dirname(sf_dir), "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW click_events AS SELECT * FROM read_parquet('{folder}/click_events.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd, job, sql):
    folder, con = odd
    assert_same_rows(job(spark, folder), con, sql)
