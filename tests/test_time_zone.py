"""Reports are in UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from clicktrail.plans import landed

JOBS = [
    landed.hourly_traffic,
    landed.weekday_traffic,
    landed.traffic_by_date_hour,
    landed.daily_active_users,
    landed.weekly_retention_cohorts,
    landed.calendar_enrichment,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_other_session_zone(spark, small_dir, job):
    # Collected timestamps are instants converted in the Python process, so
    # equal rows mean equal instants, hours, weekdays and dates.
    def rows():
        return sorted(repr(tuple(r)) for r in job(spark, small_dir).collect())

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = rows()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        in_other = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_other == in_utc
