"""Jobs over the landed event table ``click_events`` of a tables folder.

Each job takes ``(spark, tables_dir)`` and returns the report DataFrame lazily;
nothing runs until the caller writes, collects or counts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import (attribution, audiences, conversion, events, graph, paths, quality, recommendations, sessions, sketches,
                                  traffic, users)
from clicktrail.sources.tables import click_events


def conversion_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, revenue, revenue per event, converting events and conversion rate per referrer."""
    return conversion.conversion_by_referrer(click_events(spark, tables_dir))


def conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, revenue and revenue per event per device type."""
    return conversion.conversion_by_device(click_events(spark, tables_dir))


def bounce_rate_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, bounces and bounce rate per referrer over the whole history."""
    return conversion.bounce_rate_by(click_events(spark, tables_dir), "referrer")


def conversion_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion measures for referrer by device with per-referrer, per-device and overall subtotals."""
    return conversion.conversion_cube(click_events(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and mean dwell time per UTC hour of day."""
    return traffic.hourly_traffic(click_events(spark, tables_dir))


def weekday_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and mean dwell time per UTC day of week (1 = Sunday)."""
    return traffic.weekday_traffic(click_events(spark, tables_dir))


def weekday_hour_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and mean dwell time per (day of week, hour)."""
    return traffic.weekday_hour_traffic(click_events(spark, tables_dir))


def traffic_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct users and revenue per UTC date-hour."""
    return traffic.traffic_by_date_hour(click_events(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and events per UTC date."""
    return traffic.daily_active_users(click_events(spark, tables_dir))


def traffic_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct users and revenue per country code as sent."""
    return traffic.traffic_by_country(click_events(spark, tables_dir))


def traffic_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct sessions and converting events per operating-system family."""
    return traffic.traffic_by_os(click_events(spark, tables_dir))


def calendar_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event with its event time, UTC hour and day of week."""
    return events.calendar_enrichment(click_events(spark, tables_dir))


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event-time text with its parsed timestamp."""
    return events.event_time_parse(click_events(spark, tables_dir))


def identified_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events that carry a user id."""
    return events.identified_user_events(click_events(spark, tables_dir))


def session_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages in session order, row count and dwell time of sessions with more than one row."""
    return sessions.session_journeys(click_events(spark, tables_dir))


def entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per entry page."""
    return sessions.entry_pages(click_events(spark, tables_dir))


def exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per exit page."""
    return sessions.exit_pages(click_events(spark, tables_dir))


def top_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most common entry pages, ranked."""
    return sessions.top_entry_pages(click_events(spark, tables_dir))


def top_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most common exit pages, ranked."""
    return sessions.top_exit_pages(click_events(spark, tables_dir))


def top_page_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most common page sequences of multi-row sessions, ranked."""
    return sessions.top_page_sequences(click_events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per session."""
    return sessions.session_summary(click_events(spark, tables_dir))


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per number of rows."""
    return sessions.session_length_histogram(click_events(spark, tables_dir))


def landing_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, converted sessions and conversion rate per entry page."""
    return sessions.landing_page_conversion(click_events(spark, tables_dir))


def session_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session ids used by more than one user."""
    return sessions.session_collision_report(click_events(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-to-page moves within sessions, with the sessions making them."""
    return sessions.page_transitions(click_events(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching each step of the default checkout funnel."""
    return sessions.conversion_funnel(click_events(spark, tables_dir))


def gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per user split at gaps of more than thirty minutes."""
    return sessions.gap_sessions(click_events(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, sessions, first and last activity, revenue and conversions per user."""
    return users.user_activity_summary(click_events(spark, tables_dir))


def top_users_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty users with the most events, ranked."""
    return users.top_users_by_events(click_events(spark, tables_dir))


def new_vs_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time and returning users per UTC date."""
    return users.new_vs_returning_users(click_events(spark, tables_dir))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active again per week after the week of their first visit."""
    return users.weekly_retention_cohorts(click_events(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 dwell time per device type."""
    return sketches.approx_duration_quantiles(click_events(spark, tables_dir))


def approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages holding at least one percent of all events, with their counts."""
    return sketches.approx_top_pages(click_events(spark, tables_dir))


def next_page_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely next page for each page, with its probability and support."""
    return graph.next_page_model(sessions.page_transitions(click_events(spark, tables_dir)))


def page_rank_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of all pages seen in sessions, over the weighted transition graph."""
    events = click_events(spark, tables_dir)
    pages = events.where("session_id is not null and page_url is not null").select("page_url").distinct()
    return graph.page_rank(sessions.page_transitions(events), pages=pages)


def dedupe_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed event once, with its earliest landing and copies."""
    return quality.dedupe_landed_events(click_events(spark, tables_dir))


def revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions and revenue credited to the referrer that last brought the visitor."""
    return attribution.revenue_attribution(click_events(spark, tables_dir))


def referrer_removal_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying visitors that the shop would lose without each referrer, over all referrers on their way."""
    return attribution.referrer_removal_value(click_events(spark, tables_dir))


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths that at least one percent of sessions take, with other pages in between or not."""
    return paths.frequent_page_paths(click_events(spark, tables_dir))


def items_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each shop item, the ten other items seen in most of the same sessions."""
    return recommendations.items_viewed_together(click_events(spark, tables_dir))


def referrer_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors that any two referrers share, and those that only one of them brought."""
    return audiences.referrer_audience_overlap(click_events(spark, tables_dir))


def peak_visitors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most visitors on the site at once on each date, and when."""
    return audiences.peak_visitors_per_day(sessions.gap_sessions(click_events(spark, tables_dir)))
