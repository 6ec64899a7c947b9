"""Plan properties: native expressions only, pruned scans, and counting invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import quality
from clicktrail.plans import broker, landed
from clicktrail.schema import EVENT_SCHEMA

BATCH_JOBS = [
    landed.conversion_by_referrer,
    landed.hourly_traffic,
    landed.weekday_hour_traffic,
    landed.session_journeys,
    landed.entry_pages,
    landed.exit_pages,
    landed.page_transitions,
    landed.gap_sessions,
    landed.conversion_funnel,
    landed.user_activity_summary,
    broker.decode_full_schema,
    broker.quarantine_bad_messages,
    broker.dedupe_repeated_messages,
    broker.commit_log_audit,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


READS = {
    landed.conversion_by_referrer: {"referrer", "conversion_value"},
    landed.hourly_traffic: {"timestamp", "duration_seconds"},
    landed.entry_pages: {"timestamp", "session_id", "page_url"},
    landed.gap_sessions: {"timestamp", "user_id", "duration_seconds"},
    broker.dedupe_repeated_messages: {"key", "value", "partition", "offset"},
}


@pytest.mark.parametrize("job", list(READS), ids=[j.__name__ for j in READS])
def test_scans_read_only_needed_columns(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for line in plan.splitlines():
        if "ReadSchema: struct<" in line:
            schema = line.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
            cols = {part.split(":", 1)[0] for part in schema.split(",")}
            assert cols <= READS[job], cols


def test_entry_and_exit_counts_sum_to_sessions(spark, sf_dir):
    from clicktrail.sources.tables import click_events

    sessions = click_events(spark, sf_dir).select("session_id").distinct().count()
    assert landed.entry_pages(spark, sf_dir).groupBy().sum("count").first()[0] == sessions
    assert landed.exit_pages(spark, sf_dir).groupBy().sum("count").first()[0] == sessions


def test_landed_copies_are_grouped_after_the_shuffle(spark, sf_dir):
    """Grouping before it would hold a file part's events in memory and hardly shrink them."""
    plan = _plan(landed.dedupe_landed_events(spark, sf_dir))
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]


def test_events_in_one_task_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(quality, "EVENTS_A_TASK", 100, raising=False)
    for n in (1_000, 10_000):
        events = spark.range(n).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA], F.current_timestamp().alias("processing_time"))
        tasks = quality.dedupe_landed_events(events).groupBy(F.spark_partition_id()).count().collect()
        assert sum(t["count"] for t in tasks) == n and max(t["count"] for t in tasks) < 200
