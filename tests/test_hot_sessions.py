"""Funnels, page moves, merges and line numbers where one session, event or file holds most rows."""

from __future__ import annotations

from clicktrail.operators import sessions, storage
from clicktrail.schema import EVENT_SCHEMA


def _events(spark, rows):
    """Made-up events given as (session, time, page)."""
    return spark.createDataFrame(rows, "session_id string, timestamp string, page_url string")


def _funnel(spark, rows, steps):
    return [r.sessions for r in sessions.conversion_funnel(_events(spark, rows), steps).orderBy("step").collect()]


def test_funnel_with_repeated_steps(spark):
    noon = "2025-06-02T12:00:00"
    rows = [("a", noon, "/a"), ("a", noon, "/a"), ("b", noon, "/a"), ("c", None, "/a"), ("c", None, "/a"), ("c", noon, "/b")]
    assert _funnel(spark, rows, ["/a", "/a"]) == [3, 2]
    assert _funnel(spark, rows, ["/a", "/a", "/b"]) == [3, 2, 1]
    assert _funnel(spark, rows, ["/b", "/a"]) == [1, 0]
    assert _funnel(spark, [], ["/a"]) == [0]


def test_one_session_holding_most_rows(spark):
    """A bot walks through the funnel once in 20,000 requests, the last page long after the first."""
    bot = [("bot", f"2025-06-02T{i // 3600:02}:{i // 60 % 60:02}:{i % 60:02}", "/basket" if i == 9000 else "/") for i in range(20_000)]
    rows = bot + [("bot", "2025-06-03", "/checkout"), ("x", "2025-06-02", "/"), ("y", None, "/basket"), ("y", "2025-06-02", "/")]
    assert _funnel(spark, rows, ["/", "/basket", "/checkout"]) == [3, 1, 1]
    moves = {(r.from_page, r.to_page): (r.transitions, r.sessions) for r in sessions.page_transitions(_events(spark, rows)).collect()}
    assert moves == {("/", "/"): (19_997, 1), ("/", "/basket"): (1, 1), ("/basket", "/"): (2, 2), ("/", "/checkout"): (1, 1)}


def test_moves_between_rows_without_a_time(spark):
    rows = [("s", None, "/b")] * 3 + [("s", "junk", "/a")] * 2 + [("s", "2025-06-02", "/b")]
    moves = {(r.from_page, r.to_page): r.transitions for r in sessions.page_transitions(_events(spark, rows)).collect()}
    assert moves == {("/a", "/a"): 1, ("/a", "/b"): 1, ("/b", "/b"): 3}


def test_later_merge_raises_the_copies(spark, tmp_path):
    event = lambda page, n: [(None, None, None, page, *[None] * 9)] * n
    events = lambda rows: spark.createDataFrame(rows, EVENT_SCHEMA)
    merge = lambda rows: {r.page_url: r.copies for r in storage.merge_event_history(spark, [events(rows)], f"{tmp_path}/t").collect()}
    assert merge(event("/a", 1) + event("/b", 2)) == {"/a": 1, "/b": 2}
    for _ in range(2):
        assert merge(event("/a", 3) + event("/b", 2) + event("/c", 1)) == {"/a": 3, "/b": 2, "/c": 1}
    assert spark.read.parquet(f"{tmp_path}/t").count() == 4


def test_first_merge_is_read_back_as_stored(spark, tmp_path):
    events = spark.createDataFrame([(None,) * 13] * 2, EVENT_SCHEMA)
    merged = storage.merge_event_history(spark, [events], f"{tmp_path}/t")
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString() and [r.copies for r in merged.collect()] == [2]
