"""Sketch error bounds, PageRank against a plain power iteration, and the next-page model."""

from __future__ import annotations

import math
from collections import defaultdict

from clicktrail.functions.time import event_time
from clicktrail.operators import graph
from clicktrail.plans import landed
from clicktrail.sources.tables import click_events


def test_duration_quantiles_within_rank_error(spark, sf_dir, duck):
    values = defaultdict(list)
    for device, d in duck.execute("SELECT device_type, duration_seconds FROM click_events").fetchall():
        values[device].append(d)
    got = {r["device_type"]: r for r in landed.approx_duration_quantiles(spark, sf_dir).collect()}
    assert got.keys() == values.keys()
    for device, vs in values.items():
        xs = sorted(v for v in vs if v is not None)
        row = got[device]
        if not xs:
            assert row["p50"] is None and row["p90"] is None and row["p99"] is None
            continue
        n = len(xs)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[name]]
            assert ranks, (device, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (device, name)


def test_top_pages_bounds(spark, sf_dir, duck):
    total = duck.execute("SELECT count(*) FROM click_events").fetchone()[0]
    exact = dict(duck.execute("SELECT page_url, count(*) FROM click_events WHERE page_url IS NOT NULL GROUP BY 1").fetchall())
    got = {r["page_url"]: r["approx_count"] for r in landed.approx_top_pages(spark, sf_dir).collect()}
    for page, n in exact.items():
        if n >= 0.01 * total:
            assert page in got
    for page, est in got.items():
        assert exact[page] >= 0.009 * total
        assert abs(est - exact[page]) <= 0.001 * total


def _power_iteration(edges, nodes, damping=0.85, tol=1e-12):
    v = len(nodes)
    out = defaultdict(float)
    for (a, _), w in edges.items():
        out[a] += w
    rank = {p: 1.0 / v for p in nodes}
    while True:
        dangling = sum(rank[p] for p in nodes if out[p] == 0)
        new = {p: (1 - damping) / v + damping * dangling / v for p in nodes}
        for (a, b), w in edges.items():
            new[b] += damping * rank[a] * w / out[a]
        delta = max(abs(new[p] - rank[p]) for p in nodes)
        rank = new
        if delta <= tol:
            return rank


def test_page_rank_matches_power_iteration(spark, small_dir, tmp_path):
    """Nodes and moves come from the events, with made-up one-page sessions beside them."""
    lone = spark.createDataFrame([("s1", "/seen-alone"), ("s2", "/seen-alone"), ("s3", None), (None, "/no-session")], "session_id string, page_url string")
    events = click_events(spark, small_dir).unionByName(lone.selectExpr("*", "timestamp'2025-06-03 10:00:00' AS processing_time"), allowMissingColumns=True)
    events.write.parquet(f"{tmp_path}/click_events.parquet")
    visits = defaultdict(list)
    for r in events.where("session_id is not null and page_url is not null").select("session_id", event_time("timestamp").alias("at"), "page_url").collect():
        visits[r["session_id"]].append((r["at"] is not None, r["at"], r["page_url"]))
    edges = defaultdict(float)
    for visit in visits.values():
        pages = [p for *_, p in sorted(visit, key=lambda e: (e[0], str(e[1]), e[2]))]
        for move in zip(pages, pages[1:]):
            edges[move] += 1
    want = _power_iteration(edges, {p for visit in visits.values() for *_, p in visit})
    got = {r["page_url"]: r["rank"] for r in landed.page_rank_transitions(spark, str(tmp_path)).collect()}
    assert "/seen-alone" in got and got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) < 1e-9 for p in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_next_page_model(spark, sf_dir, duck):
    from tests.compare import assert_same_rows

    assert_same_rows(landed.next_page_model(spark, sf_dir), duck, graph.NEXT_PAGE_MODEL_SQL)
