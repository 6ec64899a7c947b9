"""Shared paths, the value of referrers and the purchase forecast against plain rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from clicktrail.operators import attribution, forecast, paths
from clicktrail.plans import landed, storage
from tests import rules

CUTOFF = dt.datetime(2025, 6, 23)


def events_of(sf_dir, name):
    return pq.read_table(os.path.join(os.path.dirname(sf_dir), name, "click_events.parquet")).to_pylist()


def holds(walk, path):
    rest = iter(walk)
    return all(page in rest for page in path)


@pytest.mark.parametrize("name,min_share", [("sf0.001", 0.02), ("odd", 0.03)])
def test_paths_that_many_sessions_share(spark, sf_dir, name, min_share):
    walks = defaultdict(list)
    for r in events_of(sf_dir, name):
        if r["session_id"] is not None and r["page_url"] is not None:
            at = rules.event_time(r["timestamp"])
            walks[r["session_id"]].append((at is not None, at or CUTOFF, r["page_url"].encode()))
    walks = [[page.decode() for *_, page in sorted(w)] for w in walks.values()]
    often = lambda path: sum(holds(w, path) for w in walks)
    pages = [(p,) for p in {p for w in walks for p in w} if often((p,)) / len(walks) >= min_share]
    want, grown = {}, pages
    while grown:
        counted = {path: often(path) for path in (a + b for a in grown for b in pages)}
        grown = [path for path, n in counted.items() if n / len(walks) >= min_share]
        want |= {path: counted[path] for path in grown}
    folder = os.path.join(os.path.dirname(sf_dir), name)
    got = paths.frequent_page_paths(spark.read.parquet(f"{folder}/click_events.parquet"), min_share).collect()
    assert want and {tuple(r.path): r.sessions for r in got} == want and len(got) == len(want)
    assert all(r.share == r.sessions / len(walks) for r in got)


def test_long_paths_and_repeated_pages(spark):
    rows = [(s, f"2025-06-02T10:{i:02}:00", page) for s in "ab" for i, page in enumerate("xyxzxyxzxyxz")]
    events = spark.createDataFrame(rows, "session_id string, timestamp string, page_url string")
    got = {"".join(r.path): r.sessions for r in paths.frequent_page_paths(events, 1.0).collect()}
    word = "xyxzxyxzxyxz"
    assert got == {"".join(c): 2 for n in range(2, 13) for c in combinations(word, n)}
    assert paths.frequent_page_paths(events.limit(0)).count() == 0


def removal_values(events):
    touches, bought = defaultdict(set), {}
    for r in events:
        at, user = rules.event_time(r["timestamp"]), r["user_id"]
        if at is None or user is None:
            continue
        if r["referrer"] not in (None, "", "direct"):
            touches[user].add((at, r["referrer"].encode()))
        if (r["conversion_value"] or 0) > 0:
            bought[user] = min(at, bought.get(user, at))
    moves = Counter()
    for user, seen in touches.items():
        way = [name.decode() for at, name in sorted(seen) if user not in bought or at <= bought[user]]
        if way:
            moves.update(zip(["START", *way], [*way, "BUY" if user in bought else "LEAVE"]))
    states = sorted({a for a, _ in moves})
    out = Counter()
    for (a, _), n in moves.items():
        out[a] += n

    def chance(without=None):
        m, buy = np.eye(len(states)), np.zeros(len(states))
        for (a, b), n in moves.items():
            if b == "BUY":
                buy[states.index(a)] += n / out[a]
            elif b not in ("LEAVE", without):
                m[states.index(a), states.index(b)] -= n / out[a]
        return np.linalg.solve(m, buy)[states.index("START")]

    effects = {s: 1 - chance(s) / chance() for s in states if s != "START"}
    return {s: (e, e / sum(effects.values())) for s, e in effects.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_value_of_a_referrer_is_what_its_removal_costs(spark, sf_dir, name):
    want = removal_values(events_of(sf_dir, name))
    got = {r.referrer: (r.removal_effect, r.credit) for r in landed.referrer_removal_value(
        spark, os.path.join(os.path.dirname(sf_dir), name)).collect()}
    assert got.keys() == want.keys()
    assert all(got[s] == pytest.approx(want[s], abs=1e-9) for s in want)


def test_referrers_without_any_purchase_have_no_value(spark):
    schema = "user_id string, timestamp string, referrer string, conversion_value double"
    # Made-up visits, one row repeated and one buyer whom no referrer brought.
    rows = [("a", "2025-06-02", "x", 0.0), ("a", "2025-06-02", "x", 0.0), ("a", "2025-06-03", "y", None), ("b", "2025-06-02", "direct", 5.0)]
    events = spark.createDataFrame(rows, schema)
    assert sorted(tuple(r) for r in attribution.referrer_removal_value(events).collect()) == [("x", None, None), ("y", None, None)]
    assert attribution.referrer_removal_value(events.limit(0)).count() == 0


def test_forecast_tells_buyers_from_others(spark, sf_dir):
    visits = defaultdict(list)
    for r in events_of(sf_dir, "sf0.1"):
        at = rules.event_time(r["timestamp"])
        if r["session_id"] is not None and at is not None:
            page = r["page_url"]
            visits[r["session_id"]].append((at, page is not None, (page or "").encode(), not (r["conversion_value"] or 0) > 0))
    want = {}
    for session, rows in visits.items():
        rows.sort()
        if len(rows) > 3 and rows[0][0] >= CUTOFF and all(r[3] for r in rows[:3]):
            want[session] = not all(r[3] for r in rows[3:])
    got = storage.purchase_forecast(spark, os.path.join(os.path.dirname(sf_dir), "sf0.1")).toPandas()
    assert dict(zip(got.session_id, got.bought)) == want and len(got) == len(want)
    assert got.score.between(0, 1).all()
    ranks = got.score.rank()
    buyers = int(got.bought.sum())
    ordered = (ranks[got.bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(got) - buyers))
    assert ordered >= 0.6
    assert got.score.mean() == pytest.approx(got.bought.mean(), rel=1 / 3)


def test_the_opening_tells_nothing_of_later_rows(spark):
    schema = ("session_id string, timestamp string, page_url string, conversion_value double, referrer string, device_type string, "
              "country string, duration_seconds int")
    # Made-up visits that open alike; one goes on to buy, one buys at once and one ends early.
    opening = [("2025-06-02T10:00:00", "/"), ("2025-06-02T10:01:00", None), ("2025-06-02T10:02:00", "/shop/item/7?a=1")]
    rows = [(s, t, p, None, None, None, None, None) for s in ("buys", "looks", "short") for t, p in opening]
    rows += [("buys", "2025-06-02T10:03:00", "/done", 5.0, "x", "phone", "NL", 3), ("looks", "2025-06-02T10:09:00", "/help", 0.0, "y", "tv", "DE", 9)]
    rows += [("early", f"2025-06-02T10:0{i}:00", "/", 1.0, None, None, None, None) for i in range(5)]
    got = {r.session_id: (r.bought, sorted(r.signs)) for r in forecast.opened_visits(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == {"buys", "looks"} and got["buys"][0] and not got["looks"][0]
    assert got["buys"][1] == got["looks"][1]


def test_learning_and_scoring_share_the_opened_visits(spark, sf_dir):
    assert "Window" not in storage.purchase_forecast(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
