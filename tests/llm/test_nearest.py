"""Nearest neighbours by the k-means tree against comparing every pair."""

import numpy as np

from clicktrail.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, ids string"


def brute(rows, query_ids, neighbours):
    sound = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    size = max(len(v) for _, v in sound)
    sound = [(i, np.append(np.float32(v).astype(float), np.zeros(size - len(v)))) for i, v in sound]
    out = {}
    for i, q in sound:
        if i in query_ids:
            out[i] = sorted((float(np.sqrt(((v - q) ** 2).sum())), k) for k, v in sound if k != i)[:neighbours]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert len(out[r.query_id]) == r.rank
    return out


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(30)]  # more copies than neighbours are wanted
    rows += [(200, None), (201, []), (202, [0.0] * 6), (203, [1.0, None]), (204, [float("nan")] * 6), (205, [float("inf")] + [0.0] * 5),
             (206, [1.0, 2.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], SCHEMA)
    queries = {0, 3, 100, 129, 200, 202, 206}
    got = found(nearest.nearest_neighbours(df, df.where(df.vec_id.isin(*queries))))
    want = brute(rows, queries, 10)
    assert {q: [k for _, k in v] for q, v in got.items()} == {q: [k for _, k in v] for q, v in want.items()}
    assert all(np.allclose([s for s, _ in got[q]], [s for s, _ in want[q]], rtol=1e-12) for q in want)


def test_recall_over_several_leaves_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + 0.3 * rng.normal(size=16)).tolist()) for i in range(3000)]
    df = spark.createDataFrame([(i, v, 1, "") for i, v in rows], SCHEMA)
    got = found(nearest.nearest_neighbours(df, df.where("vec_id % 40 = 0"), recall=0.95))
    want = brute(rows, set(range(0, 3000, 40)), 10)
    hits = [len({k for _, k in got[q]} & {k for _, k in want[q]}) for q in want]
    assert got.keys() == want.keys() and sum(hits) / len(hits) / 10 >= 0.9


def test_best_bin_first_walks_reach_every_leaf_nearest_first():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(500, 8))
    tree = nearest.grow(rows, 20)
    leaves = int(tree.leaf.max()) + 1
    own = tree.leaves_of(rows)
    for row, leaf in zip(rows[:50], own):
        walk = tree.visits(row, leaves)
        assert walk[0] == leaf and sorted(walk) == list(range(leaves))


def test_empty_tables_and_no_queries(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.5], 0, "")], SCHEMA)
    assert nearest.nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest.nearest_neighbours(df, df.limit(0)).count() == 0
    assert found(nearest.nearest_neighbours(df, df)) == {1: [(0.5, 2)], 2: [(0.5, 1)]}
