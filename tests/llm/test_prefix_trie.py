"""The trie of conversation beginnings against a plain dictionary of beginnings."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clicktrail.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, d1 int"


def plain(rows, without_turns=()):
    conversations = defaultdict(list, {c: [] for c in without_turns})
    for c, turn, role, text in rows:
        if c is not None:
            conversations[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node)).encode()).hexdigest()) for node, own in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: few different texts, so that many conversations begin alike."""
    rng = random.Random(7)
    out = [(c, t, "user" if t % 2 == 0 else "assistant", rng.choice(["hi", "héllo", "why?"])) for c in range(-20, 300) for t in range(rng.randint(1, 7))]
    out += [(400, None, None, None), (400, None, "a", ""), (400, 1, "a", "x"), (400, 1, "a", "x"), (None, 0, "user", "hi"), (401, 0, "", None)]
    return out + [(500, t, "user", "long " * 50) for t in range(700)] + [(c, 0, "user", "copy") for c in range(70_000, 70_300)]


@pytest.mark.parametrize("busy, shard", [(2_000, 200_000), (5, 40)])
def test_nodes_match_a_plain_dictionary(spark, rows, monkeypatch, busy, shard):
    monkeypatch.setattr(prefix_trie, "LEAST_BUSY", busy)
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard)
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 6)
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(900,), (1,), (None,)], "conv_id long")
    assert found(prefix_trie.prefix_trie(df, ids)) == plain(rows, [900])


def test_slots_are_minimal_and_tell_strangers_apart():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    only_ids = prefix_trie.prefix_trie(empty, spark.createDataFrame([(5,), (3,)], "conv_id long"))
    assert found(only_ids) == plain([], [3, 5])
