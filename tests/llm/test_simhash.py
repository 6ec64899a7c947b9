"""SimHash fingerprints and their groups against a brute-force statement of the rules, on made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from clicktrail.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component int"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    out = {i: " ".join(rng.choices(words, k=rng.randint(1, 120))) for i in range(40)}
    for i in range(40, 90):  # near copies of some of them
        copy = out[i % 7].split()
        copy[rng.randrange(len(copy))] = rng.choice(words)
        out[i] = " ".join(copy)
    out |= {90: None, 91: "", 92: " \n\t", 93: out[3], 94: "É ÀB  c", 95: "x" * 300_000, 96: " ".join(words * 200)}
    return out


def test_groups_match_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_components(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    kept = sorted(r.doc_id for r in simhash.keep_one_of_each_group(df).collect())
    assert kept == sorted({g for g in groups.values()})


def test_links_join_every_distance_up_to_three(spark):
    rng = random.Random(5)
    prints = {}
    for i in range(60):
        base = rng.getrandbits(64)
        prints[4 * i] = base
        for bits in (1, 2, 3):
            prints[4 * i + bits] = base ^ sum(1 << b for b in rng.sample(range(64), bits))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(p),) for p in prints.values()], "fingerprint long")
    links = simhash.connected_components(simhash.fingerprint_links(df)).collect()
    found = {}
    for r in links:
        found.setdefault(r.component, set()).add(r.node)
    expected = {}
    for i, g in plain_components(prints).items():
        expected.setdefault(g, set()).add(signed(prints[i]))
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_forest_of_a_chain():
    chain = np.array([0, 0b111, 0b111111, (1 << 60) - (1 << 40)], np.uint64)
    a, b = simhash.forest(chain, 3)
    assert {frozenset(x) for x in zip(a.tolist(), b.tolist())} == {frozenset((0, 7)), frozenset((7, 63))}


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    df = spark.createDataFrame([(None, "a b c d", "", 0), (5, "a b c d", "", 0), (5, "a b c d", "", 0), (None, "zz", "", 0)], SCHEMA)
    rows = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(df).collect())
    assert rows == [(0, 0), (0, 5), (5, 5), (5, 5)]
