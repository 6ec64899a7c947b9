"""The whole corpus pipeline on made-up documents with odd rows and column names that the stages use themselves."""

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key long, kept_doc_id long, _found int, _gone string"
BENCHMARK = "Which of these old rivers runs through the quiet valley below the northern hills of the region?"


def prose(rng, words):
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(1)
    clean = {i: prose(rng, 60) for i in range(40)}
    texts = [*clean.items(), (100, clean[3] + " more"), (101, BENCHMARK), (102, None), (103, ""), (104, " \n "), (None, prose(rng, 50)), (None, prose(rng, 50)),
             (5, prose(rng, 40)), (5, clean[5]), (105, prose(rng, 30) + "\n" + clean[7]), (106, "long " * 40_000)]
    texts += [(200 + i, prose(rng, 40) + (" awful idiot" if i % 2 else "")) for i in range(120)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", None, len(t or ""), 1, 2, 3, "x") for i, t in texts], SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(200 + i, i % 2) for i in range(120)] + [(i, 0) for i in range(40)] + [(None, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, BENCHMARK), (2, None), (None, "")], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_clean_documents_pass_every_stage(spark, tables):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "test-stage")
        assert docs.columns == columns
        left[name] = docs.select("doc_id", "text").collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in left.items()}
    assert set(range(40)) <= set(ids["toxicity"]) and not any(i in ids["toxicity"] for i in range(201, 320, 2))
    assert 101 in ids["simhash near-dedup"] and 101 not in ids["benchmark decontamination"]
    last = left["benchmark decontamination"]
    assert set(range(40)) <= {r.doc_id for r in last} and 100 not in {r.doc_id for r in last}
    assert len([r for r in last if r.doc_id == 5]) == 2 and len([r for r in last if r.doc_id is None]) == 2
    assert [r.text.count("\n") for r in last if r.doc_id == 105] == [0]


def test_every_token_is_packed_once(spark, tables):
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, tables).collect():
        pieces[r.sequence_id].append((r.offset, r.length))
    assert pieces
    for own in pieces.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
