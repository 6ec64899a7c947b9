"""Toxicity on held-out made-up texts, and token counts against a plain search over all splits."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from clicktrail.llm import token_counts, toxicity


def made_up(n, seed):
    """Texts that are toxic only where a made-up slur and a made-up group name stand together."""
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(300)]
    for i in range(n):
        slur, group = rng.random() < 0.5, rng.random() < 0.5
        text = rng.choices(words, k=rng.randint(5, 60)) + ["blorf"] * slur + ["zanthians"] * group
        rng.shuffle(text)
        yield i, " ".join(text), int(slur and group)


def test_pairs_are_learned_and_held_out_documents_are_scored(spark):
    rows = list(made_up(1500, 1))
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + [(5000, None, 0.0), (5001, "", 0.0), (None, "word1", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows] + [(None, 1, "x"), (3, None, "x")], "doc_id long, toxic int, text string")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.scores(docs, model).collect()}
    test = {r.doc_id for r in docs.where(toxicity.held_out(docs.doc_id)).collect()}
    right = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i in test]
    assert len(right) > 200 and np.mean(right) > 0.99
    assert got[5000] == got[5001] < 0.5 and len(got) == len(rows) + 3
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s < 0.5}


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert toxicity.scores(docs, model).first().score < 0.5
    assert toxicity.scores(docs.limit(0), model).count() == 0


def plain_count(word, scores, byte_score):
    """Best (score, fewest tokens) over every split, from the right, with no sharing."""
    from functools import cache

    @cache
    def best(at):
        if at == len(word):
            return 0.0, 0
        size = len(word[at].encode())
        options = [(best(at + 1)[0] + size * byte_score, best(at + 1)[1] - size)]
        options += [(best(end)[0] + scores[word[at:end]], best(end)[1] - 1) for end in range(at + 1, len(word) + 1) if word[at:end] in scores]
        return max(options, key=lambda o: (round(o[0], 9), o[1]))

    return -best(0)[1]


def test_trie_counts_match_plain_search(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = token_counts.piece_scores(path)
    rng = random.Random(2)
    words = ["the", "there", "therefore", "thereof", "日本語", "😀", "naïve", "x" * 40] + ["".join(rng.choices("aeinrst", k=rng.randint(1, 12))) for _ in range(400)]
    counts = token_counts.WordCounts(scores)
    counts.learn(words)
    assert {w: plain_count("▁" + w, scores, counts.byte_score) for w in words} == dict(counts)
    docs = spark.createDataFrame([(1, " ".join(words), 0), (2, None, 0), (None, " the\tthere ", 0), (2, None, 0)], "doc_id long, text string, n_words int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_tokens) for r in token_counts.token_counts(docs, path).collect())
    assert got == [(0, 2, counts["the"] + counts["there"]), (1, len(words), sum(counts[w] for w in words)), (2, 0, 0), (2, 0, 0)]
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


def test_a_pair_alone_can_tell_the_label(spark):
    """Made-up texts that are toxic if exactly one of two words is there: neither word says anything by itself."""
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        one, two = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, " ".join([f"w{rng.randrange(300)}" for _ in range(12)] + ["apple"] * one + ["pear"] * two), int(one != two)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    unseen = toxicity.scores(df, model).join(df.select("doc_id", "toxic"), "doc_id").where(toxicity.held_out(F.col("doc_id")))
    assert unseen.where("(score >= 0.5) <> (toxic = 1)").count() <= 0.02 * unseen.count()


def test_scores_are_sums_over_all_pairs():
    rng = np.random.default_rng(2)
    model = toxicity.FactorizationMachine({}, 0.3, rng.normal(size=6), rng.normal(size=(6, 4)))
    for found in ([], [1], [0, 2, 5], [0, 1, 2, 3, 4, 5]):
        z = 0.3 + sum(model.weights[i] for i in found) + sum(model.vectors[i] @ model.vectors[k] for i in found for k in found if i < k)
        assert abs(model.score(np.array(found, np.int64)) - 1 / (1 + np.exp(-z))) < 1e-9
