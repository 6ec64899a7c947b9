"""Token encoding, token files and packing against the tokenizer itself and brute force, on made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktrail.llm import packing, token_files
from clicktrail.llm.tokens import WordEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", " ", "  two  spaces ", "tabs\t and\n\n lines \n", "it's we'LL Don't", "Ünï çödé ß Œuvre İI", "日本語 テスト。 a　b 　c",
       "x y   z", "<|endoftext|> and <|startoftext|>", "é café ", "😀 😀😀 …", "a\x1c b\x1f c\x85 d", "12345 3.14 1,000", "w" * 5000,
       "\n Is\r\n  it", "ΑΣ ΣΑΣ", "trailing ", "100%%% and### the&&&"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(tokenizer, text, end):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def reference(name):
    t = Tokenizer.from_file(path(name))
    t.encode_special_tokens = True
    return t


@pytest.mark.parametrize("name", FILES)
def test_words_encode_like_whole_texts(name):
    fast, plain, rng = WordEncoder(path(name)), reference(name), random.Random(1)
    texts = ODD + ["".join(rng.choices("ab .,'\n\té ß1-", k=60)) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    words = ["the", "a", "Sentence.", "ends", "why?", "token", "unbelievable", "12", "ünï"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 900]))) for _ in range(120)] + ODD + [None, "no end " * 9000]
    ids = rng.sample(range(10_000), len(texts) - 1)
    return list(zip([*ids, None], texts))


def test_token_files_round_trip(spark, docs, tmp_path):
    df = spark.createDataFrame([(t, i, "clash") for i, t in docs], "text string, doc_id long, tokens string").repartition(3)
    folder = f"file://{tmp_path}/tokens"
    files = token_files.write_token_files(df, path(FILES[0]), folder, docs_per_file=30)
    got = sorted((r.start, r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in token_files.read_token_files(files, folder).collect())
    plain, start, expected = reference(FILES[0]), 0, []
    for i, t in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        expected.append((start, i, plain_ids(plain, t, 0)))
        start += len(expected[-1][2])
    assert got == expected
    empty = token_files.write_token_files(df.limit(0), path(FILES[0]), f"{folder}-none")
    assert token_files.read_token_files(empty, folder).count() == 0


def test_packed_pieces_hold_every_token_once(spark, docs):
    df = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, offset int").repartition(2)
    pieces = packing.pack_documents(df, path(FILES[1]), size=256).collect()
    plain = reference(FILES[1])
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == {i for i, _ in docs}
    for i, t in docs:
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert ids == plain_ids(plain, t, 2) and own[0].doc_tokens == len(ids)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    padding = used = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        lengths = [p.length for p in own]
        assert [p.offset for p in own] == np.cumsum([0, *lengths])[:-1].tolist() and sum(lengths) <= 256
        used += sum(lengths)
        padding += 0 if sum(lengths).bit_count() == 1 else 256 - sum(lengths)
    assert padding < 0.08 * used
    assert packing.pack_documents(df.limit(0), path(FILES[1])).count() == 0


def test_cuts_cost_least():
    rng = random.Random(4)
    for _ in range(200):
        at = np.cumsum([0, *(rng.randint(1, 6) for _ in range(rng.randint(1, 14)))]).tolist()
        penalty = [0, *(rng.choice([0, 2, 9]) for _ in at[1:])]
        cost = [0] + [1e9] * (len(at) - 1)
        for j in range(1, len(at)):
            cost[j] = min(cost[i] + 10 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 10)
        cuts = packing.best_cuts(at, penalty, 10)
        own = sum(10 - (at[b] - at[a]) + penalty[b] for a, b in zip(cuts, cuts[1:]))
        assert all(at[b] - at[a] <= 10 for a, b in zip(cuts, cuts[1:])) and at[-1] - at[cuts[-1]] <= 10
        assert own == min(c for c, a in zip(cost, at) if at[-1] - a <= 10)


def test_checksums_in_the_query(spark, tmp_path):
    spark.createDataFrame([(2, "one two"), (1, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in token_files.token_offsets(spark, str(tmp_path)).collect()}
    ids = np.array(plain_ids(reference(FILES[0]), "one two", 0), "<u4")
    assert (rows[1].start, rows[1].n_tokens, rows[2].start, rows[2].n_tokens) == (0, 1, 1, len(ids))
    assert rows[2].ids_crc32 == zlib.crc32(ids.tobytes())
    assert {r.doc_id: r.length for r in packing.packed_documents(spark, str(tmp_path)).groupBy("doc_id").sum("length").withColumnRenamed("sum(length)", "length").collect()}[1] == 1
