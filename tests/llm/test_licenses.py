"""License scans against a plain search for the phrases, on made-up texts."""

import random
import re

from clicktrail.llm import licenses

BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in BASE.items() for p in [phrase.split()] for i in range(len(words)) if words[i:i + len(p)] == p]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_plain_search(spark, tmp_path):
    rng = random.Random(1)
    parts = ["CC-BY", "cc", "by", "General Public License", "general public", "license", "All rights", "reserved.", "x", "É", "cc by\n", "K", "K", "\x00", "_", "Apache License, Version 2.0"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)] + [None, "", "word " * 100_000 + "cc by"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "cc by", "", 1), (0, texts[0], "", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, matches string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    got = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] if r.doc_id is not None else "cc by"
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert licenses.license_matches(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_specific_matches_suppress_what_they_contain():
    scan = lambda text: {m[0] for m in licenses.Scanner(licenses.read_rules()).scan(text.encode())[1]}
    assert scan("Licensed under the Apache License, Version 2.0.") == {"apache-2.0"}
    assert scan("SPDX-License-Identifier: BSD-3-Clause") == {"bsd-3-clause"}
    assert scan("Licensed under CC BY-NC 4.0.") == {"cc-by-nc-4.0"}
    assert scan("under the GNU General Public License, version 3. See also the MIT License.") == {"gpl-3.0", "mit"}
    assert scan("The commit was permitted by the city.") == set()


def test_every_rule_names_a_word_of_its_own():
    rules = licenses.read_rules()
    assert len(rules) >= 200 and all(r.keyword in r.expression and r.priority in licenses.CONFIDENCE for r in rules)
