"""License scans: ordered signature rules over the words of a text.

``license_rules.txt`` holds a few hundred hand-written expressions, each with a
label, a priority and a keyword.  A text is reduced to its lower-case words, and
only the rules whose keyword is among them are tried.  Matches overlap, since
general wording stands inside specific wording: a match that lies within another of
the same or a higher priority is dropped.  ``PHRASES`` are matched in addition and
always reported, wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.tables import read_table


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    expression: str
    always: bool = False


PHRASES = (Rule("cc-by", 3, "cc", "cc by", True), Rule("gpl", 3, "general", "general public license", True),
           Rule("reserved", 1, "reserved", "all rights reserved", True))
#: How sure a match of each priority is.
CONFIDENCE = {5: 1.0, 4: 0.95, 3: 0.85, 2: 0.7, 1: 0.4}
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
MATCHES = "array<struct<label: string, start: long, words: long, confidence: double, always: boolean>>"


def read_rules(path: str | Path = Path(__file__).with_name("license_rules.txt")) -> list[Rule]:
    """The rules in a file of ``label|priority|keyword|expression`` lines, in order."""
    lines = (line.split("|", 3) for line in Path(path).read_text(encoding="utf-8").splitlines() if line and line[0] != "#")
    return [Rule(label, int(priority), keyword, expression) for label, priority, keyword, expression in lines]


class Scanner:
    """Rules compiled and grouped by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_keyword: dict[bytes, list[tuple[int, Rule, re.Pattern]]] = {}
        for order, rule in enumerate(rules):
            pattern = re.compile(rb"(?<!\S)(?:" + rule.expression.encode() + rb")(?!\S)")
            self.by_keyword.setdefault(rule.keyword.encode(), []).append((order, rule, pattern))

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[str, int, int, float, bool]]]:
        """The number of words, and each match kept: label, first word, number of words, confidence, always reported."""
        words = (text or b"").translate(TO_WORDS).split()
        keywords = self.by_keyword.keys() & set(words) if self.by_keyword else ()
        if not keywords:
            return len(words), []
        joined, found = b" ".join(words), []
        for order, rule, pattern in sorted((r for k in keywords for r in self.by_keyword[k]), key=lambda r: r[0]):
            at = start = 0
            for match in pattern.finditer(joined):
                start += joined.count(b" ", at, match.start())
                at = match.start()
                found.append((start, start + match[0].count(b" ") + 1, rule.priority, order, rule))
        found.sort(key=lambda m: (m[0], -m[1], -m[2], m[3]))
        kept, reach = [], dict.fromkeys(CONFIDENCE, 0)  # how far the matches of each priority reach so far
        for start, end, priority, _, rule in found:
            if not rule.always:
                if any(reach[p] >= end for p in reach if p >= priority):
                    continue
                reach[priority] = max(reach[priority], end)
            kept.append((rule.label, start, end - start, CONFIDENCE[priority], rule.always))
        return len(words), kept


def license_matches(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """``doc_id, n_words, matches`` of every row.

    A null or empty text has no words and no matches.  Words are runs of letters,
    digits and non-ASCII characters, counted from 0.  Repeated rows are returned as
    often as they occur, and other columns are ignored.
    """
    rules = [*PHRASES, *read_rules()] if rules is None else list(rules)
    names = ["label", "start", "words", "confidence", "always"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()]))))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = batch.slice(at, 500).columns
                found = [scanner.scan(t) for t in texts.to_pylist()]
                matches = pa.array([[dict(zip(names, m)) for m in own] for _, own in found], kind)
                yield pa.RecordBatch.from_arrays([ids, pa.array([n for n, _ in found], pa.int64()), matches], ["doc_id", "n_words", "matches"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id long, n_words long, matches {MATCHES}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document in the corpus, and where the phrases always reported stand."""
    found = license_matches(read_table(spark, tables_dir, "documents"))
    phrases = F.filter("matches", lambda m: m.always)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches.label)), ",")
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"), labels(F.col("phrases")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.confidence"), F.lit(0.0)).alias("score"))
