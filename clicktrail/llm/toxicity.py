"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their first letters, hashed into a fixed number
of buckets.  Labelled documents show which buckets are tied to toxic texts
beyond chance; the most frequent others join them, since a term can matter only next to another, and are
held closer to zero.  Over these the model learns a weight for each bucket and a short
vector whose products weigh pairs, so that an insult next to the mention of a
group can count for more than the two apart.

The labelled sample is bounded by ``max_rows``.  Its bucket counts and the choice
of buckets are made by Spark; the fit itself sees only the chosen buckets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.sources.tables import read_table

BUCKETS = 1 << 18
PREFIXES = (4, 5)
WORDS = re.compile(r"\w+")
MOST_WORDS = 800_000
MAX_ROWS = 20_000
MAX_TERMS = 1024
#: A likelihood ratio this high is beyond chance even among all buckets.
LEAST_RATIO = 30.0
FACTORS = 4
#: How strongly weights are drawn to zero: those of terms tied to toxic texts, and those of merely frequent terms.
#: The second was chosen by cross-validation over labelled documents that are not held out.
TIED_DECAY = 1e-7
FREQUENT_DECAY = 1e-2


def term_buckets(word: str) -> set[int]:
    """Buckets of the terms in a run of characters without spaces."""
    terms = {t for w in WORDS.findall(word.lower()) for t in (w, *(f"{w[:n]}-" for n in PREFIXES if len(w) >= n))}
    return {zlib.crc32(t.encode()) % BUCKETS for t in terms}


class Terms(dict):
    """For each word seen, the places of its terms among ``chosen`` buckets (or the buckets themselves)."""

    def __init__(self, chosen: dict[int, int] | None = None):
        super().__init__()
        self.chosen = chosen

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        found = term_buckets(word)
        if self.chosen is not None:
            found = [self.chosen[t] for t in found if t in self.chosen]
        out = self[word] = np.array(sorted(found), np.int32).tobytes() if found else b""
        return out

    def of(self, text: str | None) -> np.ndarray:
        found = b"".join(map(self.__getitem__, (text or "").split()))
        return np.unique(np.frombuffer(found, np.int32)) if found else np.empty(0, np.int32)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of the products of their vectors``, through a logistic curve."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        v = self.vectors[found]
        z = self.bias + self.weights[found].sum() + 0.5 * float((v.sum(0) ** 2 - (v ** 2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(rows: list[np.ndarray], toxic: np.ndarray, terms: dict[int, int], steps: int = 300, rate: float = 0.05,
          decay: np.ndarray | float = TIED_DECAY, seed: int = 7) -> FactorizationMachine:
    """Fit by Adam on the whole sample; ``rows`` hold the places of each document's terms, ``decay`` may differ by term."""
    n, size = len(rows), len(terms)
    base = (toxic.sum() + 0.5) / (n + 5)
    x = np.zeros((n, size), np.float32)
    for row, found in zip(x, rows):
        row[found] = 1
    values = np.concatenate([np.zeros((size, 1)), np.random.default_rng(seed).normal(0, 0.01, (size, FACTORS))], 1).astype(np.float32)
    bias = np.float32(np.log(base / (1 - base)))
    first, second = np.zeros((size + 1, FACTORS + 1)), np.zeros((size + 1, FACTORS + 1))
    for step in range(1, steps + 1 if n and size else 1):
        w, v = values[:, 0], values[:, 1:]
        sums = x @ v
        z = bias + x @ w + 0.5 * ((sums ** 2).sum(1) - x @ (v ** 2).sum(1))
        error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / n).astype(np.float32)
        pull = x.T @ error
        slope = np.zeros_like(first)
        slope[:size, 0] = pull
        slope[:size, 1:] = x.T @ (error[:, None] * sums) - pull[:, None] * v
        slope[:size] += np.broadcast_to(decay, size)[:, None] * values
        slope[size, 0] = error.sum()
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        values -= move[:size].astype(np.float32)
        bias -= np.float32(move[size, 0])
    return FactorizationMachine(terms, float(bias), values[:, 0], values[:, 1:])


def held_out(doc_id) -> F.Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, max_terms: int = MAX_TERMS) -> FactorizationMachine:
    """Learn from the labelled documents that are not held out.

    At most ``max_rows`` of them are used, picked by a hash of their ids.  Rows with
    a null id or label are left out, and a document labelled twice counts as toxic
    if either label says so.  Without toxic examples every score is the same low one.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                toxic, texts = batch.slice(at, 500).columns
                yield pa.RecordBatch.from_arrays([toxic, pa.array([terms.of(t) for t in texts.to_pylist()], pa.list_(pa.int32()))], ["toxic", "terms"])

    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
                  .mapInArrow(run, "toxic int, terms array<int>"), "toxicity-sample")
    n, bad = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(F.count("*").alias("k"), F.sum("toxic").alias("hit"))
    cells = [("hit", f"k * {bad}D / {n or 1}"), ("k - hit", f"k * {n - bad}D / {n or 1}"),
             (f"{bad} - hit", f"({n} - k) * {bad}D / {n or 1}"), (f"{n - bad} - k + hit", f"({n} - k) * {n - bad}D / {n or 1}")]
    ratio = F.expr("2 * (" + " + ".join(f"if(({o}) > 0, ({o}) * ln(({o}) / ({e})), 0)" for o, e in cells) + ")")
    tied = F.when(ratio >= LEAST_RATIO, ratio).alias("tied")
    picked = counts.select("term", "k", tied).orderBy(F.desc("tied"), F.desc("k"), "term").limit(max_terms).collect()
    chosen, decay = [r.term for r in picked], np.array([FREQUENT_DECAY if r.tied is None else TIED_DECAY for r in picked])
    terms = {t: i for i, t in enumerate(chosen)}
    known = F.array(*map(F.lit, chosen)).cast("array<int>")
    data = rows.select("toxic", F.array_intersect("terms", known).alias("terms")).collect()
    return train([np.array([terms[t] for t in r.terms], np.int64) for r in data], np.array([r.toxic for r in data], np.float32), terms, decay=decay)


def scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` for every row; a null or empty text scores like one without any known term."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(model.terms)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = batch.slice(at, 500).columns
                yield pa.RecordBatch.from_arrays([ids, pa.array([model.score(terms.of(t)) for t in texts.to_pylist()], pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns are kept."""
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(model.terms)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield part.filter(pa.array([model.score(terms.of(t)) < threshold for t in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document in the corpus, as learned from its labelled part."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
