"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is learned from a bounded sample: k-means splits it into a few groups, each
group is split again, and so on down to small leaves.  Every vector of the table then
goes down the tree into a leaf.  A query visits leaves best-bin-first: a priority queue
holds the branches passed by, nearest centre first, and the next leaf lies under
the nearest of them.  How many leaves a query visits is measured, not guessed: for a few
queries the true neighbours are found by comparing with every vector, and visits
widen until that share of them lies in the leaves visited.

Equal vectors are one vector with its smallest ids, so copies neither fill a leaf nor
repeat a search.  A region of the tree is what lies under one child of the root.  Regions and the
queries that visit them are cut into blocks.  Every pair of blocks is a group of its own, in which a
query is compared with the leaves it visits and keeps its nearest rows only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.sources.tables import read_table

NEIGHBOURS = 10
RECALL = 0.97
SAMPLE = 50_000
TRIAL_QUERIES = 200
BRANCHES = 8
#: A leaf holds about twice the square root of the number of vectors, and at least so many of the sample.
LEAF_SAMPLE = 25
BLOCK = 16_384
QUERY_EVERY = 100


@dataclass
class Tree:
    """Nodes by number, the root first: their centres, their children, and the leaf number of those without any."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by taking the nearest child at every level."""
        node, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            at, rows = waiting.pop()
            node[rows] = at
            if self.children[at] and len(rows):
                nearest = np.argmin(_squares(vectors[rows], self.centres[self.children[at]]), 1)
                waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[at])]
        return self.leaf[node]

    def regions(self) -> np.ndarray:
        """For each leaf, the child of the root that it lies under."""
        out = np.zeros(int(self.leaf.max()) + 1, np.int64)
        waiting = [(child, i) for i, child in enumerate(self.children[0])]
        while waiting:
            node, region = waiting.pop()
            waiting += [(child, region) for child in self.children[node]]
            if not self.children[node]:
                out[self.leaf[node]] = region
        return out

    def visits(self, vector: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves on a best-bin-first walk."""
        away = _squares(vector[None], self.centres)[0].tolist()
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            node = heapq.heappop(queue)[1]
            while self.children[node]:  # down to a leaf, leaving the other branches in the queue
                near, *others = sorted((away[c], c) for c in self.children[node])
                for branch in others:
                    heapq.heappush(queue, branch)
                node = near[1]
            found.append(int(self.leaf[node]))
        return found


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, up to rounding."""
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """The group of each row."""
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        group = np.argmin(_squares(rows, centres), 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, rows)
        sizes = np.bincount(group, minlength=k)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return group


def grow(sample: np.ndarray, leaf_rows: int, branches: int = BRANCHES, seed: int = 5) -> Tree:
    """A tree whose leaves hold at most about ``leaf_rows`` vectors of the sample."""
    rng = np.random.default_rng(seed)
    centres, children, waiting = [sample.mean(0)], [[]], [(0, np.arange(len(sample)))]
    while waiting:
        at, rows = waiting.pop()
        if len(rows) <= max(leaf_rows, branches):
            continue
        group = _k_means(sample[rows], branches, rng)
        parts = [rows[group == i] for i in range(branches) if (group == i).any()]
        for part in parts if len(parts) > 1 else []:
            children[at].append(len(centres))
            waiting.append((len(centres), part))
            centres.append(sample[part].mean(0))
            children.append([])
    is_leaf = np.array([not c for c in children])
    return Tree(np.array(centres), children, np.where(is_leaf, np.cumsum(is_leaf) - 1, -1))


def _matrix(vectors: Iterable, size: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are padded with zeros."""
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _closest(queries: np.ndarray, vectors: np.ndarray, wanted: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the vectors that may hold its ``wanted`` nearest rows, with their exact distances."""
    rough = _squares(queries, vectors)
    last = min(wanted, len(vectors)) - 1
    limit = np.partition(rough, last, 1)[:, last]
    slack = 1e-9 * ((queries ** 2).sum(1) + (vectors ** 2).sum(1).max())
    for i, row in enumerate(rough):
        near = np.flatnonzero(row <= limit[i] + slack[i])
        yield i, near, np.sqrt(((vectors[near] - queries[i]) ** 2).sum(1))


def _best(found: DataFrame, wanted: int) -> DataFrame:
    """Of ``query, vector, score, ids``, the nearest rows of each query: ties go to the smaller id."""
    first = Window.partitionBy("query").orderBy("score", F.col("ids")[0])
    return found.withColumn("_n", F.row_number().over(first)).where(f"_n <= {wanted}").drop("_n")


def nearest_neighbours(rows: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the nearest of ``rows`` to each of ``queries`` (both vec_id, embedding).

    Queries are rows of the same table: a query's own id is no candidate for it.
    ``score`` is the Euclidean distance in double precision; equal distances are ranked by ``vec_id``.
    Vectors that are null, empty, zero or hold null or non-finite values, and rows without an id, take no part; a shorter vector counts as
    padded with zeros.  Rows repeated in id and vector count once.  At least ``recall`` of the true neighbours of a trial sample
    were found with the number of visits used.  Other columns are ignored; an empty table gives no rows.
    """
    spark = rows.sparkSession
    x = F.col("embedding")
    sound = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(x, lambda v: v != 0) & F.col("vec_id").isNotNull()
    known = rows.where(sound).select("vec_id", x.cast("array<double>").alias("embedding")).distinct()
    wanted = neighbours + 1  # one may be the query itself
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stored(known.withColumn("_n", F.row_number().over(smallest)).where(f"_n <= {wanted}").groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")).select(F.xxhash64("embedding", "ids").alias("vector"), "embedding", "ids"), "distinct-vectors")
    count, size = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _matrix(distinct.orderBy("vector").limit(SAMPLE).toPandas().embedding, size)
    tree = grow(sample, max(LEAF_SAMPLE, int(2 * len(sample) / count ** 0.5)))

    asked = queries.where(sound).select(F.col("vec_id").alias("query_id"), x.cast("array<double>").alias("embedding")).distinct()
    searched = stored(distinct.join(asked.select("embedding").distinct(), "embedding", "left_semi"), "query-vectors")

    def in_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaves_of(_matrix(batch["embedding"].to_pylist(), size)) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int64())], [*batch.schema.names, "leaf"])

    placed = stored(distinct.mapInArrow(in_leaves, "vector long, embedding array<double>, ids array<long>, leaf long"), "vectors-in-leaves")
    most = _visits_needed(tree, placed, searched, size, neighbours, recall)

    def visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                leaves = [tree.visits(v, most) for v in _matrix(part["embedding"].to_pylist(), size)]
                yield pa.RecordBatch.from_arrays([part["vector"], part["embedding"], pa.array(leaves, pa.list_(pa.int64()))], ["vector", "embedding", "leaves"])

    region = F.element_at(F.array(*map(F.lit, tree.regions().tolist())), F.col("leaf").cast("int") + 1)
    visiting = searched.select("vector", "embedding").mapInArrow(visits, "vector long, embedding array<double>, leaves array<long>").select(
        F.col("vector").alias("query"), "embedding", F.explode("leaves").alias("leaf")).groupBy("query", "embedding", region.alias("region")).agg(F.collect_list("leaf").alias("leaves"))
    # The tree bounds the number of regions, so their sizes are a small table.
    placed = placed.withColumn("region", region)
    here = placed.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    there = visiting.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks"))
    blocks = stored(here.join(there, "region"), "region-blocks")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one_of = lambda key, n: F.pmod(F.xxhash64(key, F.lit(1)), F.col(n)).cast("int")
    group = ["region", "block", "query_block"]
    left = visiting.join(blocks, "region").withColumn("query_block", one_of("query", "query_blocks")).select("query", "embedding", "leaves", "region", "query_block", every("blocks").alias("block"))
    right = placed.join(blocks, "region").withColumn("block", one_of("vector", "blocks")).select("vector", "embedding", "ids", "leaf", "region", "block", every("query_blocks").alias("query_block"))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        a, b, ids = _matrix(asking.embedding, size), _matrix(held.embedding, size), held.ids.to_numpy()
        number, query = asking["query"].to_numpy(np.int64), []
        score, row = [], []
        owner = np.repeat(np.arange(len(asking)), [len(x) for x in asking.leaves])
        visited = np.concatenate([*asking.leaves, np.empty(0, np.int64)])
        for leaf, rows in held.groupby("leaf").indices.items():
            who = owner[visited == leaf]
            for i, near, away in _closest(a[who], b[rows], wanted) if len(who) else []:
                query.append(np.full(len(near), who[i]))
                score.append(away)
                row.append(rows[near])
        if not query:
            return pd.DataFrame({"query": number[:0], "score": np.empty(0), "ids": ids[:0]})
        query, score, row = map(np.concatenate, (query, score, row))
        order = np.lexsort((np.array([x[0] for x in ids[row]]), score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[rank < wanted]
        return pd.DataFrame({"query": number[query[best]], "score": score[best], "ids": ids[row[best]]})

    met = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInPandas(compare, "query long, score double, ids array<long>")
    found = _best(met, wanted).withColumnRenamed("query", "vector")
    answers = asked.join(searched.select("vector", "embedding"), "embedding").join(found, "vector").select("query_id", "score", F.explode("ids").alias("vec_id"))
    ranked = answers.where("vec_id <> query_id").withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(f"rank <= {neighbours}").select("query_id", "rank", "vec_id", "score")


def _visits_needed(tree: Tree, placed: DataFrame, searched: DataFrame, size: int, neighbours: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of some trial queries lie in them."""
    trial = searched.orderBy("vector").limit(TRIAL_QUERIES).toPandas()
    leaves = int(tree.leaf.max()) + 1
    if leaves == 1 or not len(trial):
        return leaves
    queries = _matrix(trial.embedding, size)

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors, leaf = _matrix(part["embedding"].to_pylist(), size), part["leaf"].to_numpy()
                found = [(i, s, [k]) for i, near, away in _closest(queries, vectors, neighbours + 1) for s, k in zip(away.tolist(), leaf[near].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.float64(), pa.list_(pa.int64())))], ["query", "score", "ids"])

    true = _best(placed.select("embedding", "leaf").mapInArrow(nearest, "query long, score double, ids array<long>"), neighbours + 1).where("score > 0").collect()
    order = [{leaf: n for n, leaf in enumerate(tree.visits(q, leaves), 1)} for q in queries]
    needed = sorted(order[r["query"]][r["ids"][0]] for r in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to one in a hundred, found among all."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))
