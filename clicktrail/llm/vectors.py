"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that brings the vectors of a bounded sample close to the
corners of a cube (Gong and Lazebnik, "Iterative Quantization").  The signs of a rotated vector
are its binary code.  The codes are cut into short pieces, one table for each,
and vectors that agree in a piece meet in that table's bucket, where their
cosine is computed from the original vectors in double precision.

The number of bits in a piece grows with the logarithm of the number of vectors, so
buckets stay small, and there are as many tables as it takes to find 99% of the
pairs at the threshold; closer pairs are found more surely.  Equal vectors are
one vector with a count.  Large buckets are split into blocks that are compared
two by two, each pair of blocks in its own group.  Links are counted
where they are found, in the first table in which a pair meets, and only a
spanning forest of them leaves a group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.llm.stored import stored
from clicktrail.sources.tables import read_table

LEAST_COSINE = 0.93
SAMPLE = 10_000
BUCKET = 4096
BLOCK = 1024
MISSED = 0.01


def learn_rotation(sample: np.ndarray, bits: int, seed: int, rounds: int = 30) -> np.ndarray:
    """A matrix whose products' signs are balanced codes: principal directions, then the best rotation of them."""
    size = sample.shape[1]
    _, directions = np.linalg.eigh(sample.T @ sample + 1e-9 * np.eye(size))
    directions = directions[:, ::-1][:, :bits]
    projected = sample @ directions
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(directions.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return directions @ turn


def table_plan(vectors: int, least_cosine: float) -> tuple[int, int]:
    """Bits in a code piece, and the number of tables."""
    bits = max(4, math.ceil(math.log2(max(2, vectors) / BUCKET)))
    agree = (1 - math.acos(least_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree)) if agree < 1 else 1


def _unit(rows) -> np.ndarray:
    values = np.stack(rows).astype(np.float64)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compare(group: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links found in one pair of blocks: their number for each vector, and the smallest vector it is joined to."""
    units, codes = _unit(group.embedding), np.stack(group.codes)
    table, part = int(group.table.iloc[0]), group.part.to_numpy()
    one, two = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    near = units[one] @ units[two].T >= least_cosine
    a, b = np.nonzero(near)
    a, b = one[a], two[b]
    if group.low.iloc[0] == group.high.iloc[0]:
        a, b = a[a < b], b[a < b]
    elif part.min() == part.max():  # the other block is empty
        a, b = a[:0], b[:0]
    new = (codes[a, :table] != codes[b, :table]).all(1)
    a, b = a[new], b[new]
    copies, ids = group.copies.to_numpy(), group.vector.to_numpy()
    links = np.bincount(a, copies[b], len(group)) + np.bincount(b, copies[a], len(group))
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    found = links > 0
    return pd.DataFrame({"vector": ids[found], "links": links[found].astype(np.int64), "root": root[found]})


def linked_vectors(rows: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine is at least
    ``least_cosine``.  Vectors that are null, zero or of another length, or that hold null
    or non-finite values, and rows without a label are linked with nothing.
    ``n_links`` counts rows, so repeated rows are linked with each other.
    ``component_id`` is the smallest ``vec_id`` reachable; a null one is never the
    smallest and is not kept.  Other columns are ignored.
    """
    x = F.col("embedding")
    sound = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(x, lambda v: v != 0)
    vector = F.when(F.coalesce(sound, F.lit(False)) & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))
    rows = rows.select("vec_id", "label", "embedding", vector.alias("vector"))
    distinct = stored(rows.where("vector is not null").groupBy("vector", "label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    number = distinct.count()
    sample = distinct.orderBy("vector").limit(SAMPLE).select("embedding").toPandas().embedding
    size = max(map(len, sample), default=1)
    bits, tables = table_plan(number, least_cosine)
    padded = lambda values: [np.pad(np.asarray(v, np.float64)[:size], (0, max(0, size - len(v)))) for v in values]
    whole = _unit(padded(sample)) if len(sample) else np.zeros((1, size))
    turns = np.concatenate([learn_rotation(whole, size, seed) for seed in range(-(-bits * tables // size))], 1)[:, :bits * tables]

    @F.pandas_udf("array<int>")
    def codes(embedding: pd.Series) -> pd.Series:
        signs = (np.stack(padded(embedding)) @ turns > 0).reshape(len(embedding), tables, bits)
        return pd.Series(list((signs @ (1 << np.arange(bits))).astype(np.int32)))

    coded = stored(distinct.select("vector", "label", "embedding", "copies", codes("embedding").alias("codes")), "vector-codes")
    bucket = ["label", "length", "table", "code"]
    met = coded.select("*", F.size("embedding").alias("length"), F.posexplode("codes").alias("table", "code"))
    blocks = met.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    part = F.pmod(F.xxhash64("vector", "table"), F.col("blocks")).cast("int")
    pairs = (met.join(blocks, bucket).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    found = stored(pairs.select(*bucket, "low", "high", "part", "vector", "copies", "codes", "embedding").groupBy(*bucket, "low", "high").applyInPandas(
        lambda group: _compare(group, least_cosine), "vector long, links long, root long"), "vector-links")
    groups = connected_components(found.select("vector", "root")).withColumnRenamed("node", "vector")
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    named = distinct.select("vector", "first_id", "copies").join(links, "vector", "left").join(groups, "vector", "left").withColumn(
        "component", F.coalesce("component", "vector"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = named.join(smallest, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.when(F.col("known").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "vector").join(known.withColumn("known", F.lit(True)), "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
