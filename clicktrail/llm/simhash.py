"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most three bits agree on one of three
blocks up to a point: leaving out the block that holds most of the differing
bits leaves at most two.  Over the other two blocks both fingerprints therefore
reach a common point when each changes at most one bit, half the remaining
distance.  So every distinct fingerprint emits, for each block left out, itself
and all its one-bit variants; equal variants meet in a shuffle, and fingerprints
that meet are linked only if they really differ in few enough bits.

Documents with equal fingerprints are one fingerprint here, so a large group of
copies costs nothing.  Fingerprints that meet on one variant are linked as a
spanning forest of their true links, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.llm.stored import stored
from clicktrail.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
#: First and last bit of each block.
BLOCKS = ((0, 21), (21, 42), (42, 64))
STEP = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text given as UTF-8 bytes, as an unsigned integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a
    bit is set if it is set in more than half of the XXH64 (seed 42) hashes of the
    word shingles.  A text shorter than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, STEP):
        part = words[at:at + STEP + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its text column replaced by ``fingerprint``, a long holding the 64 bits."""
    keep = [c for c in docs.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                prints = np.array([fingerprint(t, shingle_words) for t in part.column(0).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(prints.view(np.int64))], [*keep, "fingerprint"])

    schema = docs.select(*keep, F.lit(0).cast("long").alias("fingerprint")).schema
    return docs.select(F.col("text").cast("binary"), *keep).mapInArrow(run, schema)


def _variants(max_bits: int) -> list[tuple[int, int]]:
    """(bits kept, bits changed) for each variant; the block left out carries its number."""
    if max_bits > 3:
        raise ValueError("one-bit variants of two blocks find fingerprints up to 3 bits apart")
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    out = []
    for number, (low, high) in enumerate(BLOCKS, 1):
        left_out = (1 << high) - (1 << low)
        flips = [0, *(1 << i for i in range(64) if not low <= i < high)]
        out += [(signed(~left_out & (1 << 64) - 1), signed(f | number << low)) for f in flips]
    return out


def forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each fingerprint to the others it reaches in steps of at most ``max_bits`` bits."""
    left, one, two = prints, [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= max_bits
            found, left = left[near], left[~near]
            one.append(np.full(len(found), here))
            two.append(found)
            queue.extend(found)
    return (np.concatenate(one), np.concatenate(two)) if one else (prints[:0], prints[:0])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links between distinct fingerprints that join all within ``max_bits`` bits of each other."""
    variants = F.explode(F.array(*(F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in _variants(max_bits))))
    met = (prints.select("fingerprint").distinct().select("fingerprint", variants.alias("v"))
           .select(F.col("fingerprint").bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.flip")).alias("variant"), "fingerprint")
           .repartition("variant").sortWithinPartitions("variant"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.int64)
        for batch in _with_end(batches):
            now = rest if batch is None else np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], 1)
            starts = np.flatnonzero(np.diff(now[0], prepend=now[0][:1] - 1))
            ends = np.append(starts[1:], now.shape[1])
            if batch is not None:  # the last variant may go on in the next batch
                rest = now[:, starts[-1]:] if len(starts) else now
                starts, ends = starts[:-1], ends[:-1]
            pair = starts[ends - starts == 2]
            a, b = now[1][pair], now[1][pair + 1]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
            links = [(a[near], b[near])]
            for i in np.flatnonzero(ends - starts > 2):
                one, two = forest(now[1][starts[i]:ends[i]].view(np.uint64), max_bits)
                links.append((one.view(np.int64), two.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links)], ["a", "b"])

    links = met.mapInArrow(run, "a long, b long")
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_bits`` bits apart.  A null or empty text has
    fingerprint 0 and is linked like any other; a null ``doc_id`` keeps its row and
    is never the smallest, so a group of such rows alone has a null component.
    Repeated rows are returned as often as they occur; other columns are ignored.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = stored(firsts.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-groups")
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by id and text together: rows that repeat both are reduced to one, and
    different texts under one id are different documents.  A document without an id stays only if its group has none with an id.
    All columns are returned, whatever their names.
    """
    key = F.xxhash64("doc_id", "text")
    near = near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group"))
    first = F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key")
    kept = near.join(docs.select("doc_id", key.alias("row_key")).distinct(), "row_key").groupBy("group").agg(first).select("row_key")
    rows = docs.select(key.alias("row_key"), F.struct("*").alias("row"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in the corpus."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
