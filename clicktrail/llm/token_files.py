"""Token files for training: flat unsigned integers, with 64-bit document offsets beside them.

The corpus is split into ranges of document ids, one file each.  ``<name>.bin``
holds the ids of all its documents without any framing, as unsigned 16-bit
integers where the vocabulary allows it and 32-bit ones otherwise.
``<name>.idx`` holds three signed 64-bit integers for each document: its id,
1 if it has no id, and the offset at which its tokens end in that file.  A table
beside them lists the files with the number of tokens in all files before each
one, a running sum over the file sizes.  A training job maps a file into memory
and finds any document by its offset.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.llm.tokens import encoder
from clicktrail.sources.tables import read_table
from clicktrail.workspace import job_folder

END_ID = 0
DOCS_PER_FILE = 20_000


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                      docs_per_file: int = DOCS_PER_FILE) -> DataFrame:
    """Write all documents in ascending order of ``doc_id``; returns the table of files.

    A null or empty text is ``end_id`` alone.  Documents without an id come first,
    and rows that share an id are ordered by a hash of their texts.  ``folder`` must
    be one that all executors reach.  A task that runs again writes a new file, and
    the table names only the one that counts.
    """
    files = max(1, -(-docs.count() // docs_per_file))
    ordered = (docs.select("doc_id", "text").repartitionByRange(files, "doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        kind = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{part:06d}-{uuid.uuid4().hex}"
        store.create_dir(root, recursive=True)
        index, total = [], 0
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                        ids = np.frombuffer(encode.encode(text) + end, "<u4").astype(kind)
                        out.write(ids.tobytes())
                        total += len(ids)
                        index.append((doc_id or 0, doc_id is None, total))
        with store.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(np.array(index, "<i8").tobytes())
        if index:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "kind": kind, "docs": len(index), "tokens": total}])

    files = stored(ordered.mapInArrow(run, "part long, name string, kind string, docs long, tokens long"), "token-file-table")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, tokens`` of every document in the files that ``files`` lists.

    ``start`` is the number of tokens in all documents before it, ``tokens`` its ids
    as little-endian unsigned 32-bit integers.  Files on a mounted file system are
    mapped into memory; from other stores they are read in one go.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        mounted = isinstance(store, fs.LocalFileSystem)

        def load(name: str, kind: str) -> np.ndarray:
            path = f"{root}/{name}"
            if mounted:
                return np.memmap(path, kind, "r")
            with store.open_input_file(path) as f:
                return np.frombuffer(f.read_buffer(), kind)

        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, index = load(row["name"] + ".bin", row["kind"]), load(row["name"] + ".idx", "<i8").reshape(-1, 3)
            starts = np.append(0, index[:-1, 2])
            for at in range(0, len(index), 500):
                part, start = index[at:at + 500], starts[at:at + 500]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[:, 0], mask=part[:, 1] == 1), pa.array(start + row["tokens_before"]),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(start, part[:, 2])], pa.binary())],
                    ["doc_id", "start", "tokens"])

    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, tokens binary")


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset, length and checksum of every document, read back from newly written token files."""
    folder = job_folder(spark, "token-files")
    if not urlparse(folder).scheme:
        folder = f"file://{os.path.abspath(folder)}"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, tables_dir, "documents"), path, folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
