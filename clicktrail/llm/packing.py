"""Packing tokenized documents into fixed-length training sequences, in their order.

Each partition of the corpus is one stream of tokens.  Its sequences are the
windows between cuts, and a cut may fall at the end of a document (free), at the
end of a sentence (small penalty) or, where sentences are very long, inside one
(large penalty).  Dynamic programming over the possible cuts finds those with
the least padding plus penalties.  The best earlier cut within reach of each
cut is the front of a queue kept in rising order of cost, so the work is linear.

A stream is packed as it is read, about a million tokens at a time, and the
window still open at the end of each such part goes on in the next one.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.tokens import encoder
from clicktrail.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
SENTENCE_PENALTY = 64
INSIDE_PENALTY = 1024
PART_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def best_cuts(at: list[int], penalty: list[int], size: int) -> list[int]:
    """Indices into ``at`` of the cuts with the least padding and penalties, from 0 to the last full window's end.

    ``at`` holds the possible cuts in rising order, no two further apart than
    ``size``.  What follows the last cut returned is at most ``size`` long and
    costs nothing, since its window is still open.
    """
    cost, back, queue = [0], [0], deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > size:
            queue.popleft()
        i = queue[0]
        cost.append(cost[i] + size - (at[j] - at[i]) + penalty[j])
        back.append(i)
        while queue and cost[queue[-1]] + at[queue[-1]] >= cost[j] + at[j]:
            queue.pop()
        queue.append(j)
    j = min((j for j in range(len(at)) if at[-1] - at[j] <= size), key=lambda j: (cost[j], -at[j]))
    cuts = [j]
    while j:
        j = back[j]
        cuts.append(j)
    return cuts[::-1]


def possible_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """Where the stream may be cut, from 0 to its end, and the penalty of each cut."""
    at = np.union1d(np.append(0, doc_ends), sentence_ends)
    step = max(1, size // 8)
    gaps = np.diff(at)
    long = np.flatnonzero(gaps > step)
    inside = [np.arange(at[i] + step, at[i + 1], step) for i in long]
    at = np.union1d(at, np.concatenate(inside)) if inside else at
    penalty = np.full(len(at), INSIDE_PENALTY)
    penalty[np.isin(at, sentence_ends)] = SENTENCE_PENALTY
    penalty[np.isin(at, doc_ends)] = 0
    return at.tolist(), penalty.tolist()


class Stream:
    """Documents waiting to be packed, and the sequences packed so far."""

    def __init__(self, first_sequence: int, size: int, sentence_ids: np.ndarray):
        self.next_sequence, self.size, self.sentence_ids = first_sequence, size, sentence_ids
        self.docs: list[tuple[int | None, int, int, np.ndarray]] = []  # id, tokens before these, tokens in all, these
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.waiting += len(ids)

    def pack(self, last: bool = False) -> pa.RecordBatch:
        """The pieces of all windows that are complete; with ``last``, of the open one as well.

        What is left at the very end is cut at powers of two, which need no padding.
        """
        ids = np.concatenate([d[3] for d in self.docs] or [np.empty(0, "<u4")])
        ends = np.cumsum([len(d[3]) for d in self.docs], dtype=np.int64)
        at, penalty = possible_cuts(ends, np.flatnonzero(np.isin(ids, self.sentence_ids)) + 1, self.size)
        cuts = [at[i] for i in best_cuts(at, penalty, self.size)]
        if last:
            rest = len(ids) - cuts[-1]
            for bit in reversed(range(rest.bit_length())):
                if rest >> bit & 1:
                    cuts.append(cuts[-1] + (1 << bit))
        done, starts = cuts[-1], ends - [len(d[3]) for d in self.docs]
        piece = np.union1d(starts[starts < done], cuts[:-1]).astype(np.int64)
        stop = np.append(piece[1:], done)[:len(piece)]
        doc, window = np.searchsorted(starts, piece, "right") - 1, np.searchsorted(cuts, piece, "right") - 1
        before, total = (np.array([d[k] for d in self.docs], np.int64) for k in (1, 2))
        out = pa.RecordBatch.from_arrays([
            pa.array([self.docs[i][0] for i in doc], pa.int64()), pa.array(piece - starts[doc] + before[doc]), pa.array(stop - piece),
            pa.array(total[doc]), pa.array(window + self.next_sequence), pa.array(piece - np.array(cuts, np.int64)[window]),
            pa.array([ids[a:b].tobytes() for a, b in zip(piece, stop)], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
        self.next_sequence += len(cuts) - 1
        left = [(d, s) for d, s, e in zip(self.docs, starts, ends) if e > done]
        self.docs = [(i, b + max(0, done - s), n, t[max(0, done - s):]) for (i, b, n, t), s in left]
        self.waiting = len(ids) - done
        return out


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents, with the sequence and the offset in it that each one takes.

    Every document is its tokens and then ``end_id``; a null or empty text is
    ``end_id`` alone.  ``tokens`` holds a piece's ids as little-endian unsigned
    32-bit integers.  Documents are packed in the order of the table, partition by
    partition, without a shuffle.  Repeated rows and null ids are packed like any
    other row, an empty table gives no rows, and other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        closing = [i for t, i in encode.tokenizer.get_vocab().items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]
        stream = Stream(TaskContext.get().partitionId() << 32, size, np.array(closing))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                    stream.add(doc_id, np.frombuffer(encode.encode(text) + end, "<u4"))
                    if stream.waiting >= PART_TOKENS:
                        yield stream.pack()
        yield stream.pack(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with the word-level vocabulary of ``TOKENIZER_DIR``, each piece's ids as a checksum."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
