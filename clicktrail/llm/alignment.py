"""Where two tokenizers cut a text at the same places, and which of their tokens stand for each other.

Both token sequences cover the same bytes.  Every token points to the token of the other
sequence that reaches farthest to the right among those it overlaps, or stays where it is if none
reaches farther.  Replacing each pointer by its successor's, over and over, doubles the
steps it spans until all tokens of a group point to the group's last one: the places
where both sequences end a token cut the text into such groups.

No token spans a space that follows a word, so a text is aligned word by word.
Each worker aligns a distinct word once, many words at a time, and looks it up after that.
Links are counted over the whole corpus first.  Two linked tokens end together, so one is
the end of the other: both vocabularies bound the number of different links, and the table
of counts is small enough for every task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicktrail.llm.stored import stored
from clicktrail.llm.tokens import encoder
from clicktrail.sources.tables import read_table

#: A space between two words; with more white space around it, it stays inside.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACE = re.compile(r"^ | $| \s|\s ")
MOST_WORDS = 400_000
MOST_CHARACTERS = 20_000_000
#: Words encoded in one call.
TOGETHER = 200
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def jump(successor: np.ndarray) -> np.ndarray:
    """The last token that each token reaches by following ``successor``."""
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            return successor
        successor = farther


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sequences, as the number of the ``a`` token that ends it.

    The ends are ascending byte offsets, and both sequences end together.
    """
    farthest_b = np.searchsorted(b_ends, a_ends)  # the token of b over a's last byte
    farthest_a = np.searchsorted(a_ends, b_ends)
    n = len(a_ends)
    successor = np.concatenate([np.where(b_ends[farthest_b] > a_ends, n + farthest_b, np.arange(n)), farthest_a])
    last = jump(successor)
    return last[:n], last[n:]


@dataclass
class Links:
    """How often each pair of tokens is linked in the corpus, by ascending pair, and whether it is the best of its ``b`` token."""

    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray


class AlignedWords(dict):
    """Looking up a word gives its number; after ``align`` the columns hold what is known of it.

    A word stands for itself after a space, as both tokenizers see it.
    """

    def __init__(self, a_path: str, b_path: str, with_texts: bool = True):
        super().__init__()
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        byte = {character: b for b, character in encoder(a_path).characters.items()}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        b_tokens = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(t[3:-1], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in b_tokens]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        #: Each id as text, followed by the mark that its place asks for: inside a side, at its end, at the end of a group.
        self.written = [[f"{i}{mark}".encode() for i in range(max(len(self.a_bytes), len(self.b_bytes)))] for mark in (",", "|", ";")]
        self.with_texts = with_texts
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.texts: list[bytes] = []
        self.characters = 0
        self.sound = np.empty(0, bool)
        self.tokens = np.empty((0, 2), np.int64)
        self.links = np.empty(0, np.int64)  # pairs of all words, one after the other
        self.ends = np.zeros(1, np.int64)  # where each word's links end, with a leading 0

    @property
    def full(self) -> bool:
        return len(self) > MOST_WORDS or self.characters > MOST_CHARACTERS

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        """The numbers of a text's words; a null or empty text has none."""
        if not text:
            return np.empty(0, np.int64)
        words = BETWEEN_WORDS.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def align(self) -> None:
        """Encode and align the words looked up since the last call."""
        words, self.new = self.new, []
        if not words:
            return
        numbers = {True: [], False: []}  # words that begin or end with white space would run into their neighbours
        for number, word in enumerate(words):
            numbers[not (word[:1].isspace() or word[-1:].isspace() or not word)].append(number)
        parts = [numbers[True][i:i + TOGETHER] for i in range(0, len(numbers[True]), TOGETHER)] + [[n] for n in numbers[False]]
        encoded, order = [], []
        while parts:
            part = parts.pop()
            a, b, covered = self._encoded(" ".join([words[n] for n in part]))
            if len(part) > 1 and not covered:
                parts += [[n] for n in part]
            else:
                encoded.append((a, b) if covered else (a[:0], b[:0]))
                order += [(n, covered) for n in part]
        place, sound = np.array(order, np.int64).reshape(-1, 2).T
        a_ids, b_ids = (np.concatenate(side) for side in zip(*encoded))
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_group, b_group = groups(a_ends, b_ends)
        last_a, last_b = np.append(np.diff(a_group) != 0, True)[:len(a_ids)], np.append(np.diff(b_group) != 0, True)[:len(b_ids)]

        sizes = np.fromiter((len(words[n].encode()) + 1 for n in place), np.int64, len(place)) * sound
        word_ends = np.cumsum(sizes)
        stops = np.stack([np.searchsorted(e, word_ends, "right") for e in (a_ends, b_ends, a_ends[last_a])])
        starts = np.concatenate([np.zeros((3, 1), np.int64), stops[:, :-1]], 1)
        back = np.argsort(place)
        counts = (stops - starts)[:, back]
        self.links = np.concatenate([self.links, _slices(a_ids[last_a] << 32 | b_ids[last_b], starts[2][back], counts[2])])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts[2])])
        self.tokens, self.sound = np.concatenate([self.tokens, counts[:2].T]), np.concatenate([self.sound, sound[back] == 1])
        self.characters += int(sizes.sum())
        if self.with_texts:
            mixed = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
            marks = np.concatenate([np.where(last_a, 1, 0), np.where(last_b, 2, 0)])[mixed].tolist()
            written = [self.written[mark][i] for i, mark in zip(np.concatenate([a_ids, b_ids])[mixed].tolist(), marks)]
            cuts = np.stack([starts[0] + starts[1], stops[0] + stops[1]])[:, back].tolist()
            self.texts += [b"".join(written[i:j]) for i, j in zip(*cuts)]

    def _encoded(self, text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        """Both token sequences of a text, and whether they cover the same bytes."""
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        covered = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode()
        return np.array(a, np.int64), np.array(b, np.int64), covered

    def sums(self, known: Links, first: int = 0) -> np.ndarray:
        """``COUNTS`` of every word from number ``first`` on, if it is in the corpus."""
        ends = self.ends[first:] - self.ends[first]
        n = np.diff(ends)
        at = np.searchsorted(known.pairs, self.links[self.ends[first]:])
        totals = np.stack([np.append(0, np.cumsum(np.append(v, 0)[at]))[ends] for v in (known.best, known.counts)], 1)
        return np.concatenate([self.tokens[first:], np.stack([n, n], 1), np.diff(totals, axis=0)], 1)


def _slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` one after the other."""
    return values[np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())]


_words: dict[tuple[str, str, bool], AlignedWords] = {}


def _aligned_words(a_path: str, b_path: str, with_texts: bool) -> AlignedWords:
    """One table in each worker process, shared by the tasks of a step."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    if (a_path, b_path, with_texts) not in _words:
        _words.clear()
        _words[a_path, b_path, with_texts] = AlignedWords(a_path, b_path, with_texts)
    return _words[a_path, b_path, with_texts]


def _word_numbers(texts: list[str | None], words: AlignedWords) -> list[np.ndarray]:
    """Word numbers of each text; none where the tokenizers do not cover the same bytes."""
    numbers = [words.numbers(t) for t in texts]
    words.align()
    return [n if words.sound[n].all() else n[:0] for n in numbers]


def corpus_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``pair, links``: how often each pair of tokens ends together, over all texts; ``pair`` is ``a << 32 | b``."""

    def totals(words: AlignedWords, seen: np.ndarray) -> pa.RecordBatch:
        pairs, place = np.unique(words.links, return_inverse=True)
        links = np.zeros(len(pairs), np.int64)
        np.add.at(links, place, np.repeat(seen, np.diff(words.ends)))
        used = links > 0
        return pa.RecordBatch.from_arrays([pa.array(pairs[used]), pa.array(links[used])], ["pair", "links"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _aligned_words(a_path, b_path, False)
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                found = np.concatenate(_word_numbers(batch.slice(at, 200).column(0).to_pylist(), words))
                seen = np.append(seen, np.zeros(len(words) - len(seen), np.int64)) + np.bincount(found, minlength=len(words))
                if words.full:
                    yield totals(words, seen)
                    words.forget()
                    seen = seen[:0]
        if len(seen):
            yield totals(words, np.append(seen, np.zeros(len(words) - len(seen), np.int64)))

    return docs.select("text").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def token_alignment(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How two tokenizers' tokens match in each text of ``docs`` (doc_id, text).

    ``a_path`` is a byte-level file of the tokenizers library and sees the text after a space;
    ``b_path`` is a sentencepiece model that puts a space first itself.  Special tokens
    inside texts are plain text.  One row for each row of ``docs``:

    * ``n_a``, ``n_b``, ``n_groups``: tokens, and groups between places where both end one;
    * ``n_links``: pairs of tokens that end together; ``n_best``: those that are the most frequent link of their ``b`` token; ``count_sum``: how
      often the links occur in the corpus, summed;
    * ``groups_sha256``: hash of the ids of all groups, ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty or changed by one of the tokenizers have no tokens: zeros and an empty
    hash.  They keep their row, as do repeated rows and those without an id.  Other columns are ignored.
    """
    counted = stored(corpus_links(docs, a_path, b_path), "token-links").orderBy("pair").toPandas()
    pairs, counts = counted.pair.to_numpy(np.int64), counted.links.to_numpy(np.int64)
    highest = np.zeros(1 + int((pairs & 0xFFFFFFFF).max(initial=0)), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    known = Links(pairs, counts, (counts == highest[pairs & 0xFFFFFFFF]).astype(np.int64))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _aligned_words(a_path, b_path, True)
        sums = words.sums(known)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                ids, texts = batch.slice(at, 200).columns
                numbers = _word_numbers(texts.to_pylist(), words)
                sums = np.concatenate([sums, words.sums(known, len(sums))])
                totals = np.array([sums[n].sum(0) for n in numbers])
                hashes = [hashlib.sha256(b"".join(map(words.texts.__getitem__, n.tolist()))[:-1]).hexdigest() if len(n) else "" for n in numbers]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c) for c in totals.T), pa.array(hashes)], ["doc_id", *COUNTS, "groups_sha256"])
                if words.full:
                    words.forget()
                    sums = sums[:0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document of the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
