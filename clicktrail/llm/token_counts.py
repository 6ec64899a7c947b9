"""Token counts under a unigram vocabulary, one dynamic program over a trie of words.

The best split of a word into vocabulary pieces is found from left to right: the
best score of each prefix follows from those of the shorter ones.  Words that
start alike share these steps.  So the distinct new words of a batch are walked
in sorted order, which visits their trie depth first: what the next word
shares with the last one is already on the stack and is not computed again.  The
count at each word's end is kept, and a document's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from clicktrail.sources.tables import read_table

WORD_START = "▁"
MOST_WORDS = 1_000_000


def piece_scores(vocabulary_path: str) -> dict[str, float]:
    """Log-probability of each piece, from its rank in the vocabulary by Zipf's law.

    Vocabularies made by merging are in order of frequency but carry no probabilities.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    kept = [p for i in range(pieces.get_piece_size()) if not (
        pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i) or pieces.is_byte(i)) for p in [pieces.id_to_piece(i)]]
    norm = math.log(sum(1 / r for r in range(1, len(kept) + 1)))
    return {p: -math.log(r) - norm for r, p in enumerate(kept, 1)}


class WordCounts(dict):
    """Tokens of each word seen so far.

    A character that no piece covers is spelled in bytes, each a token and less
    likely than any piece.  Equal scores are settled for fewer tokens.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1

    def learn(self, words: Iterable[str]) -> None:
        """Walk the trie of ``words`` and store the count at each one's end."""
        path, last = [(0.0, 0)], ""  # for each prefix: its best score, and the tokens negated so that the larger pair wins
        for word in sorted({WORD_START + w for w in words}):
            shared = len(os.path.commonprefix((last, word)))
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                best = (path[-1][0] + size * self.byte_score, path[-1][1] - size)
                for start in range(max(0, end - self.longest), end):
                    score = self.scores.get(word[start:end])
                    if score is not None:
                        best = max(best, (path[start][0] + score, path[start][1] - 1))
                path.append(best)
            self[word[1:]] = -path[-1][1]
            last = word


_counts: dict[str, WordCounts] = {}


def word_counts(vocabulary_path: str) -> WordCounts:
    """One set of counts for each vocabulary in each worker process, shared by its tasks."""
    if vocabulary_path not in _counts:
        _counts[vocabulary_path] = WordCounts(piece_scores(vocabulary_path))
    return _counts[vocabulary_path]


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row; words are runs without white space.

    A null or empty text has 0 of both.  Repeated rows are returned as often as they
    occur, and other columns are ignored.  No rows are shuffled; each worker process keeps the
    counts of at most ``MOST_WORDS`` words besides those of the batch at hand.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(vocabulary_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, texts = batch.slice(at, 1000).columns
                words = [(t or "").split() for t in texts.to_pylist()]
                if len(counts) > MOST_WORDS:
                    counts.clear()
                counts.learn(set().union(*words) - counts.keys())
                yield pa.RecordBatch.from_arrays([ids, pa.array(map(len, words), pa.int64()),
                                                  pa.array((sum(map(counts.__getitem__, w)) for w in words), pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document in the corpus."""
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
