"""Removing lines that repeat an earlier line of the corpus, word for word or nearly so.

A line is a near repeat if few of its words were changed, added or left out: at most
three, or one where the shorter line has fewer than 16 words.  The earliest lines stay, and a line goes
only if it is that near to an earlier one that stays.  Lines of fewer than
``LEAST_WORDS`` words must match word for word.

Near repeats meet in a deletion neighbourhood.  A short line emits a hash of itself and of
every variant with one word left out; two lines that are one edit apart share one of them.  For longer lines
it takes no more: of three edits, at most one lies in the first eight words or at most one
in the last eight.  Only these two ends emit variants.  Lines that share a variant are
compared: first by which words they hold an odd number of times, then by their edit distance.

The wide tables hold hashes only.  Words are fetched from the documents for the few lines that share a variant.
Large groups are compared with their first few lines only.  Most of a group of copies
goes that way, and what is left is compared with more lines in each round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.sources.tables import read_table

LEAST_WORDS = 8
END_WORDS = 8
#: Edits allowed between lines of at least ``2 * END_WORDS`` words, and between shorter ones.
MOST_EDITS = 3
FEW_EDITS = 1
FIRST_HEADS = 8
MOST_SEEN = 1_000_000


def variants(words: list[bytes]) -> list[int]:
    """Signed 64-bit hashes of a line's variants; none for a line that must match word for word."""
    if len(words) < LEAST_WORDS:
        return []
    out = []
    if len(words) <= 2 * END_WORDS:
        out += [b" ".join(words), *(b" ".join(words[:i] + words[i + 1:]) for i in range(len(words)))]
    if len(words) >= 2 * END_WORDS:
        for mark, end in ((b"<", words[:END_WORDS]), (b">", words[-END_WORDS:])):
            out += [mark + b" ".join(end[:i] + end[i + 1:]) for i in range(END_WORDS)]
    return [xxhash.xxh3_64_intdigest(v) - (1 << 63) for v in out]


def most_edits(size: int) -> int:
    """Edits allowed between two lines, by the number of words of the shorter one."""
    return 0 if size < LEAST_WORDS else FEW_EDITS if size < 2 * END_WORDS else MOST_EDITS


def within(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether at most so many words were changed, added or left out between ``a`` and ``b``.

    For each number of edits it keeps how far into ``a`` one can get at each offset between the two
    (Ukkonen's method), so the work grows with the edits and the length, not with its square.
    """

    def run(i: int, j: int) -> int:
        size = min(len(a) - i, len(b) - j)
        for start in range(0, size, 4096):
            end = min(size, start + 4096)
            differ = a[i + start:i + end] != b[j + start:j + end]
            if differ.any():
                return i + start + int(differ.argmax())
        return i + size

    reached = {0: run(0, 0)}
    for spent in range(edits + 1):
        if reached.get(len(a) - len(b), -1) == len(a):
            return True
        farther = {}
        for shift in range(-spent - 1, spent + 2):
            i = max(reached.get(shift, -2) + 1, reached.get(shift - 1, -2) + 1, reached.get(shift + 1, -1))
            i = min(i, len(a), len(b) + shift)
            if i >= max(0, shift):
                farther[shift] = run(i, i - shift)
        reached = farther
    return False


def _row_key() -> Column:
    """Rows that agree in id and text are one document, whatever their other columns hold."""
    return F.xxhash64("doc_id", "text")


def corpus_lines(docs: DataFrame) -> DataFrame:
    """Every line with at least one word: its place, a 128-bit hash of its words, and its variants the first time a task meets it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for doc_id, row_key, body in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                    for number, line in enumerate((body or b"").split(b"\n")):
                        if words := line.split():
                            whole, keys = xxhash.xxh3_128_digest(b" ".join(words)), None
                            if whole not in seen:
                                if len(seen) >= MOST_SEEN:
                                    seen.clear()
                                seen.add(whole)
                                keys = variants(words) or None
                            rows.append((doc_id, row_key, number, whole, keys))
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
                columns = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "row_key", "line_no", "line", "keys"])

    return docs.select("doc_id", _row_key().alias("row_key"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, row_key long, line_no int, line binary, keys array<long>")


def _shared_keys(lines: DataFrame) -> DataFrame:
    """``key, short``: variants that more than one line has, each with a 64-bit hash of those lines."""
    rows = lines.where("keys is not null").select(F.explode("keys").alias("key"), F.xxhash64("line").alias("short"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.int64)
        for batch in _with_end(batches):
            now = rest if batch is None else np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], 1)
            if batch is not None:  # the last key may go on in the next batch
                last = np.searchsorted(now[0], now[0, -1])
                now, rest = now[:, :last], now[:, last:]
            now = now[:, np.append(True, (np.diff(now) != 0).any(0))[:now.shape[1]]]
            same = np.diff(now[0]) == 0
            shared = (np.append(same, False) | np.append(False, same))[:now.shape[1]]
            yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in now], ["key", "short"])

    return rows.repartition("key").sortWithinPartitions("key", "short").mapInArrow(run, "key long, short long")


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _words_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line, size, words, odd`` for the ``wanted`` lines (line and first place).

    ``words`` has 32 bits for each word, and ``odd`` 128 bits for the words that occur an odd number of times.
    """
    places = stored(wanted.groupBy(F.col("first.row_key").alias("row_key")).agg(F.collect_list(F.struct("first.line_no", "line")).alias("places")), "line-places")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for body, places in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                    parts = body.split(b"\n")
                    for place in places:
                        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts[place["line_no"]].split()), np.uint64)
                        odd = np.packbits((np.bincount((hashes & np.uint64(127)).astype(np.int64), minlength=128) & 1).astype(np.uint8)).view(np.int64)
                        rows.append((place["line"], len(hashes), (hashes >> np.uint64(32)).astype("<u4").tobytes(), odd))
                kinds = [pa.binary(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], ["line", "size", "words", "odd"])

    keyed = docs.select(_row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    return keyed.join(places, "row_key").select("text", "places").mapInArrow(run, "line binary, size int, words binary, odd array<long>").dropDuplicates(["line"])


def _verified(pairs: DataFrame) -> DataFrame:
    """The pairs of lines whose ``words`` and ``other_words`` are within the edits allowed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = ([np.frombuffer(w.as_py(), "<u4") for w in batch[name]] for name in ("words", "other_words"))
            near = [within(a, b, most_edits(min(len(a), len(b)))) for a, b in zip(*both)]
            yield batch.select(["line", "other", "kept"]).filter(pa.array(near, pa.bool_()))

    kept = pairs.select("line", "other", "kept")
    return pairs.mapInArrow(run, kept.schema)


def _near_lines(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``line, kept`` for each line to remove as a near repeat, with the first place of the line that stays."""
    shared = stored(_shared_keys(lines), "shared-variants")
    named = firsts.withColumn("short", F.xxhash64("line")).join(shared.select("short").distinct(), "short")
    named = stored(named, "lines-with-shared-variants")
    texts = stored(_words_of(docs, named).join(named, "line"), "line-words")
    open_lines = shared.join(texts.select("short", "line", "first", "odd", "size"), "short").drop("short")
    edits = f"if(least(a.size, b.size) < {2 * END_WORDS}, {FEW_EDITS}, {MOST_EDITS})"
    heads, removed = FIRST_HEADS, None
    while True:
        ranked = stored(open_lines.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("first"))), "open-lines")
        if ranked.isEmpty():
            return removed if removed is not None else firsts.select("line", F.col("first").alias("kept")).limit(0)
        a, b = ranked.alias("a"), ranked.where(F.col("rank") <= heads).alias("b")
        alike = F.expr(f"b.rank < a.rank and abs(a.size - b.size) <= {edits} and bit_count(a.odd[0] ^ b.odd[0]) + bit_count(a.odd[1] ^ b.odd[1]) <= 2 * {edits}")
        pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & alike).select(F.col("a.line").alias("line"), F.col("b.line").alias("other")).distinct()
        a, b = texts.alias("a"), texts.alias("b")
        near = pairs.join(a, F.col("a.line") == pairs["line"]).join(b, F.col("b.line") == pairs["other"])
        near = stored(_verified(near.select(pairs["line"], pairs["other"], F.col("b.first").alias("kept"), F.col("a.words").alias("words"), F.col("b.words").alias("other_words"))), "near-lines")
        stay = ranked.groupBy("line").agg(F.max("rank").alias("rank")).where(F.col("rank") <= heads).join(near, "line", "left_anti").select("line")
        stay = stored(stay, "lines-that-stay")
        gone = stored(near.join(stay.withColumnRenamed("line", "other"), "other", "left_semi").groupBy("line").agg(F.min("kept").alias("kept")), "near-repeats")
        removed = gone if removed is None else removed.union(gone)
        open_lines = ranked.drop("rank").join(stay.union(gone.select("line")), "line", "left_anti")
        heads *= 8


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row for each line to remove: its document and line number, and those of the earlier line that stays.

    Lines are numbered from 0 and compared by their words, so white space does not
    count; lines without words are never removed.  Documents without an id come
    first.  Rows equal in id and text count as one document.  An empty table gives no
    rows, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    lines = stored(corpus_lines(docs), "lines")
    place = F.struct("doc_id", "row_key", "line_no")
    firsts = stored(lines.groupBy("line").agg(F.min(place).alias("first")), "first-places")
    near = _near_lines(docs, lines, firsts)
    kept = firsts.join(near, "line", "left").select("line", F.coalesce("kept", "first").alias("kept"))
    return (lines.select("doc_id", "row_key", "line_no", "line").join(kept, "line").where(~place.eqNullSafe(F.col("kept")))
            .where("not (row_key = kept.row_key and line_no = kept.line_no)")
            .select("doc_id", "row_key", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones; ``n_chars``, where present, follows the text.

    All columns are returned, whatever their names.  Documents of which nothing is left are dropped; those
    that had no words from the start stay as they are.
    """
    gone = stored(repeated_lines(docs).groupBy("row_key").agg(F.collect_set("line_no").alias("gone")), "repeated-lines")
    names, at = docs.columns, docs.columns.index("text") + 1
    own = [f"c{i}" for i in range(len(names))]
    joined = docs.select(_row_key().alias("row_key"), *(F.col(f"`{n}`").alias(c) for n, c in zip(names, own))).join(gone, "row_key", "left").select("gone", *own)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts, kept = [], []
                for gone, text in zip(part.column(0).to_pylist(), part.column(at).to_pylist()):
                    if gone:
                        gone = set(gone)
                        text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
                    texts.append(text)
                    kept.append(not gone or bool(text.strip()))
                columns = [pa.array(texts, c.type) if i == at else c for i, c in enumerate(part.columns)][1:]
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept, pa.bool_()))

    out = joined.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def corpus_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the corpus that repeats an earlier one, with the place of the line that stays."""
    return repeated_lines(read_table(spark, tables_dir, "documents")).drop("row_key")
