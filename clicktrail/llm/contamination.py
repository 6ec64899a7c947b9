"""Finding benchmark questions in the corpus, also where their numbers, names or units were changed.

Benchmark items and documents become templates: numbers, units and names inside
a sentence give way to typed placeholders.  Every window of eight template words
is hashed, and documents meet the items that share windows in a hash join.  Windows
with names are also hashed with the names as lower-case words, since a copy may be
in other case.  Where most words are slots, the words themselves are
hashed, so that such passages are found word for word but not by chance.
Windows that line up at the same distance are one alignment.  It counts only if its
slots are consistent: the same value in the item always stands for the same value
in the document, and different values for different ones.  A document holds an
item if consistent alignments cover at least half of the item's windows, in either form.

Only document windows that pass a bit filter built from the benchmark reach the
join.  The filter grows with the benchmark and never rejects a true match.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored
from clicktrail.sources.tables import read_table

WINDOW = 8
#: Shorter items are searched for word for word, down to ``LEAST_SHORT`` words; what is shorter still is in every text.
LEAST_WORDS = 5
LEAST_SHORT = 3
LEAST_COVERAGE = 0.5
#: Template windows that have to match before their share alone decides.
LEAST_TEMPLATES = 3
#: Size of the bit filter, and the bits it has for each benchmark window if those are more.
FILTER_BITS = 1 << 23
WINDOW_BITS = 64
MOST_WORDS = 500_000
#: Texts are hashed together until they have this many characters.
GROUP_CHARS = 500_000
#: What is kept of a word: three hashes and a flag.
RECORD = struct.Struct("=4Q")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
NUMBER = re.compile(r"\d[\d.,:/]*\w{0,2}")
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres
kilometer kilometers mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces tonne tonnes ml cl l litre litres liter
liters gallon gallons s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years mph kmh
dollar dollars euro euros cent cents usd eur gbp percent degrees celsius fahrenheit watt watts volt volts joule joules""".split())
SLOTS = {kind: xxhash.xxh64_intdigest(f"<{kind}>") for kind in ("number", "unit", "name")}
POWERS = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
WINDOWS = "id long, position int, size int, window long, windows int, templates int, templated boolean, slots array<string>"


def core(word: str) -> str:
    """``word`` without the punctuation around it."""
    if word.isalnum():
        return word
    return word[:-1] if word[:-1].isalnum() else EDGES.sub("", word)


class Words(dict):
    """For each word: its template hash at the start of a sentence and inside one, whether it ends a sentence, and its own hash."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        plain = core(word)
        low = plain.lower()
        kind = "number" if low[:1].isdecimal() and NUMBER.fullmatch(low) else "unit" if low in UNITS else None
        first = SLOTS[kind] if kind else xxhash.xxh64_intdigest(low)
        inside = SLOTS["name"] if not kind and plain[:1].isupper() else first
        out = self[word] = RECORD.pack(first, inside, word[-1] in ".!?:", xxhash.xxh64_intdigest(low, 1)) if plain else b""
        return out


def rolled(hashes: np.ndarray, size: int, at: np.ndarray | slice) -> np.ndarray:
    """A hash for each window of ``size`` words that starts ``at`` one of these places."""
    starts = np.lib.stride_tricks.sliding_window_view(hashes, size)[at]
    out = np.full(len(starts), size, np.uint64)
    for i in range(size):
        out += starts[:, i] * POWERS[i]
    return out ^ out >> np.uint64(31)


def windows(hashes: np.ndarray, size: int, literal: np.ndarray | None = None) -> np.ndarray:
    """A hash for each window of ``size`` template words; if it is short or mostly slots, that of the ``literal`` words or 0."""
    out = rolled(hashes, size, slice(None))
    slots = np.append(0, np.cumsum(is_slot(hashes)))
    plain = np.flatnonzero((2 * (slots[size:] - slots[:len(out)]) > size) | (size < LEAST_WORDS))
    out[plain] = 0 if literal is None else rolled(literal, size, plain)
    return out


def is_slot(hashes: np.ndarray) -> np.ndarray:
    number, unit, name = (hashes == np.uint64(h) for h in SLOTS.values())
    return number | unit | name


def text_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int | None, str]]]:
    """The rows of ``batches``, taken together until they have ``GROUP_CHARS`` characters."""
    for batch in batches:
        group, chars = [], 0
        for at in range(0, batch.num_rows, 500):
            for row_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                group.append((row_id, text or ""))
                chars += len(text or "")
                if chars >= GROUP_CHARS:
                    yield group
                    group, chars = [], 0
        if group:
            yield group


def hashed_texts(batches: Iterable[pa.RecordBatch], sizes: list[int] | None, bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``template_windows`` for batches of ids and texts.

    Many texts are hashed at once, end to end; windows that reach into the next text are left out.
    """
    words = Words()
    for group in text_groups(batches):
        split = [text.split() for _, text in group]
        records = [b"".join(map(words.__getitem__, text)) for text in split]
        counts = np.array([len(r) // RECORD.size for r in records])
        ends = np.cumsum(counts)
        starts, row = ends - counts, np.repeat(np.arange(len(group)), counts)
        first, inner, last, literal = np.frombuffer(b"".join(records), np.uint64).reshape(-1, 4).T.copy()
        opens = np.append(True, last[:-1] == 1)[:len(row)]
        opens[starts[counts > 0]] = True
        hashes, kept, out = np.where(opens, first, inner), {}, []
        own_size = np.clip(counts, LEAST_SHORT, WINDOW)
        for size in sizes or np.unique(own_size).tolist():
            if len(row) < size:
                continue
            within = row[:len(row) - size + 1] == row[size - 1:]
            if not sizes:
                within &= own_size[row[:len(within)]] == size
            found, cased = windows(hashes, size) * within, windows(first, size, literal) * within
            templates, either = (np.append(0, np.cumsum(n)) for n in (found != 0, (found != 0) | (cased != 0)))
            for form, own_hashes, known in ((found, hashes, found != 0), (cased, first, (cased != 0) & (cased != found))):
                if bits is not None:
                    place = form & np.uint64(64 * len(bits) - 1)
                    known &= bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
                for i in np.flatnonzero(known).tolist():
                    r = int(row[i])
                    if r not in kept:
                        kept[r] = split[r] if len(split[r]) == counts[r] else [w for w in split[r] if words[w]]
                    start, end = int(starts[r]), min(int(ends[r]), len(found))
                    own = [core(kept[r][k - start]).lower() for k in (i + np.flatnonzero(is_slot(own_hashes[i:i + size]))).tolist()]
                    out.append((group[r][0], i - start, size, int(form[i]) - (1 << 63), int(either[end] - either[start]),
                                int(templates[end] - templates[start]), bool(found[i]), own))
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 8, kinds)],
                                         ["id", "position", "size", "window", "windows", "templates", "templated", "slots"])


def template_windows(rows: DataFrame, sizes: list[int] | None = None, bits: np.ndarray | None = None) -> DataFrame:
    """The windows of each row of ``rows`` (an id and a text), with the values that stand in their slots.

    Without ``sizes`` a text shorter than a window is one window of its own length.
    With ``bits`` only windows that pass the filter are returned.
    """
    return rows.mapInArrow(lambda batches: hashed_texts(batches, sizes, bits), WINDOWS)


def _filter_bits(known: DataFrame) -> np.ndarray:
    """One bit for each window hash modulo the filter's size, a power of two that grows with the benchmark."""
    size = max(FILTER_BITS, 1 << (WINDOW_BITS * known.count()).bit_length())
    place = F.col("window").bitwiseAND(F.lit(size - 1))
    rows = known.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(window & 63 as int))").alias("bit"))
    words = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(size // 64, np.int64)
    bits[words.word.to_numpy(np.int64)] = words.bits.to_numpy(np.int64)
    return bits.view(np.uint64)


def contaminated(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage`` for each document that holds a benchmark item.

    Null and empty texts hold nothing.  Rows that share a ``doc_id`` (or have none)
    are one document.  Copies of a passage are reported once for each document, and
    columns other than the ids and ``text`` are ignored.
    """
    items = stored(template_windows(benchmark.where("item_id is not null").select("item_id", "text")), "benchmark-windows")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    bits = _filter_bits(items)
    found = template_windows(docs.select("doc_id", "text"), sizes or [WINDOW], bits)
    met = found.select(F.col("id").alias("doc_id"), F.col("position").alias("at"), "window", F.col("slots").alias("doc_slots")).join(
        items.select(F.col("id").alias("item_id"), "position", "window", "windows", "templates", "templated", "slots"), "window")
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "doc_slots"))))
    item = ["doc_id", "item_id", "windows", "templates"]
    aligned = met.groupBy(*item, (F.col("at") - F.col("position")).alias("shift")).agg(
        F.collect_set(F.struct("position", "templated")).alias("positions"), pairs.alias("pairs"))
    consistent = aligned.where("size(pairs) = size(array_distinct(pairs.slots)) and size(pairs) = size(array_distinct(pairs.doc_slots))")
    covered = consistent.select(*item, F.explode("positions").alias("p")).groupBy(*item).agg(
        F.countDistinct("p.position").alias("n"), F.countDistinct(F.when(F.col("p.templated"), F.col("p.position"))).alias("n_templates"))
    coverage = F.greatest(F.col("n") / F.col("windows"), F.when(F.col("n_templates") >= LEAST_TEMPLATES, F.try_divide("n_templates", "templates")))
    return covered.select("doc_id", "item_id", coverage.alias("coverage")).where(F.col("coverage") >= least_coverage)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns are kept, whatever their names.

    Rows are told apart by id and text together.
    """
    key = F.xxhash64("doc_id", "text")
    found = contaminated(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("row_key")).distinct()
    return docs.select(key.alias("row_key"), F.struct("*").alias("row")).join(found, "row_key", "left_anti").select("row.*")


def corpus_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item and how much of it is there."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
