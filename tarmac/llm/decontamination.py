"""Finding benchmark questions in training texts, also when their numbers, names or units were changed.

Both sides are reduced to templates in which numbers, names and units are typed placeholders. Windows of a few words
that have the same template are joined by hash. What stands in the placeholders must then correspond: within a passage,
one value of the question may turn into another one, but always into the same. Unchanged windows count in any case.

Questions shorter than a window are looked for as they are: all their words in a row, up to the end of a sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

from tarmac.llm.texts import SLICE_ROWS, documents, id_and_text

WINDOW_WORDS = 8
#: Windows with fewer ordinary words say too little about where they come from.
MIN_LITERALS = 4
FILTER_BITS = 1 << 24
#: Shorter questions are everyday phrases. In scripts without spaces, where a word can't be told, letters count.
MIN_PHRASE_WORDS, MIN_PHRASE_LETTERS = 3, 6
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
STOPS = ".!?\n。!?"
TOKEN = re.compile(rf"[^\W\d]\w*|\d+(?:[.,:/]\d+)*\w*|[{STOPS}]")
NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million"
UNIT_WORDS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
    "pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh watt watts"
)
LITERAL, NUMBER, CAPITAL, UNIT, STOP = range(5)
CACHED_WORDS = 1 << 18


class Words(dict):
    """Per token, a hash of its lower-case form whose last three bits tell its kind; forgets all when it gets large."""

    kinds = dict.fromkeys(NUMBER_WORDS.split(), NUMBER) | dict.fromkeys(UNIT_WORDS.split(), UNIT) | dict.fromkeys(STOPS, STOP)

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        lower = token.lower()
        kind = self.kinds.get(lower, NUMBER if token[0].isdigit() else CAPITAL if token.istitle() else LITERAL)
        self[token] = value = xxh3_64_intdigest(lower) & ~7 | kind
        return value


@dataclass
class Windows:
    """All windows of some texts' words: the window at ``i`` takes the words from ``i`` on and belongs to ``text[i]``."""

    hashes: np.ndarray
    usable: np.ndarray
    text: np.ndarray
    at: np.ndarray
    words: np.ndarray
    slot: np.ndarray


def short_phrases(values: np.ndarray, text: np.ndarray, at: np.ndarray, tokens: np.ndarray, last: np.ndarray, size: int, whole: bool) -> Windows:
    """All runs of fewer than ``size`` words that end with a sentence, whose last words are at ``last``.

    If ``whole``, only those that are a text's only words, and enough of them to tell where they come from.
    """
    found = []
    for length in range(1, size):
        first = last[at[last] >= length - 1] - length + 1
        if whole:
            after = np.append(text, -1)[first + length]
            first = first[(at[first] == 0) & (after != text[first])]
            letters = [len(UNSPACED.findall("".join(tokens[i : i + length]))) for i in first]
            first = first[(length >= MIN_PHRASE_WORDS) | (np.array(letters, int) >= MIN_PHRASE_LETTERS)]
        hashes = np.full(len(first), length, np.uint64)
        for i in range(length):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + (values[first + i] >> np.uint64(3))
        found.append((hashes ^ hashes >> np.uint64(29), first))
    hashes, first = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
    none = np.zeros(len(first), bool)
    return Windows(hashes, ~none, text[first], at[first], none, none)


def templates(texts: list[str | None], words: Words, size: int = WINDOW_WORDS, whole: bool = False) -> tuple[Windows, ...]:
    """Windows of the texts' templates. ``usable`` are those inside one text with enough ordinary words, ``at`` is a
    word's place in its text and ``slot`` tells which words are placeholders.

    A name is a capitalised word; a unit follows a number. Whether a sentence starts with a name can't be seen: in the
    first result it never does, and the second has the windows that differ if it always does. The third has the short
    phrases that end a sentence, or only those that are ``whole`` texts; they have no placeholders.
    """
    tokens = [TOKEN.findall(text or "") for text in texts]
    text = np.repeat(np.arange(len(texts)), list(map(len, tokens)))
    tokens = list(chain.from_iterable(tokens))
    values = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    kinds = (values & np.uint64(7)).astype(np.int8)
    before = np.append([STOP], kinds[:-1])[: len(kinds)]
    before[1:][text[1:] != text[:-1]] = STOP
    slot = (kinds == NUMBER) | ((kinds == CAPITAL) & (before != STOP)) | ((kinds == UNIT) & (before == NUMBER))
    word = np.flatnonzero(kinds != STOP)
    ends = np.append(kinds[1:] == STOP, [True])[: len(kinds)]
    ends[:-1] |= text[1:] != text[:-1]
    last = np.flatnonzero(ends[word])
    start = ((kinds == CAPITAL) & (before == STOP))[word]
    values, kinds, slot, text = values[word], kinds[word].astype(np.uint64), slot[word], text[word]
    at, tokens = np.arange(len(text)) - np.searchsorted(text, text), np.array(tokens, object)[word]
    phrases = short_phrases(values, text, at, tokens, last, size, whole)
    n = max(0, len(word) - size + 1)

    def windows(slot: np.ndarray) -> Windows:
        parts = np.where(slot, kinds, values >> np.uint64(3))
        hashes, literals = np.zeros(n, np.uint64), np.zeros(n, np.int8)
        for i in range(size if n else 0):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + parts[i : i + n]
            literals += ~slot[i : i + n]
        hashes ^= hashes >> np.uint64(29)
        usable = (literals >= min(MIN_LITERALS, size)) & (text[:n] == text[len(text) - n :])
        return Windows(hashes, usable, text, at, tokens, slot)

    plain, named = windows(slot), windows(slot | start)
    starts = np.append([0], np.cumsum(start))
    named.usable &= starts[size : size + n] > starts[:n]
    return plain, named, phrases


def template_windows(texts: DataFrame, known: np.ndarray | None = None, size: int = WINDOW_WORDS) -> DataFrame:
    """(id, window, at, named, slots) of all windows of ``texts`` (id, text), or of those that ``known`` may hold.

    ``known`` is a bit per window hash, of a fixed size; the few windows it lets through by chance match nothing later.
    ``slots`` are the words in the window's placeholders, in lower case; if ``named``, words that start a sentence too.
    Without ``known`` the texts are those to look for, and short ones are a window as a whole.
    """
    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL("window long, at int, named boolean, slots array<string>").fields])
    arrow = to_arrow_schema(schema)
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part, rows = batch.slice(start, SLICE_ROWS), []
                for kind, found in enumerate(templates(part.column(1).to_pylist(), words, size, shared is None)):
                    if shared is not None:
                        found.usable &= shared.value[found.hashes & np.uint64(FILTER_BITS - 1)]
                    for i in np.flatnonzero(found.usable):
                        slots = [word.lower() for word in found.words[i : i + size][found.slot[i : i + size]]]
                        rows.append((found.text[i], found.hashes[i].astype(np.int64), found.at[i], kind == 1, slots))
                if rows:
                    row, *columns = zip(*rows)
                    ids = part.column(0).take(pa.array(row)).cast(arrow[0].type)
                    made = [pa.array(v, f.type) for v, f in zip(columns, list(arrow)[1:])]
                    yield pa.RecordBatch.from_arrays([ids, *made], schema=arrow)

    return texts.select("id", "text").mapInArrow(find, schema)


def window_filter(windows: DataFrame) -> np.ndarray:
    """Which of ``FILTER_BITS`` hash values the ``windows`` take."""
    bits = np.zeros(FILTER_BITS, bool)
    taken = windows.select(F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit")).distinct().toArrow()
    bits[taken["bit"].to_numpy()] = True
    return bits


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document that holds part of a benchmark item: ``doc_id``, ``item_ids`` (sorted), ``n_windows``
    found and ``changed``, whether numbers, names or units differ from the benchmark's in every item found.

    A part is ``window_words`` words or more. Shorter items are found as a whole and unchanged, where a sentence ends with
    them; they need three words, or six letters of a script without spaces. Of items with the same text only the first
    id is named. Documents with the same id count as one. Null and empty texts hold nothing and are held by nothing.
    Other columns are left out.
    """
    items = id_and_text(benchmark, item_col, item_text_col).groupBy("text").agg(F.min("doc_id").alias("id"))
    theirs = template_windows(items.where("text is not null"), size=window_words)
    ours = id_and_text(docs, id_col, text_col).withColumnRenamed("doc_id", "id")
    ours = template_windows(ours, window_filter(theirs), window_words)
    theirs = theirs.select(
        F.col("id").alias("item_id"),
        "window",
        F.col("at").alias("item_at"),
        F.col("named").alias("item_named"),
        F.col("slots").alias("item_slots"),
    )
    matches = ours.join(theirs, "window").select(
        F.col("id").alias("doc_id"),
        "item_id",
        (F.col("at") - F.col("item_at")).alias("begins"),
        "item_at",
        (F.col("named") | F.col("item_named")).alias("named"),
        (F.col("slots") == F.col("item_slots")).alias("same"),
        F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours")).alias("pairs"),
    )
    alignment = ["doc_id", "item_id", "begins"]
    in_order = Window.partitionBy(*alignment, "named").orderBy("item_at")
    runs = matches.withColumn("run", F.col("item_at") - F.dense_rank().over(in_order))
    pairs = F.array_distinct(F.flatten(F.collect_set("pairs")))
    runs = runs.groupBy(*alignment, "named", "run").agg(
        F.collect_set("item_at").alias("all"),
        F.collect_set(F.when(F.col("same"), F.col("item_at"))).alias("unchanged"),
        pairs.alias("pairs"),
    )
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["theirs"]))) == F.size("pairs")
    found = runs.withColumn("found", F.when(consistent, F.col("all")).otherwise(F.col("unchanged")))
    changed = F.exists("pairs", lambda p: p["theirs"] != p["ours"])
    passages = found.where(F.size("found") > 0).groupBy(*alignment).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("windows"), F.max(changed).alias("changed")
    )
    return passages.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.sum("windows").alias("n_windows"),
        F.min("changed").alias("changed"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, and which."""
    return find_benchmark_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
