"""How document filters interact: what each one removes in every order they could run in.

Words get a code that is the same in the whole corpus, and documents become rows of sparse document-term matrices, a few
hundred texts each. A row's sum is a text's word count and its nonzero entries are the distinct words, which decide the
two filters on words; the others look at characters and at copies elsewhere in the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.texts import documents
from tarmac.session import checkpointed

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
FILTERS = "ABCDE"
#: Texts in one matrix, and words that a task remembers before it starts over.
SHARD_TEXTS = 256
REMEMBERED_WORDS = 1 << 19
CODE_BITS = 63


class WordCodes(dict):
    """Every word's code: its hash, unless the dictionary gives the word another one."""

    def __init__(self, others: dict[bytes, int], bits: int = CODE_BITS):
        super().__init__(others)
        self.others, self.bits = others, bits

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS + len(self.others):
            self.clear()
            self.update(self.others)
        self[word] = code = xxh3_64_intdigest(word) & ((1 << self.bits) - 1)
        return code


def shared_codes(texts: DataFrame, bits: int = CODE_BITS) -> dict[bytes, int]:
    """Codes for the words in ``texts`` (one column) whose hash another word has too; with it, no two words share a code.

    Such words are very few: none are likely among a billion different ones, some ten among ten billion. So the
    dictionary of a corpus is their short list beside the hash, and no task needs a table of all words.
    """

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = WordCodes({}, bits), set()

        def flushed() -> pa.RecordBatch:
            words = list(seen)
            seen.clear()
            return pa.RecordBatch.from_pydict({"code": [codes[w] for w in words], "word": pa.array(words, pa.binary())})

        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or "").encode().split())
                if len(seen) >= REMEMBERED_WORDS:
                    yield flushed()
        if seen:
            yield flushed()

    words = texts.mapInArrow(vocabulary, "code long, word binary")
    spans = words.groupBy("code").agg(F.min("word").alias("first"), F.max("word").alias("last"))
    clashes = checkpointed(spans.where("first != last"))
    if clashes.isEmpty():
        return {}
    others = words.join(clashes, "code").where("word != first").select("word").distinct().orderBy("word")
    return {bytes(r.word): -1 - i for i, r in enumerate(others.collect())}


@dataclass
class TermMatrix:
    """Documents by words in compressed sparse rows: row i has the words ``terms[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: list[bytes], codes: WordCodes) -> TermMatrix:
        rows = [Counter(text.split()) for text in texts]
        starts = np.cumsum([0, *map(len, rows)])
        terms = np.fromiter((codes[word] for row in rows for word in row), np.int64, starts[-1])
        return TermMatrix(starts, terms, np.fromiter((n for row in rows for n in row.values()), np.int64, starts[-1]))

    def row_sums(self) -> np.ndarray:
        return np.diff(np.append([0], np.cumsum(self.counts))[self.starts])

    def nonzero(self) -> np.ndarray:
        return np.diff(self.starts)


def failed_filters(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``docs`` (doc_id, part, text) with text replaced by ``fails``, the filters A to D that it fails, and ``digest``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes(codes)
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_TEXTS):
                shard = batch.slice(start, SHARD_TEXTS)
                texts = [text or "" for text in shard.column("text").to_pylist()]
                coded = [text.encode() for text in texts]
                matrix = TermMatrix.of(coded, known)
                words, distinct = matrix.row_sums(), matrix.nonzero()
                capitals = np.array([len(c) - len(c.translate(None, CAPITALS)) for c in coded])
                failed = {
                    "A": words < MIN_WORDS,
                    "B": 100 * distinct < MIN_DISTINCT_PERCENT * words,
                    "C": 100 * capitals > MAX_CAPITAL_PERCENT * np.array(list(map(len, texts))),
                    "D": [len(c) != len(c.translate(None, MARKUP)) for c in coded],
                }
                fails = ["".join(name for name, bad in zip(failed, row) if bad) for row in zip(*failed.values())]
                digests = pa.array([sha256(c).digest() for c in coded], pa.binary())
                kept = [shard.column("doc_id"), shard.column("part")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(fails, pa.string()), digests], ["doc_id", "part", "fails", "digest"])

    return docs.select("doc_id", "part", "text").mapInArrow(
        judge, f"doc_id {id_type}, part string, fails string, digest binary"
    )


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` and set of failed filters ``fails``: documents ``n``, good ones and toxic ones among them.

    Copies fail the same filters on their text, so only the first of each text must be told from the rest: texts aren't
    joined with their copies, however many there are.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = failed_filters(docs, shared_codes(docs.select("text"))).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kinds = ["part", "fails", "good", "toxic"]
    rows = checkpointed(judged.groupBy("doc_id", "digest", *kinds).agg(F.count("*").alias("n")))
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min(F.struct("doc_id", *kinds, "n")).alias("first"))
    first = first.select("first.*").groupBy(*kinds).agg(F.sum("n").alias("n"))
    known = rows.where("doc_id is not null").groupBy(*kinds).agg(F.sum("n").alias("n"))
    copies = known.unionByName(first.withColumn("n", -F.col("n"))).withColumn("fails", F.concat("fails", F.lit("E")))
    unnamed = rows.where("doc_id is null").select(*kinds, "n")
    counted = first.unionByName(unnamed).unionByName(copies.groupBy(*kinds).agg(F.sum("n").alias("n")).where("n > 0"))
    return counted.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def filter_interactions(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Per part, order of the filters A to E and step: what the step's filter removes and what earlier ones left it.

    ``docs`` has doc_id, text and ``part_col``; ``labels`` has doc_id, quality and toxic (of several for one id the
    largest holds, null is 0). A null part is the empty one and a null text is empty. A text fails E if a smaller id has
    the same one; rows without an id are no copies, and of one text's rows with the same smallest id only those count as
    first that agree in part as well. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), "text")
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = failure_counts(texts, labels).select("*", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    # the step that removes a document is the first whose filter it fails
    fails_at = [F.when(F.col("fails").contains(name), F.instr("filter_order", name)) for name in FILTERS]
    removed_at, fails_own = F.coalesce(F.least(*fails_at), F.lit(len(FILTERS) + 1)), F.col("fails").contains(own)
    removed = removed_at == F.col("step")

    def total(which: Column, value: str = "n") -> Column:
        return F.sum(F.when(which, F.col(value)).otherwise(0)).cast("long").alias(value)

    # of all orders, a filter is first among the k that a document fails in one of k
    share = F.expr(f"n * ({factorial(len(FILTERS))} div greatest(length(fails), 1))")
    return steps.withColumn("share", share).groupBy("part", "filter_order", "step").agg(
        total(removed_at > F.col("step")).alias("kept"),
        total(removed).alias("removed"),
        total(fails_own & (removed_at < F.col("step"))).alias("redundant"),
        total(F.col("fails") == own).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        total(fails_own, "share").alias("shapley"),
    )


def filter_interactions_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interactions on all documents, per language."""
    return filter_interactions(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
