"""Removing lines that many documents share, such as menus, notices and quoted passages.

Two Bloom filters built over all lines tell which lines may occur twice. Only those go through a shuffle, as digests,
where their documents are counted exactly and the one that keeps the line is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.texts import documents, map_texts
from tarmac.session import checkpointed

SPACES = " \t\n\v\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
BITS_PER_LINE = 8
#: The filters are kept in this many segments, each merged by one task.
SEGMENTS = 64
#: Bounds the filter that every executor holds: 256 MB. With more lines than it has room for, more of them are
#: confirmed by the shuffle; the result stays the same.
MAX_FILTER_BITS = 1 << 31


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """Per line, what decides its equality: stripped and with A-Z in lower case; None for lines too short to remove."""
    keys = (line.strip(SPACES) for line in (text or "").split("\n"))
    return [k.encode().lower() if len(k) >= min_chars else None for k in keys]


def digest(key: bytes) -> bytes:
    """Stands for a key in the shuffle: 128 bits, so two keys share one only by a chance of about 1 in 10^38 a pair."""
    return blake2b(key, digest_size=16).digest()


def places(keys: list[bytes], segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, two bit positions in it) of each key in the filters."""
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
    mask = np.uint64(segment_bits - 1)
    both = np.stack([hashes & mask, hashes >> np.uint64(32) & mask], 1)
    return (hashes >> np.uint64(58)).astype(np.int64) % SEGMENTS, both.astype(np.uint32)


def repeat_filter(docs: DataFrame, min_chars: int = MIN_CHARS, max_bits: int = MAX_FILTER_BITS) -> np.ndarray:
    """The filter of keys seen twice: a (segments, bytes) bit array that holds every key found in two documents.

    Each task notes which filter positions its documents set once and which twice. A position is set in the merged
    second filter if some task set it twice, or two tasks set it once, whatever their order.
    """
    newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.select(F.sum(newlines + 1)).first()[0] or 1
    bits = max(1 << 10, min(max_bits, BITS_PER_LINE * lines) // SEGMENTS)
    segment_bits = 1 << (bits - 1).bit_length()

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        for batch in batches:
            for text in (t.as_py() for t in batch.column(0)):
                keys = list({k for k in line_keys(text, min_chars) if k})
                if keys:
                    segment, both = places(keys, segment_bits)
                    seen.append(np.unique((segment[:, None] * segment_bits + both).ravel()))
        if seen:
            position, count = np.unique(np.concatenate(seen), return_counts=True)
            segment, position = np.divmod(position, segment_bits)
            for s in np.unique(segment):
                here = slice(*np.searchsorted(segment, [s, s + 1]))
                once, twice = position[here].astype(np.uint32), position[here][count[here] > 1].astype(np.uint32)
                yield pa.RecordBatch.from_pydict({"segment": [s], "once": [once.tobytes()], "twice": [twice.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, once, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                count = filters.setdefault(segment, np.zeros(segment_bits, np.uint8))
                at = np.frombuffer(once, np.uint32)
                count[at] = np.minimum(count[at] + 1, 2)
                count[np.frombuffer(twice, np.uint32)] = 2
        for segment, count in filters.items():
            yield pa.RecordBatch.from_pydict({"segment": [segment], "bits": [np.packbits(count == 2).tobytes()]})

    noted = docs.select("text").mapInArrow(note, "segment long, once binary, twice binary")
    merged = noted.repartition("segment").mapInArrow(merge, "segment long, bits binary")
    out = np.zeros((SEGMENTS, segment_bits // 8), np.uint8)
    for row in merged.collect():
        out[row.segment] = np.frombuffer(row.bits, np.uint8)
    return out


def dedup_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bits: int = MAX_FILTER_BITS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per document: ``doc_id``, ``text`` without the removed lines, ``n_lines`` before and ``n_dropped``.

    A line of ``min_chars`` characters or more that occurs in ``min_documents`` documents stays only in the one with
    the largest id, there with all its occurrences. White space at its ends and the case of A-Z don't matter.
    Shorter lines always stay. A null text counts as one empty line and stays null. Rows with the same id, or with
    a null id, count as one document, which sorts before all others when null. Columns named in ``carry`` come along in
    the struct ``carried``; others are left out.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None)
    whole = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), carried.alias("carried"))
    docs = whole.select("doc_id", "text")
    known = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, min_chars, max_filter_bits))

    def suspects():
        bits = known.value
        segment_bits = bits.shape[1] * 8

        def one(text: str | None) -> tuple:
            keys = list({k for k in line_keys(text, min_chars) if k})
            if not keys:
                return ([],)
            segment, both = places(keys, segment_bits)
            hit = (bits[segment[:, None], both >> 3] >> (7 - (both & 7)) & 1).all(axis=1)
            return ([digest(keys[i]) for i in np.flatnonzero(hit)],)

        return one

    found = map_texts(docs, "keys array<binary>", suspects).select("doc_id", F.explode("keys").alias("key"))
    found = checkpointed(found)
    shared = checkpointed(
        found.groupBy("key")
        .agg(F.count_distinct(F.struct("doc_id")).alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("key", "keeper")
    )
    drops = (
        found.join(shared, "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("in_doc"))
        .agg(F.collect_set("key").alias("drop"))
    )
    marked = whole.join(drops, whole["doc_id"].eqNullSafe(drops["in_doc"]), "left")
    kept = ["doc_id", "carried"] if carry else ["doc_id"]

    def remove(row: dict) -> tuple:
        text, drop = row["text"], set(row["drop"] or ())
        lines = (text or "").split("\n")
        if not drop:
            return text, len(lines), 0
        keys = line_keys(text, min_chars)
        kept = [line for line, key in zip(lines, keys, strict=True) if not key or digest(key) not in drop]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    columns = "text string, n_lines long, n_dropped long"
    return map_texts(marked.select(*kept, F.struct("text", "drop").alias("row")), columns, lambda: remove, "row")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of every document, as a digest of the kept text."""
    kept = dedup_lines(documents(spark, data_dir))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
