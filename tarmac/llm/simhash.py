"""Near-duplicate groups by SimHash: texts whose 64-bit fingerprints differ in few bits, directly or through others.

Candidates share some blocks of their fingerprints exactly. Each fingerprint's distances to a set of reference
fingerprints are worked out once; by the triangle inequality, two that are close have nearly equal distances to every
reference, so most candidates go by comparing those tables, and only survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tarmac.llm.texts import documents, id_and_text, map_texts
from tarmac.operators.components import connected_components
from tarmac.session import checkpointed

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Chance candidates per fingerprint that the choice of blocks allows.
MAX_CHANCE_CANDIDATES = 32
#: More fingerprints than this with the same blocks are compared in tiles, by several tasks.
TILE_ROWS = 20_000
#: Reference fingerprints: the first Walsh patterns, any two of which differ in half their bits.
PIVOTS = np.array([sum((i & p).bit_count() % 2 << i for i in range(BITS)) for p in range(32)], np.uint64)


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if more than half of the shingles' hashes set it. As a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, size: at + size + 1, initial=0))
    ends = starts[words_each:] or starts[-1:]
    hashes = np.fromiter((xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        each = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(each, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def block_masks(n_prints: int, max_bits: int) -> list[int]:
    """Masks such that two fingerprints within ``max_bits`` agree under at least one, as signed 64-bit numbers.

    The 64 bits fall into blocks; differing bits touch at most ``max_bits`` of them and each mask takes the others.
    Each has two blocks or more; many fingerprints get more blocks, hence longer keys and as few chance candidates.
    """
    blocks = max_bits + 2
    while blocks < 12 and comb(blocks, max_bits) * n_prints / 2 ** (BITS * (1 - max_bits / blocks)) > MAX_CHANCE_CANDIDATES:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints in the same bucket within ``max_bits``, as many as connect all those that are linked.

    Pairs already connected through others are left out, so a bucket full of near copies gives few pairs.
    """
    order = np.lexsort((prints, bucket))
    bucket, prints = bucket[order], prints[order]
    distances = [np.bitwise_count(prints ^ pivot).astype(np.int8) for pivot in PIVOTS]
    root = np.arange(len(prints))
    first, step = root, 0
    while True:
        step += 1
        first = first[first < len(prints) - step]
        first = first[bucket[first] == bucket[first + step]]
        if not len(first):
            return
        a = first[root[first] != root[first + step]]
        for distance in distances:
            a = a[np.abs(distance[a] - distance[a + step]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        if len(a):
            yield prints[a], prints[a + step]
            root = joined_roots(root, a, a + step)


def joined_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after connecting every ``a`` with its ``b``; all rows of one component have the same root."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def print_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fingerprint``) within ``max_bits`` of each other."""
    masks = block_masks(prints.count(), max_bits)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > TILE_ROWS)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / TILE_ROWS).cast("int")
    tiled = (
        keyed.join(crowded, "key", "left")
        .select("key", "fingerprint", parts.alias("parts"), F.pmod(F.xxhash64("fingerprint"), parts).alias("part"))
        .select("key", "fingerprint", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"), "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if rows:
            bucket, found = (np.concatenate(c) for c in zip(*rows))
            for a, b in close_pairs(bucket, found.view(np.uint64), max_bits):
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiled.repartition("bucket").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    words_each: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is named by the smallest id among the documents reachable over links of ``max_bits`` or fewer
    differing bits. Texts without words, null ones too, have fingerprint zero and are linked like any other. Null ids
    get the component of their text, and name none unless it holds no other. Repeated rows repeat in the result.
    Other columns are left out.
    """
    texts = id_and_text(docs, id_col, text_col)
    printed = checkpointed(map_texts(texts, "fingerprint long", lambda: lambda text: (fingerprint(text, words_each),)))
    prints = checkpointed(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(print_links(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(rooted.join(named, "root").select("fingerprint", "component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return printed.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(documents(spark, data_dir))
