"""Token sequences written to binary shards in the order in which training reads them.

Texts are tokenised and packed into sequences of equal length. A keyed permutation gives every sequence its slot in the
training order; shards hold consecutive slots at a fixed stride. A reader that knows its slot can go on from there by
seeking, and reads sequentially from then on.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tarmac.llm.texts import documents, id_and_text
from tarmac.session import checkpointed, new_workspace

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256
SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 1 << 14
ROUNDS = 4
ID_TYPE = np.dtype("<u2")


def rank_file(path: str | None = None) -> bytes:
    """A byte-level BPE vocabulary of under 65,536 ids; by default the one for many languages in the
    folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).read_bytes()


def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of sequences in an order of ``size`` fixed by ``key``: a permutation of 0 to ``size`` - 1.

    A Feistel network permutes the next even power of two; slots beyond ``size`` are permuted again until they fit.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        return left << half | right

    slots = network(index.astype(np.uint64))
    while (outside := slots >= size).any():
        slots[outside] = network(slots[outside])
    return slots.astype(np.int64)


def packed_sequences(docs: DataFrame, ranks: bytes, length: int) -> DataFrame:
    """(part, place, doc_ids, n_tokens, tokens): each task's texts as one stream, cut into sequences.

    Every text ends with an end-of-text token. A task's last sequence is filled up with them; ``n_tokens`` leaves the
    filling out. ``doc_ids`` are the documents with tokens in the sequence.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = tokenizer(ranks), TaskContext.get().partitionId(), 0
        stream, owners = np.zeros(0, ID_TYPE), []

        def cut(stream: np.ndarray, n_tokens: int, owners: list) -> pa.RecordBatch:
            nonlocal place
            ends = np.cumsum([size for _, size in owners])
            rows = []
            for i in range(len(stream) // length):
                first, last = np.searchsorted(ends, [i * length, min(n_tokens, (i + 1) * length) - 1], side="right")
                inside = [doc for doc, _ in owners[first : last + 1]]
                rows.append((part, place + i, inside, min(length, n_tokens - i * length), stream[i * length : (i + 1) * length].tobytes()))
            place += len(rows)
            columns = zip(*rows)
            return pa.RecordBatch.from_pydict(dict(zip(("part", "place", "doc_ids", "n_tokens", "tokens"), map(list, columns))))

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*encoder.encode_ordinary(text.as_py() or ""), END_OF_TEXT], ID_TYPE)
                owners.append((doc.as_py(), len(ids)))
                stream = np.concatenate([stream, ids])
                if len(stream) >= 64 * length:
                    whole = len(stream) // length * length
                    yield cut(stream[:whole], whole, owners)
                    stream, rest = stream[whole:], len(stream) - whole
                    owners = [(owners[-1][0], rest)] if rest else []
        if len(stream):
            filled = np.append(stream, np.full(-len(stream) % length, END_OF_TEXT, ID_TYPE))
            yield cut(filled, len(stream), owners)

    return docs.mapInArrow(pack, "part long, place long, doc_ids array<long>, n_tokens long, tokens binary")


def write_training_order(
    docs: DataFrame,
    folder: str,
    ranks: bytes,
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    key: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Writes the shards into ``folder``, shared by the cluster, and returns one row per sequence.

    Columns: ``slot`` (from 0 without gaps), ``shard``, ``offset`` in its file in bytes, ``n_tokens`` without filling
    and ``doc_ids``. Shard n is the file shard-n.bin of ``length`` little-endian 16-bit ids per sequence. Null and empty
    texts give an end-of-text token only; repeated rows are tokenised each; an empty table gives no shards. The same key
    over the same input partitions gives the same order. Every task writes whole files and renames them when complete,
    so a task that runs again replaces its files by equal ones.
    """
    spark = docs.sparkSession
    stored = new_workspace(spark, "sequences")
    packed = packed_sequences(id_and_text(docs, id_col, text_col), ranks, length).write.option("compression", "zstd")
    packed.option("parquet.compression.codec.zstd.level", "9").parquet(stored)
    sequences = spark.read.parquet(stored)
    counts = sorted(map(tuple, sequences.groupBy("part").count().collect()))
    total = sum(n for _, n in counts)
    starts = np.cumsum([0, *[n for _, n in counts]]).tolist()
    starts = spark.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], "part long, start long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finds the sequences' slots, and packs their tokens for the way to the shards."""
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            index, n_tokens, doc_ids, tokens = batch.columns
            slot = permuted(index.to_numpy(), total, key)
            packed = pa.array([packer.compress(t.as_buffer()) for t in tokens], pa.binary())
            columns = [pa.array(slot // shard_sequences), pa.array(slot), n_tokens, doc_ids, packed]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "slot", "n_tokens", "doc_ids", "tokens"])

    indexed = sequences.join(F.broadcast(starts), "part").select(
        (F.col("start") + F.col("place")).alias("index"), "n_tokens", "doc_ids", "tokens"
    )
    placed = indexed.mapInArrow(place, "shard long, slot long, n_tokens long, doc_ids array<long>, tokens binary")
    shards = max(1, -(-total // shard_sequences))
    ordered = placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
    schema = "slot long, shard long, offset long, n_tokens long, doc_ids array<long>"
    stride = length * ID_TYPE.itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        unpacker = zstandard.ZstdDecompressor()
        current, out, draft = None, None, f"{root}/draft-{uuid.uuid4().hex}"

        def finish() -> None:
            if out:
                out.close()
                store.move(draft, f"{root}/shard-{current:06d}.bin")

        for batch in batches:
            shard, slot, n_tokens, doc_ids, tokens = batch.columns
            for number, data in zip(shard.to_pylist(), tokens, strict=True):
                if number != current:
                    finish()
                    current, out = number, store.open_output_stream(draft)
                out.write(unpacker.decompress(data.as_buffer()))
            offset = slot.to_numpy() % shard_sequences * stride
            yield pa.RecordBatch.from_arrays([slot, shard, pa.array(offset), n_tokens, doc_ids], schema=arrow)
        finish()

    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    return checkpointed(ordered.mapInArrow(write, schema))


def read_sequences(folder: str, slot: int, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, in training order."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    shard, skipped = divmod(slot, shard_sequences)
    stride = length * ID_TYPE.itemsize
    while store.get_file_info(path := f"{root}/shard-{shard:06d}.bin").type == pa.fs.FileType.File:
        with store.open_input_file(path) as file:
            file.seek(skipped * stride)
            while data := file.read(stride):
                yield np.frombuffer(data, ID_TYPE)
        shard, skipped = shard + 1, 0


def documents_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenises every document into shuffled shards in the cluster's shared folder and lists their sequences."""
    return write_training_order(documents(spark, data_dir), new_workspace(spark, "training-order"), rank_file())
