"""A uniform random shuffle of a table into shards of exact sizes.

A uniform shuffle sends from each partition to each shard a number of rows that follows a hypergeometric law. Those
numbers are drawn first, as one matrix. Each partition then permutes its rows and deals them out by its line of the
matrix, and each shard permutes what it received. The result is distributed as a shuffle of the whole table, yet no
task ever holds more than a small part of a partition or shard.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.texts import documents
from tarmac.session import checkpointed

SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def draw_hypergeometric(rng: np.random.Generator, wanted: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken from ``wanted`` + ``others`` without putting back, are wanted ones.

    Works for tables of any size. Counts more than 12 standard deviations from the likeliest are left out.
    """
    low, high, total = max(0, drawn - others), min(drawn, wanted), wanted + others
    if low == high:
        return low
    likeliest = (drawn + 1) * (wanted + 1) // (total + 2)
    spread = sqrt(drawn / total * wanted / total * others * (total - drawn) / (total - 1))
    reach = int(12 * spread) + 12
    k = np.arange(max(low, likeliest - reach), min(high, likeliest + reach) + 1, dtype=float)
    steps = (wanted - k) * (drawn - k) / ((k + 1) * (others - drawn + k + 1))
    weight = np.append([0.0], np.cumsum(np.log(steps[:-1])))
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1], side="right")])


def draw_matrix(rows_of: list[int], room_in: list[int], seed: int) -> list[list[int]]:
    """Rows from each partition to each shard, as a uniform shuffle would send them. Both lists have the same sum."""
    rng, room, matrix = np.random.default_rng(seed), list(room_in), []
    for rows in rows_of:
        line, rest = [], sum(room)
        for shard, free in enumerate(room):
            rest -= free
            line.append(draw_hypergeometric(rng, free, rest, rows))
            room[shard] -= line[-1]
            rows -= line[-1]
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, n_shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (its place there, from 0 without gaps).

    Shard sizes differ by one row at most. Every order of the table is equally likely; the same seed over the same
    input partitions gives the same order. Nulls and repeated rows are rows like any other; columns of ``rows`` named
    shard or slot are replaced. Rows are stored once and moved twice, so pass only the columns the shards need.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")])
    stored = checkpointed(rows.select(row.alias("row"), F.monotonically_increasing_id().alias("at")))

    def noise(purpose: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(purpose), F.col("at"))

    dealt = stored.withColumn("part", F.pmod(noise(0), F.lit(parts)))
    counts = sorted(map(tuple, dealt.groupBy("part").count().collect()))
    total = sum(n for _, n in counts)
    room = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    matrix = draw_matrix([n for _, n in counts], room, seed)
    ends = [(part, np.cumsum(line).tolist()) for (part, _), line in zip(counts, matrix, strict=True)]
    ends = spark.createDataFrame(ends, "part long, ends array<long>")

    place = F.row_number().over(Window.partitionBy("part").orderBy(noise(1), "at"))
    sent = (
        dealt.withColumn("place", place)
        .join(F.broadcast(ends), "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
        .withColumn("block", F.pmod(noise(2), F.lit(-(-parts // n_shards))))
        .select("row", "at", "shard", "block")
    )
    sent = checkpointed(sent)
    blocks = sent.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(noise(3), "at"))
    return (
        sent.withColumn("within", within)
        .join(F.broadcast(starts), ["shard", "block"])
        .select("row.*", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a 40-shard shuffled corpus, with its size and checksum for checking the shards."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffle_into_shards(rows).withColumn("grown_shard", F.lit(None).cast("int"))
