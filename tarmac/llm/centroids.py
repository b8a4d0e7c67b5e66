"""Clustering vectors around centroids, exactly and in whole numbers.

Vectors are scaled to integers and stored once in shards. Each shard keeps, for every block of two dimensions, a
dictionary of the distinct subvectors found there, and vectors as codes into them. A round works out each dictionary
entry's distance to the centroids once; a vector's distance is then the sum of what its codes stand for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.vectors import embeddings, is_finite, matrix
from tarmac.session import checkpointed

DIMENSIONS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
BLOCK = 2
#: So few vectors a shard that codes fit in two bytes.
SHARD_ROWS = 1 << 14
#: Scaled components are kept within this bound, so that squared distances fit in a long.
LARGEST = 1 << 26


def scaled(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * vectors), -LARGEST, LARGEST).astype(np.int64)


@dataclass
class Shard:
    """Vectors as codes (blocks x vectors) into one dictionary of subvectors per block."""

    codes: np.ndarray
    entries: list[np.ndarray]

    @staticmethod
    def of(vectors: np.ndarray) -> Shard:
        found = [_distinct(vectors[:, at : at + BLOCK]) for at in range(0, vectors.shape[1], BLOCK)]
        return Shard(np.array([codes for _, codes in found], np.uint16), [entries for entries, _ in found])

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Squared distance of every vector (row) to every centroid (column)."""
        out = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for i, (codes, entries) in enumerate(zip(self.codes, self.entries, strict=True)):
            to = centroids[:, i * BLOCK : i * BLOCK + entries.shape[1]]
            out += ((entries[:, None] - to) ** 2).sum(axis=2)[codes]
        return out

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Componentwise sum of each cluster's vectors, from how often the cluster uses an entry."""
        parts = []
        for codes, entries in zip(self.codes, self.entries, strict=True):
            uses = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
            parts.append(uses @ entries)
        return np.concatenate(parts, axis=1)


def _distinct(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a block, and which of them each row is."""
    order = np.lexsort(block.T)
    new = np.append([True], (np.diff(block[order], axis=0) != 0).any(axis=1))
    codes = np.empty(len(block), np.int64)
    codes[order] = np.cumsum(new) - 1
    return block[order][new], codes


def encode(vectors: DataFrame) -> DataFrame:
    """Shards of ``vectors`` (vec_id, embedding): ``ids``, ``codes``, the dictionaries' ``entries`` and their ``sizes``."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(start, SHARD_ROWS)
                ids, shard = part.column("vec_id"), Shard.of(scaled(matrix(part.column("embedding"))))
                row = {
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    "codes": [shard.codes.tobytes()],
                    "entries": [np.concatenate(shard.entries).astype(np.int32).tobytes()],
                    "sizes": pa.array([[len(e) for e in shard.entries]], pa.list_(pa.int32())),
                }
                yield pa.RecordBatch.from_pydict(row)

    return vectors.select("vec_id", "embedding").mapInArrow(
        run, f"ids array<{id_type}>, codes binary, entries binary, sizes array<int>"
    )


def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Shard]]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, codes, entries, sizes = (batch.column(c)[i] for c in ("ids", "codes", "entries", "sizes"))
            ends = np.cumsum(sizes.as_py())
            blocks = np.split(np.frombuffer(entries.as_py(), np.int32).astype(np.int64).reshape(-1, BLOCK), ends[:-1])
            yield ids.values, Shard(np.frombuffer(codes.as_py(), np.uint16).reshape(len(ends), -1), blocks)


def first_centroids(vectors: DataFrame, k: int, dimensions: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes; equal ids go by their vectors."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("embedding", order.alias("hash")).orderBy("hash", "embedding").limit(k).collect()
    return scaled(np.array([r.embedding for r in rows], np.float64).reshape(len(rows), dimensions))


def moved_centroids(shards: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of the vectors nearest to it; one without vectors stays."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in decoded(batches):
            cluster = shard.distances(centroids).argmin(axis=1)
            yield pa.RecordBatch.from_pydict({
                "place": np.arange(k * width),
                "total": shard.sums(cluster, k).ravel(),
                "members": np.bincount(cluster, minlength=k).repeat(width),
            })

    sums = shards.mapInArrow(run, "place long, total long, members long").groupBy("place")
    out = centroids.copy().ravel()
    for place, total, members in sums.agg(F.sum("total"), F.sum("members")).collect():
        if members:
            out[place] = total // members
    return out.reshape(k, width)


def assigned(shards: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's nearest centroid and squared distance; of equally near ones the smaller number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shard in decoded(batches):
            distances = shard.distances(centroids)
            cluster = distances.argmin(axis=1).astype(np.int32)
            nearest = np.take_along_axis(distances, cluster[:, None], axis=1)[:, 0]
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(nearest)], ["vec_id", "cluster", "distance"])

    id_type = shards.schema["ids"].dataType.elementType.simpleString()
    return shards.mapInArrow(run, f"vec_id {id_type}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Per vector its ``cluster``, squared ``distance``, the cluster's and the total inertia and the centroid's hash.

    ``vectors`` has vec_id and embedding. Vectors that are null, have null or non-finite components or not exactly
    ``dimensions`` (an even number) are left out; scaled components beyond 2^26 count as 2^26. Repeated rows repeat. Fewer
    than ``k`` vectors give as many centroids; none give an empty result.
    """
    usable = vectors.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & is_finite("embedding"))
    centroids = first_centroids(usable, k, dimensions)
    if not len(centroids):
        return assigned(encode(usable), centroids).selectExpr(
            "*", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256"
        )
    shards = checkpointed(encode(usable))
    for _ in range(rounds):
        centroids = moved_centroids(shards, centroids)
    found = checkpointed(assigned(shards, centroids))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [
        (i, int(inertia.get(i, 0)), sum(inertia.values()), sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
        for i, c in enumerate(centroids)
    ]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster."""
    return cluster_vectors(embeddings(spark, data_dir))
