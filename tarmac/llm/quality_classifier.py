"""A quality classifier on word vectors that come from counting alone.

Every word gets a fixed sparse random vector (random indexing). Adding up those of its neighbours over the whole
corpus gives its word vector. A document is the mean of its words' vectors; a small two-layer network scores it, with
a temperature that makes the scores usable as probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.labels import fold, labelled_texts
from tarmac.llm.texts import documents, id_and_text, map_texts

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Words share this many vectors by hash, which bounds the table that every executor holds to 4 MB.
BUCKETS = 1 << 15
DIMENSIONS = 32
NONZEROS = 4
NEIGHBOURS = 2
BLOCK_TOKENS = 1 << 20
TRAINING_ROWS_PER_CLASS = 10_000
HIDDEN = 32
THRESHOLD = 0.3
FOLDS = 5


def token_ids(text: str | None) -> np.ndarray:
    """Buckets of a text's words and runs of punctuation. One equal to either of the two before it counts as the word
    "repeated", bucket 0, since stuttering texts say little by which word they repeat."""
    tokens = TOKEN.findall(text or "")
    ids = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens)).astype(np.int64) & (BUCKETS - 1)
    repeats = np.zeros(len(ids), bool)
    for away in (1, 2):
        repeats[away:] |= ids[away:] == ids[:-away]
    return np.where(repeats, 0, ids)


def index_vectors(seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(positions, signs) of the few nonzero entries of every bucket's random vector; the last row stands for no word."""
    rng = np.random.default_rng(seed)
    positions = rng.integers(0, DIMENSIONS, (BUCKETS + 1, NONZEROS))
    signs = rng.choice([-1.0, 1.0], (BUCKETS + 1, NONZEROS))
    signs[BUCKETS] = 0
    return positions, signs


def neighbour_sums(ids: np.ndarray, positions: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Per bucket, the sum of the random vectors of the words up to ``NEIGHBOURS`` places away."""
    total = np.zeros((BUCKETS + 1) * DIMENSIONS)
    for away in range(1, NEIGHBOURS + 1):
        for word, other in ((ids[:-away], ids[away:]), (ids[away:], ids[:-away])):
            for k in range(NONZEROS):
                at = word * DIMENSIONS + positions[other, k]
                total += np.bincount(at, signs[other, k], len(total))
    return total.reshape(-1, DIMENSIONS)[:BUCKETS]


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A unit vector per bucket (zeros for unused ones), from all of ``texts`` (one column).

    Each task sends the sums of the buckets it met. Tasks take several input splits, as many as keep every core busy,
    so that what is sent follows the size of the cluster rather than the number of splits.
    """
    positions, signs = index_vectors()

    def batch_of(table: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(table.any(axis=1))
        rows = [v.tobytes() for v in table[used].astype(np.float32)]
        return pa.RecordBatch.from_pydict({"bucket": used, "vector": pa.array(rows, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, waiting, size = np.zeros((BUCKETS, DIMENSIONS)), [], 0
        gap = np.full(NEIGHBOURS, BUCKETS)
        for batch in batches:
            for text in batch.column(0):
                waiting += token_ids(text.as_py()), gap
                size += len(waiting[-2])
                if size > BLOCK_TOKENS:
                    table += neighbour_sums(np.concatenate(waiting), positions, signs)
                    waiting, size = [], 0
        if size:
            table += neighbour_sums(np.concatenate(waiting), positions, signs)
        yield batch_of(table)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((BUCKETS, DIMENSIONS))
        for batch in batches:
            if batch.num_rows:
                vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, DIMENSIONS)
                np.add.at(table, batch.column(0).to_numpy(), vectors)
        yield batch_of(table)

    schema = "bucket long, vector binary"
    tasks = 4 * texts.sparkSession.sparkContext.defaultParallelism
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for row in texts.coalesce(tasks).mapInArrow(count, schema).repartition("bucket").mapInArrow(add, schema).collect():
        table[row.bucket] = np.frombuffer(row.vector, np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of a text's words; zeros for a text without words."""
    ids = token_ids(text)
    return np.bincount(ids, minlength=1)[np.unique(ids)] @ vectors[np.unique(ids)] / len(ids) if len(ids) else vectors[0] * 0


@dataclass
class Network:
    """Scores rows of features: standardised, one hidden layer, a temperature, then a probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit_network(features: np.ndarray, labels: np.ndarray, weight: np.ndarray, steps: int = 6_000) -> Network:
    """Trains on four fifths of the rows with Adam, then sets the temperature on the rest. ``weight`` is per row."""
    rng = np.random.default_rng(0)
    order = rng.permutation(len(labels))
    check, train = order[: len(order) // 5], order[len(order) // 5 :]
    width = features.shape[1]
    weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    net = Network(features[train].mean(0), features[train].std(0) + 1e-6, weights)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.choice(train, 256)
        x = (features[rows] - net.mean) / net.scale
        hidden = np.tanh(x @ weights[0] + weights[1])
        error = weight[rows] * (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - labels[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        rate = 3e-3 * (1 - step / (steps + 1))
        for w, slope, (first, second) in zip(weights, slopes, moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            w -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def loss(temperature: float) -> float:
        net.temperature = temperature
        right = np.where(labels[check] == 1, p := net.scores(features[check]), 1 - p)
        return float(-(weight[check] * np.log(np.maximum(right, 1e-12))).sum())

    net.temperature = min(np.geomspace(0.25, 8, 41), key=loss) if len(check) else 1.0
    return net


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", rows_per_class: int = TRAINING_ROWS_PER_CLASS
) -> tuple[np.ndarray, Network]:
    """Word vectors from all of ``docs`` (doc_id, text), and a network fitted on a bounded sample of labelled ones.

    The sample has up to ``rows_per_class`` documents of either class, weighted back to the classes' true shares.
    Without labels of both classes the network scores every text 0.5.
    """
    vectors = word_vectors(docs.select("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    sample = labelled_texts(docs, labels, label, rows_per_class)
    rows = map_texts(sample, "features array<double>", lambda: lambda text: (pooled(text, shared.value),)).collect()
    features, found = np.array([r.features for r in rows]).reshape(-1, DIMENSIONS), np.array([r.label for r in rows])
    totals = {r[0]: r[1] for r in labels.groupBy(F.col(label).cast("int")).count().collect()}
    if len(set(found)) < 2:
        zeros = [np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return vectors, Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), zeros)
    share = np.array([totals[c] / max(1, (found == c).sum()) for c in (0, 1)])[found]
    return vectors, fit_network(features, found, share / share.mean())


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every row of ``docs`` (doc_id, text).

    Null and empty texts get the score of a text without words.
    """
    model = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def prepare():
        table, net = model.value
        return lambda text: (float(net.scores(pooled(text, table)[None])[0]),)

    return map_texts(docs, "score double", prepare)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    folds: int = FOLDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if the score reaches ``threshold``).

    Documents in fold 0 of ``folds`` are held out: their labels are never learnt from, so they can test the result.
    Repeated rows repeat; null ids are scored too and never held out; other columns are left out.
    """
    docs = id_and_text(docs, id_col, text_col)
    vectors, network = fit_quality(docs, labels.where(fold("doc_id", folds) != 0))
    held_out = F.coalesce(fold("doc_id", folds) == 0, F.lit(False))
    scored = score_quality(docs, vectors, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled ones."""
    return classify_quality(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
