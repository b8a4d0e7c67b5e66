"""Groups of nearly equal vectors with the same label, found by which reference points lie nearest to them.

Each vector is described by its few nearest reference points and by the order of many pairs of them: which of the two is
nearer. Inverted lists, one per label and reference point, bring together vectors that share it. Two of them are compared
if they share a second near point and agree on nearly all pairs; only what has such a partner is fetched, and the cosine
decides. A pair counts once, in the list of the two smallest points that both are near to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.simhash import joined_roots
from tarmac.llm.vectors import embeddings, is_finite
from tarmac.operators.components import connected_components
from tarmac.session import checkpointed

MIN_COSINE = 0.93
#: Reference points, how many of them describe a vector, and how many bits hold one point's number.
POINTS, NEAREST, POINT_BITS = 1024, 6, 10
#: Vectors that the reference points are chosen from; of points closer than this cosine to each other one stays.
SAMPLE_ROWS, MAX_POINT_COSINE = 4096, 0.8
ORDER_BITS = 128
#: Longer lists are compared in tiles, by several tasks.
LIST_ROWS, GROUP_ROWS = 400_000, 50_000
BLOCK_ROWS = 2048


def directions(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal length and their vectors scaled to length 1."""
    sizes = np.diff(column.offsets.to_numpy())
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        vectors = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        yield at, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class References:
    """Reference points, and on how many of ``ORDER_BITS`` pairs of them two similar vectors may disagree."""

    points: np.ndarray
    tolerance: int = ORDER_BITS

    @staticmethod
    def of(sample: np.ndarray, min_cosine: float) -> References:
        """Chosen from ``sample`` and filled up with random directions; the tolerance comes from ``sample`` as well.

        It is the largest disagreement of 2,000 sampled vectors with others at exactly ``min_cosine`` from them.
        """
        random, width = np.random.default_rng(0), sample.shape[1]
        points = np.empty((0, width))
        for vector in sample:
            if len(points) < POINTS and not (points @ vector > MAX_POINT_COSINE).any():
                points = np.vstack([points, vector])
        others = random.normal(size=(POINTS - len(points), width))
        found = References(np.vstack([points, others / np.linalg.norm(others, axis=1, keepdims=True)]))
        some = sample[:2000]
        away = random.normal(size=some.shape)
        away -= (away * some).sum(axis=1, keepdims=True) * some
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
        near = min_cosine * some + np.sqrt(1 - min_cosine**2) * away
        (_, a), (_, b) = found.describe(some), found.describe(near)
        found.tolerance = int(disagreement(a, b).max(initial=0))
        return found

    def describe(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest points' numbers, ascending and packed into one, and the order of pairs of points as two numbers."""
        width = min(vectors.shape[1], self.points.shape[1])
        cosines = vectors[:, :width] @ self.points[:, :width].T
        nearest = np.sort(np.argpartition(-cosines, NEAREST, axis=1)[:, :NEAREST], axis=1)
        packed = (nearest.astype(np.int64) << (POINT_BITS * np.arange(NEAREST))).sum(axis=1)
        first, second = cosines[:, :ORDER_BITS], cosines[:, ORDER_BITS : 2 * ORDER_BITS]
        return packed, np.packbits(first > second, axis=1).view(np.int64)


def disagreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """On how many pairs of points the vectors of each row differ."""
    return np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=1)


def unpacked(near: np.ndarray) -> np.ndarray:
    return near[:, None] >> (POINT_BITS * np.arange(NEAREST)) & (POINTS - 1)


def fit_references(vectors: DataFrame, min_cosine: float) -> References | None:
    """Reference points for ``vectors`` from at most ``SAMPLE_ROWS`` of them, chosen by hash; None without vectors."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE_ROWS).toArrow()
    found = [unit for chunk in rows.column(0).chunks for _, unit in directions(chunk)]
    if not found:
        return None
    width = max(unit.shape[1] for unit in found)
    return References.of(np.vstack([np.pad(unit, ((0, 0), (0, width - unit.shape[1]))) for unit in found]), min_cosine)


def described(vectors: DataFrame, references: References) -> DataFrame:
    """``vectors`` (list, a, b, vector; only numbers besides the vector) with the vector replaced by its description."""
    known = vectors.sparkSession.sparkContext.broadcast(references)
    kept = [c for c in vectors.columns if c != "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                near, order = np.zeros(part.num_rows, np.int64), np.zeros((part.num_rows, 2), np.int64)
                for at, unit in directions(pa.concat_arrays([part.column("vector")])):
                    near[at], order[at] = known.value.describe(unit)
                made = [pa.array(x) for x in (near, order[:, 0].copy(), order[:, 1].copy())]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *made], [*kept, "near", "order1", "order2"])

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    columns = [f"{c} {types[c]}" for c in kept] + ["near long", "order1 long", "order2 long"]
    return vectors.select(*kept, "vector").mapInArrow(run, ", ".join(columns))


def tiled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """``rows`` with the columns ``tile`` and ``side``; any two rows of one ``key`` meet in a tile.

    A key with more than ``most`` rows is cut into parts, and each pair of parts makes a tile with both sides, 0 and 1;
    a part by itself makes one with side 2.
    """
    crowded = rows.groupBy(key).count().where(F.col("count") > most)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / most).cast("int")
    dealt = rows.join(crowded, key, "left").select(*rows.columns, parts.alias("parts"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    side = F.when(F.col("part") == F.col("other"), 2).otherwise((F.col("part") > F.col("other")).cast("int"))
    tile = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select(*rows.columns, tile.alias("tile"), side.alias("side"))


def shared_points(near_a: np.ndarray, near_b: np.ndarray) -> np.ndarray:
    """The two smallest points that each pair shares, as one number; -1 if it shares fewer."""
    a, b = unpacked(near_a), unpacked(near_b)
    shared = np.sort(np.where((a[:, :, None] == b[:, None]).any(axis=2), a, POINTS), axis=1)
    return np.where(shared[:, 1] < POINTS, shared[:, 0] << POINT_BITS | shared[:, 1], -1)


def partnered(tile: np.ndarray, point: np.ndarray, near: np.ndarray, order: np.ndarray, tolerance: int):
    """Rows with a likely partner in their tile, and the two smallest points that they share (row numbers, points)."""
    points = unpacked(near)
    row, place = np.nonzero(points > point[:, None])
    pair = point[row] << POINT_BITS | points[row, place]
    sort = np.lexsort((pair, tile[row]))
    row, pair = row[sort], pair[sort]
    group = tile[row]
    found, first, step = [], np.arange(len(row)), 0
    while True:
        step += 1
        first = first[first < len(row) - step]
        first = first[(group[first] == group[first + step]) & (pair[first] == pair[first + step])]
        if not len(first):
            break
        a, b = row[first], row[first + step]
        likely = disagreement(order[a], order[b]) <= tolerance
        a, b, at = a[likely], b[likely], pair[first][likely]
        counted = shared_points(near[a], near[b]) == at
        found += [np.stack([x[counted], at[counted]]) for x in (a, b)]
        if len(found) > 64:
            found = [np.unique(np.concatenate(found, axis=1), axis=1)]
    return np.unique(np.concatenate(found or [np.empty((2, 0), np.int64)], axis=1), axis=1)


def likely_partners(nodes: DataFrame, tolerance: int) -> DataFrame:
    """(node, list, pair): vectors with a likely partner in the list of the points ``pair``."""
    points = F.array(*[F.shiftright("near", POINT_BITS * i).bitwiseAND(POINTS - 1) for i in range(NEAREST - 1)])
    lists = nodes.select("node", "list", "near", "order1", "order2", F.explode(points).alias("point"))
    lists = lists.withColumn("key", F.xxhash64("list", "point"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows:
            node, tile, label, near, *order, point = (c.to_numpy() for c in rows.columns)
            at, pair = partnered(tile, point, near, np.stack(order, axis=1), tolerance)
            yield pa.RecordBatch.from_pydict({"node": node[at], "list": label[at], "pair": pair})

    columns = ["node", "tile", "list", "near", "order1", "order2", "point"]
    found = tiled(lists, "key", LIST_ROWS).select(*columns).repartition("tile")
    return found.mapInArrow(run, "node long, list long, pair long").distinct()


def links_in(unit: np.ndarray, near: np.ndarray, pair: int, side: np.ndarray, copies: np.ndarray, min_cosine: float):
    """Per vector its links counted here, and a root that all vectors linked here through others share.

    Of two vectors in several lists, only that of the two smallest points they share counts the link.
    """
    points = unpacked(near)
    second = pair & (POINTS - 1)
    lower = np.where((points < second) & (points != pair >> POINT_BITS), points, -1)
    kinds = np.unique(lower[lower >= 0])
    held = np.zeros((len(unit), len(kinds)), np.float32)
    row, place = np.nonzero(lower >= 0)
    held[row, np.searchsorted(kinds, lower[row, place])] = 1
    links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
    for start in range(0, len(unit), BLOCK_ROWS):
        these = slice(start, start + BLOCK_ROWS)
        linked = (unit[these] @ unit.T >= min_cosine) & (held[these] @ held.T == 0)
        linked &= (side[these, None] != side) | (side[these, None] == 2)
        a = np.arange(len(unit))[these]
        linked[np.arange(len(a)), a] = False
        links[these] = linked @ copies
        if linked.any():
            i, b = np.nonzero(linked)
            root = joined_roots(root, a[i], b)
    return links, root


def verified_links(partners: DataFrame, min_cosine: float) -> DataFrame:
    """(node, other, links): how many vectors each node is linked to in one list, and a node connected with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        lists = np.stack([rows[c].to_numpy() for c in ("tile", "list", "pair", "node")])
        _, _, pair, node = lists
        near, copies, side = (rows[c].to_numpy() for c in ("near", "copies", "side"))
        order = np.lexsort(lists[::-1])
        # a vector whose row is repeated comes once for each
        order = order[np.append([True], (np.diff(lists[:, order]) != 0).any(axis=0))]
        edges = np.flatnonzero(np.append([True], (np.diff(lists[:3, order]) != 0).any(axis=0)))
        vectors = rows["vector"].chunk(0)
        for at in np.split(order, edges[1:]):
            for some, unit in directions(vectors.take(pa.array(at))):
                here = at[some]
                links, root = links_in(unit, near[here], int(pair[here[0]]), side[here], copies[here], min_cosine)
                if links.any():
                    yield pa.RecordBatch.from_pydict({"node": node[here], "other": node[here][root], "links": links})

    return partners.repartition("tile").mapInArrow(run, "node long, other long, links long").where("links > 0")


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` (others within ``min_cosine``), ``component_id`` and ``kept``.

    Only vectors with equal labels and lengths are linked. A component is named by the smallest id reachable over links.
    Vectors that are null, zero or hold null or non-finite components link with nothing, nor do those without a label.
    Equal vectors are compared as one and all count as links of each other, repeated rows too. Null ids link like others
    but name no component. About 3 in 100 pairs right at the threshold share fewer than two near points and are missed.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = F.col("label").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    equal = [F.xxhash64(F.lit(i), "label", "vector") for i in (1, 2)]
    marked = rows.select(
        "vec_id",
        F.xxhash64("label", F.size("vector")).alias("list"),
        # vectors that can't be linked have no b; their a only spreads them over the tasks
        F.when(usable, equal[0]).otherwise(F.xxhash64("vec_id")).alias("a"),
        F.when(usable, equal[1]).alias("b"),
        "vector",
    )
    linkable = marked.where("b is not null")
    references = fit_references(linkable, min_cosine)
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    if references is None:
        return rows.select("vec_id", *alone)
    first = [F.first(c).alias(c) for c in ("list", "near", "order1", "order2")]
    nodes = described(linkable, references).groupBy("a", "b")
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), *first)
    nodes = checkpointed(nodes.withColumn("node", F.monotonically_increasing_id()))

    partners = likely_partners(nodes, references.tolerance).withColumn("key", F.xxhash64("list", "pair"))
    partners = tiled(partners, "key", GROUP_ROWS).join(nodes.select("node", "a", "b", "first_id", "near", "copies"), "node")
    same = [F.col("first_id").eqNullSafe(F.col("v.vec_id")), F.col("p.a") == F.col("v.a"), F.col("p.b") == F.col("v.b")]
    fetched = partners.alias("p").join(linkable.drop("list").alias("v"), same)
    fetched = fetched.select("tile", "list", "pair", "node", "near", "copies", "side", "vector")
    links = checkpointed(verified_links(fetched, min_cosine))

    roots = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    about = nodes.join(counted, "node", "left").join(roots, "node", "left").withColumns({
        "root": F.coalesce("root", "node"),
        "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
    })
    named = about.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # only vectors with links need looking up
    about = checkpointed(about.where("n_links > 0").join(named, "root").select("a", "b", "n_links", "component_id"))
    component = F.coalesce("component_id", "vec_id")
    return marked.drop("vector").join(about, ["a", "b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's near duplicates."""
    return near_duplicate_vectors(embeddings(spark, data_dir))
