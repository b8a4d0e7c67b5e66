"""JSON array files of any size, read by many tasks.

A file is cut into byte ranges. Whether a range starts inside a text, and how deep in nested objects, follows from the
quotes and braces in all ranges before it; each is counted once for both cases, and the counts are chained. A task then
reads the objects that start in its range, the last one beyond the range's end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 64 << 20
# What a task holds of its range at once, and what it first reads of an object that goes on beyond that.
PIECE_BYTES = 1 << 20
OBJECT_BYTES = 16 << 10
ROWS_AT_ONCE = 4096
QUOTE, SLASH, OPEN, CLOSE = b'"\\{}'


def file_uri(path: str) -> str:
    """A path as listed by Spark as the URI that other readers take."""
    path = quote(path, safe="/:")
    return f"file://{path[5:]}" if path.startswith("file:/") and not path.startswith("file://") else path


def _read(file: pa.NativeFile, start: int, size: int) -> np.ndarray:
    file.seek(start)
    return np.frombuffer(file.read(size), np.uint8)


def _escaped(file: pa.NativeFile, start: int) -> bool:
    """Whether the byte at ``start`` follows an odd number of backslashes."""
    slashes = 0
    while start > slashes and _read(file, start - slashes - 1, 1)[0] == SLASH:
        slashes += 1
    return slashes % 2 == 1


def tokens(data: np.ndarray, escaped: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Places of the braces and of the quotes that no backslash escapes, and what they are."""
    at = np.flatnonzero((data == QUOTE) | (data == OPEN) | (data == CLOSE))
    before = at - 1
    slashes = np.zeros(len(at), np.int64)
    running = np.flatnonzero(data[at] == QUOTE)
    while len(running):
        running = running[before[running] >= 0]
        running = running[data[before[running]] == SLASH]
        slashes[running] += 1
        before[running] -= 1
    odd = slashes % 2 == 1
    # backslashes that reach the start go on in the range before
    odd ^= escaped & (before < 0) & (data[at] == QUOTE)
    return at[~odd], data[at][~odd]


def depths(kinds: np.ndarray, inside: bool) -> np.ndarray:
    """By how much the nesting has changed after each token; braces in texts don't count."""
    in_text = (np.cumsum(kinds == QUOTE) + inside) % 2 == 1
    return np.cumsum(np.where(in_text, 0, (kinds == OPEN).astype(np.int64) - (kinds == CLOSE)))


def _pieces(file: pa.NativeFile, start: int, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """A range piece by piece: where each starts, its bytes, and its tokens' places and kinds."""
    for first in range(start, start + size, PIECE_BYTES):
        wanted = min(PIECE_BYTES, start + size - first)
        data = _read(file, first, wanted)
        yield first, data, *tokens(data, _escaped(file, first))
        if len(data) < wanted:
            return


def _object_at(file: pa.NativeFile, start: int) -> str:
    """The object that starts at ``start``, or what there is of it."""
    size = OBJECT_BYTES
    while True:
        data = _read(file, start, size)
        at, kinds = tokens(data)
        closed = at[depths(kinds, False) == 0]
        closed = closed[data[closed] == CLOSE]
        if len(closed) or len(data) < size:
            return data[: closed[0] + 1 if len(closed) else None].tobytes().decode("utf-8", "replace")
        size *= 2


def objects(file: pa.NativeFile, start: int, size: int, inside: bool, depth: int) -> Iterator[str]:
    """The outermost objects that start in a range."""
    for first, data, at, kinds in _pieces(file, start, size):
        if not len(kinds):
            continue
        after = depth + depths(kinds, inside)
        changed = np.diff(after, prepend=depth)
        starts, ends = at[(changed == 1) & (after == 1)], at[(changed == -1) & (after == 0)]
        ends = ends[len(ends) - np.count_nonzero(ends > starts[0]):] if len(starts) else ends[:0]
        for opened, closed in zip(starts, ends):
            yield data[opened : closed + 1].tobytes().decode("utf-8", "replace")
        if len(starts) > len(ends):
            yield _object_at(file, first + int(starts[-1]))
        inside, depth = inside ^ bool((kinds == QUOTE).sum() % 2), int(after[-1])


def with_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``files`` (path, length) with a row for every byte range's ``start``, dealt over the cluster."""
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    ranges = files.where("length > 0").select("path", starts)
    return ranges.repartition(files.sparkSession.sparkContext.defaultParallelism)


def _changes(file: pa.NativeFile, start: int, size: int) -> tuple[int, int, int]:
    """Whether a range ends the text it starts in (or starts one), and its change of depth from outside and inside of one."""
    odd, by = 0, (0, 0)
    for _, _, _, kinds in _pieces(file, start, size):
        if len(kinds):
            by = tuple(by[state] + int(depths(kinds, bool(state ^ odd))[-1]) for state in (0, 1))
            odd ^= int((kinds == QUOTE).sum()) % 2
    return odd, *by


def _chained(changes: Iterator[tuple[int, int, int]]) -> Iterator[tuple[bool, int]]:
    """A file's state after each of its ranges."""
    inside, depth = False, 0
    for odd, *by in changes:
        depth, inside = depth + by[inside], inside ^ bool(odd)
        yield inside, depth


def range_states(files: DataFrame, range_bytes: int = RANGE_BYTES) -> dict[tuple[str, int], tuple[bool, int]]:
    """For every range but a file's first whether it starts in a text, and its depth: a small row a range reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values()):
                store, name = arrow_fs.FileSystem.from_uri(file_uri(path))
                with store.open_input_file(name) as file:
                    changes = _changes(file, start, range_bytes)
                yield pa.RecordBatch.from_pylist([{"path": path, "start": start, **dict(zip(("odd", "outside", "inside"), changes))}])

    large = with_ranges(files.where(F.col("length") > range_bytes), range_bytes)
    counted = large.mapInArrow(count, "path string, start long, odd long, outside long, inside long").collect()
    states = {}
    for path, ranges in groupby(sorted(counted), lambda row: row.path):
        starts, changes = zip(*((row.start, row[2:]) for row in ranges))
        states |= {(path, start): state for start, state in zip(starts[1:], _chained(changes))}
    return states


def read_objects(files: DataFrame, states: dict[tuple[str, int], tuple[bool, int]], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The objects in ``files`` (path, length; a stream or not) as JSON text in the column ``value``.

    ``states`` comes from ``range_states``; a task works out what is missing there by reading the file up to its range.
    """
    known = files.sparkSession.sparkContext.broadcast(states)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values()):
                store, name = arrow_fs.FileSystem.from_uri(file_uri(path))
                with store.open_input_file(name) as file:
                    found, state = [], known.value.get((path, start))
                    if state is None:
                        before = (_changes(file, at, range_bytes) for at in range(0, start, range_bytes))
                        state = ([(False, 0), *_chained(before)])[-1]
                    for text in objects(file, start, range_bytes, *state):
                        found.append(text)
                        if len(found) == ROWS_AT_ONCE:
                            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])
                            found = []
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])

    return with_ranges(files, range_bytes).mapInArrow(read, "value string")
