"""Running streaming queries until they have taken all that is there."""

from __future__ import annotations

from collections.abc import Iterable
from threading import Timer

from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; with a time limit, stop it and fail beyond that."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() or True
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")
    return query


def run_all_available(queries: Iterable[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for ``availableNow`` queries that run side by side; when one fails, the others are stopped."""
    started: list[StreamingQuery] = []
    try:
        started.extend(queries)
        for query in started:
            run_available(query, timeout_s)
    finally:
        for query in started:
            query.stop()


def run_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Let a continuously triggered query work through all waiting input, batch by batch, then stop it."""
    limit = Timer(timeout_s, query.stop) if timeout_s else None
    if limit:
        limit.daemon = True
        limit.start()
    try:
        query.processAllAvailable()
        if limit and not query.isActive:
            raise TimeoutError(f"streaming query {query.name} did not finish within {timeout_s} s")
    finally:
        if limit:
            limit.cancel()
        query.stop()
    return query
