"""Streaming queries that run side by side."""

import pytest

from tarmac.streaming.runner import run_all_available


class Query:
    """Stands in for a streaming query that ends at once."""

    name, stopped = "made up", False

    def __init__(self, error=None):
        self.error = error

    def awaitTermination(self):
        return None

    def exception(self):
        return self.error

    def stop(self):
        self.stopped = True


def test_all_queries_are_started_and_stopped_when_one_fails():
    queries = [Query(), Query("broken"), Query()]
    with pytest.raises(RuntimeError, match="broken"):
        run_all_available(iter(queries))
    assert all(q.stopped for q in queries)
