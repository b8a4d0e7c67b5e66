"""SQL restating the queries, for DuckDB over the same tables (registered as views by name).

Each query's SQL lives in ``<query>.sql`` beside the code that builds it.
Queries over staged or first-seen rides start from the shared CTEs
``cte_staged_rides.sql`` and ``cte_first_seen_rides.sql``. The SQL states the
same rules independently of Spark's JSON parser and plans, so comparing the
two checks both.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def with_rides(body: str) -> str:
    """``body`` preceded by the staged and first-seen CTEs (merging a leading WITH)."""
    ctes = _strip_comments(_read("cte_staged_rides")) + ",\n" + _strip_comments(_read("cte_first_seen_rides"))
    text = body.strip()
    if text.upper().startswith("WITH "):
        return "WITH " + ctes + ",\n" + text[5:]
    return "WITH " + ctes + "\n" + text


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query whose result SQL can state exactly."""
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        name = path.stem
        if name.startswith("cte_"):
            continue
        body = _read(name)
        uses_rides = any(w in body for w in ("staged", "rides", "first_seen", "obt"))
        out[name] = with_rides(body) if uses_rides else body
    return out
