"""Check SQL for the warehouse queries, used by the tests to check the Spark jobs.

``warehouse.sql`` restates the conformed dimensions and fact rows as common
table expressions over the staged tables; each ``<query>.sql`` selects one
query's result from them. ``query_sql(name)`` joins the two into one
statement that any engine with DuckDB's SQL dialect can run over views named
after the staged tables.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files(__name__)


def _read(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have check SQL."""
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql") and p.name != "warehouse.sql")


def query_sql(name: str) -> str:
    """The complete check statement for one query."""
    body = _read(name).strip()
    ctes = _read("warehouse").strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
