"""Reference SQL of the queries, written for DuckDB over views named like the tables.

Each file states independently what one query returns; tests run it next to
the Spark plan and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
