"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``NAME.sql`` computes the result of the query ``NAME`` from the raw
source tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
