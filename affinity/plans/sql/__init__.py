"""Plain SQL statements of what some analyses return, written for DuckDB over
the same tables registered as views under their table names. The test suite
runs them as independent checks of the Spark plans."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of one analysis."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the analyses that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
