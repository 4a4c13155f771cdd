"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes, over views named after the shop tables, what
the job of the same name returns. The test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("ordermill.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("ordermill.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
