"""Reference SQL (DuckDB dialect) stating what each report returns.

Each file computes one report straight from the base tables, registered as
views under their table names, with the jobs' default parameters
(reference date 2021-03-15, 30 days for late files). The test suite runs the
Spark job and the SQL over the same tables and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one report."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
