"""Dataset pipelines and analyses, one module per source family.

Each public query function takes ``(spark, root)`` where ``root`` is the
folder holding the raw tables, and returns a lazy ``DataFrame``. Reference SQL
for checking a query lives in ``sql/<query>.sql`` beside the modules and runs
in DuckDB over the same raw tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL that states what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
