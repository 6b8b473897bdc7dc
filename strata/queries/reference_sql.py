"""Reference SQL for the queries, one ``sql/<query>.sql`` file each.

Each statement computes a query's result directly from the landing tables, read
as views named after them (``movies``, ``ratings``, ...), in plain analytic SQL
(DuckDB dialect). Tests run it beside the Spark job and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("strata.queries").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have a reference SQL statement."""
    folder = resources.files("strata.queries").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
