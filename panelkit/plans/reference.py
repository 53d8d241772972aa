"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the Spark plan of that
name, written the direct way (join first, then windows over the joined rows)
over tables registered under their own names.  Tests run it on DuckDB and
compare the rows, so the Spark plans can be restructured for scale while the
SQL keeps stating what the answer is.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of a query."""
    return resources.files("panelkit.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("panelkit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
