"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the result it computes and reads the stored topics as
views named after their tables. Tests run it next to the Spark job and compare
the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
