"""Reference SQL statements kept beside the jobs they describe.

Each ``<name>.sql`` file in this folder states in plain SQL (DuckDB dialect, over
the landed tables registered as views under their names) what job ``<name>``
returns. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("cambista.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("cambista.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
