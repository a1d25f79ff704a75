"""Reference SQL (DuckDB dialect) stating what a job returns, used to test the Spark jobs.

Each `<job>.sql` reads the tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files(__package__).joinpath(f"{job}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
