"""SQL statements of what each job returns, for checking the jobs against a second engine.

Each ``{job}.sql`` beside this module states one job's result over the service's tables
(registered as views under their table names), written for DuckDB.  Parameters are fixed
to the values the jobs use by default.  Jobs whose result depends on the run time or on
an approximation are checked by their tests instead.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(job: str) -> str:
    return resources.files(__package__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
