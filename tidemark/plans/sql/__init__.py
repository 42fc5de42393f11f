"""DuckDB statements of what the jobs return, used as independent reference answers in tests.

Each ``<job>.sql`` file states the result of the job of the same name over the
stored tables registered as views under their table names. Decimal ratios and
means are written with exact 128-bit integer arithmetic, because DuckDB
divides decimals in floating point.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference statement of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
