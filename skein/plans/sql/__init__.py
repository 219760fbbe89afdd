"""Reference SQL for the named jobs, one file per job, run by DuckDB over the same tables.

Each file states what its job returns in plain SQL; the tests compare every
job with its file.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
