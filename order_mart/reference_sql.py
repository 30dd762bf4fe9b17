"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside a job's module computes that job's result in
plain SQL (DuckDB dialect) over the input tables registered under their own
names, with the default parameters. The tests compare every job with its
file; working-day durations there come from counting calendar rows, not from
the closed form the jobs use.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "plans", Path(__file__).parent / "streaming")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL text of job ``name``."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no reference SQL for {name}")
