"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file is written in the DuckDB dialect over views
named after the landed tables. Tests run it with DuckDB on the same
tables and compare its rows with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
