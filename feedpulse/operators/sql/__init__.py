"""DuckDB SQL stating what some queries return, for tests.

Each ``<query>.sql`` file computes the named query's result with the default
parameters over views named after the tables.  Dates are taken in UTC.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
