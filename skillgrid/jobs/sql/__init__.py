"""DuckDB SQL stating what some jobs return, used to test them.

Each `<job name>.sql` file reads the stored tables registered as views under
their own names (employees, tasks, ...).
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Every SQL statement in this folder, keyed by job name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
