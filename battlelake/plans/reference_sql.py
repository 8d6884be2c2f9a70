"""Reference SQL for DuckDB that states what some queries return.

Each query with a reference has a ``<name>.sql`` file beside its plan module.
The SQL reads views named after the staged tables (``battles``, ``cards``,
``battle_lines``) and shares no code with the Spark plans; the test suite runs
both and compares the results.  A line ``-- @include <name>`` pulls in the
common table expressions of ``<name>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL text for ``name`` with its includes expanded."""
    text = resources.files("battlelake.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- @include "):
            out.append(reference_sql(stripped.split()[-1]))
        else:
            out.append(line)
    return "\n".join(out)


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL (includes excluded)."""
    folder = resources.files("battlelake.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
