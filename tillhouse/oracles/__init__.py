"""DuckDB SQL that states what warehouse jobs return, as an independent check.

``_load.sql`` restates a load of the landing folder as common table
expressions (manifest, validation, union of accepted lines, first-wins lake
lines).  Each ``<job>.sql`` file continues that ``WITH`` clause, optionally
with more expressions after a leading comma, and ends in the query whose rows
the job of the same name must return.  The SQL is written from the job's
definition, not from its Spark plan, so comparing the two catches mistakes in
either.  The input tables are expected as views under their own names.
"""

from __future__ import annotations

from importlib import resources

_COMMON = "_load.sql"


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB SQL, for every job that has one."""
    files = resources.files(__name__)
    common = files.joinpath(_COMMON).read_text(encoding="utf-8")
    out = {}
    for entry in files.iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            body = entry.read_text(encoding="utf-8")
            out[entry.name[: -len(".sql")]] = f"WITH\n{common}\n{body}"
    return dict(sorted(out.items()))
