"""Reference SQL definitions of the job results, in DuckDB's dialect, used to verify the Spark plans.

Each definition is stored next to its job as ``<name>.sql`` and reads the source tables by name. It
favours clarity over performance. A ``-- uses: a, b`` line declares dependencies on other definitions.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_definition(name: str) -> bool:
    """Return whether the named job has a reference SQL definition."""
    return name in _SQL_FILES


def get_definition_steps(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, keyed by name in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    steps: dict[str, str] = {}
    for dependency in re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
    ):
        steps |= get_definition_steps(dependency)
    return steps | {name: sql}


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with one CTE per step."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in get_definition_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
