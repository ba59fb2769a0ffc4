"""Unoptimized DuckDB reference SQL that defines the expected result of each query.

``sql/<name>.sql`` is a single SELECT over the input tables. Its ``-- uses:`` line declares the
files it depends on as tables; "a as b" substitutes file a for table b in the dependencies listed
after it. The tests compare every query with its reference SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def exists(name: str) -> bool:
    """Return whether the query has reference SQL. Approximations and most ML models have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def sql(name: str) -> str:
    """Return the query's reference SQL as one statement that depends only on the input tables."""
    ctes: dict[str, str] = {}
    _add_step(ctes, name, name)
    body = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{text})" for cte_name, text in ctes.items()
    )
    return f"WITH {body}\nSELECT * FROM {name}"


def _add_step(ctes: dict[str, str], file_stem: str, cte_name: str) -> None:
    """Add a SQL file as a CTE after its dependencies, unless ``cte_name`` is already defined."""
    if cte_name not in ctes:
        text = (_SQL_FOLDER / f"{file_stem}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for entry in line.split(", "):
                dependency, _, alias = entry.partition(" as ")
                _add_step(ctes, dependency, alias or dependency)
        ctes[cte_name] = text
