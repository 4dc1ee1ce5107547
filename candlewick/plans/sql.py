"""Load the DuckDB SQL statements stored alongside the query modules.

Each ``.sql`` file is one SELECT over the market tables. A ``-- uses: a, b`` line declares
dependencies on other files, whose results can then be referenced as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _find_sql_files()


def duckdb_sql(name: str) -> str:
    """Build the named statement, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql_text = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql_text, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql_text})"

    add_cte(name)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
