"""DuckDB SQL reference queries, used to independently validate the Spark results.

Each ``NAME.sql`` file next to a query defines a relation over the export tables. A
``-- uses: a, b`` line declares dependencies on relations defined in other files.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Map each relation name to a complete SQL statement with its dependencies as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        file.stem: file.read_text("utf-8") for f in folders for file in f.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            *(resolved for dep in direct_deps for resolved in resolve_deps(dep)),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{n} AS (\n{sql_by_name[n]})" for n in dict.fromkeys(resolve_deps(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
