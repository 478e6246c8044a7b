"""Reference DuckDB SQL for each exact query, used to test the Spark implementations.

The files are in each package's ``sql`` directory. They favor clarity over scalability, so they use joins
and ranking that the Spark code has to avoid. A file declares its dependencies with a ``-- uses: a, b``
line, or inlines a definition with ``${a}`` to run it against tables that the file defines itself.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load a definition as a self-contained statement. Its input tables must be registered under their names."""
    return assemble_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def assemble_sql(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs and expand its placeholders."""
    ctes: dict[str, str] = {}

    def expand(text: str) -> str:
        for name in (
            name.strip()
            for line in _USES_PATTERN.findall(text)
            for name in line.split(",")
        ):
            if name not in ctes:
                ctes[name] = expand(_find_sql_files()[name].read_text(encoding="utf-8"))
        return _PLACEHOLDER_PATTERN.sub(lambda match: load_definition(match[1]), text)

    body = expand(sql)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text}\n)" for name, text in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)" if ctes else body
