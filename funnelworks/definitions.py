"""Reference SQL definitions (DuckDB dialect) of each report over the raw tables.

The queries favour readability over scalability. They document the metrics, and the tests compare
every report with its reference query. Each query is stored in the ``sql`` directory next to its
report's code and can reference other definitions as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_definitions() -> list[str]:
    """Return the names of the reports and shared subqueries that have a SQL definition."""
    return list(_SQL_FILES)


def get_definition(name: str) -> str:
    """Return a report's SQL definition with its dependencies inlined."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in dependencies:
                definition = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                dependencies[name] = definition

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
