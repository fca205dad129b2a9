"""Reference SQL (DuckDB dialect) defining each query's expected result, over views named after the raw tables.

Each statement is stored in ``<package>/sql/<name>.sql`` next to the query's code, and tests compare the query
against it. A ``-- uses: a, b`` line makes other statements available as tables.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


def find_statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies resolved."""
    return with_dependencies(find_statement_files()[name].read_text())


def with_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    files = find_statement_files()

    def iter_dependencies(body: str) -> Iterator[tuple[str, str]]:
        for name in " ".join(_USES_PATTERN.findall(body)).replace(",", " ").split():
            dependency = files[name].read_text()
            yield from iter_dependencies(dependency)
            yield name, dependency

    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in dict(iter_dependencies(sql)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
