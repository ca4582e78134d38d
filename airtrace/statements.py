"""Reference SQL statements for validating query results with DuckDB.

Each package keeps the statements for its queries in its `sql` directory. A `${name}` placeholder
expands to the statement of that name, as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statement(name: str) -> str:
    """Return the named SQL statement with all includes expanded recursively."""
    sql = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"({load_statement(match[1])})", sql)


def list_statement_names() -> list[str]:
    return sorted(_files())


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
