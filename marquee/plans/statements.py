"""Load the DuckDB statements, stored next to the queries, that define their expected results."""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_INCLUDE = re.compile(r"@(\w+)")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Read ``<name>.sql``, inlining the file for each ``@other`` reference as a subquery.

    Included SQL resolves names in the enclosing scope, so a statement can override its inputs.
    """
    sql = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
