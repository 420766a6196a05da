"""Helpers for quoting, aliasing and composing SQL expressions."""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | bool | date | None


def literal(value: Scalar) -> str:
    """Render a Python value as an SQL literal, escaped to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape "${name}" too, because Spark applies variable substitution even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value)


def typed_literal(value: object, sql_type: str) -> str:
    """Render nested lists and dicts as a typed value that Spark constant-folds at planning time."""
    return f"from_json({literal(json.dumps(value))}, {literal(sql_type)})"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an ``ARRAY<STRING>`` literal that keeps its type even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def is_in(value: str, allowed: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``allowed`` is empty."""
    items = ", ".join(map(literal, allowed))
    return f"{value} IN ({items})" if items else "false"


def map_codes_to_labels(
    value: str, labels: Mapping[str, Scalar], default: str | None = None
) -> str:
    """Map codes to labels by exact match; other values become ``default`` if set, or pass through."""
    else_expr = value if default is None else default
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {value} {branches} ELSE {else_expr} END" if labels else else_expr


def record(**fields: str) -> str:
    """Build a struct with the given named fields."""
    return f"struct({', '.join(named(**fields))})"


def bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(expression: str) -> str:
    """Wrap a ``selectExpr`` expression so it is evaluated once per row, at this point in the plan.

    Predicate pushdown inlines a computed column's expression into the filter, duplicating the work.
    Spark does not do this through a generator, so a single-row ``explode`` acts as a barrier.
    """
    return f"explode(array({expression}))"


def named(**expressions: str) -> list[str]:
    """Return aliased SQL expressions for ``selectExpr``."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def columns(**expressions: str) -> list[Column]:
    """Return aliased Columns for ``agg`` and ``groupBy``."""
    return [expr(sql) for sql in named(**expressions)]


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Return a name-to-Column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}
