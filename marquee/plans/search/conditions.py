"""Compile screened filters into Spark SQL predicates restricted to a single table.

Filters are written in standard SQL, and Spark parses and type-checks them. This module only
converts quoting to the Spark dialect and blocks the unsafe constructs that the dialect adds.
"""

import re
from collections.abc import Callable, Sequence
from itertools import accumulate, batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType

from marquee.functions.sql import literal, named
from marquee.operators.execution import map_concurrently

SPARK_ERRORS = (PySparkException, Py4JJavaError)

_FILTERS_PER_THREAD = 32

_STRING_LITERAL_OR_COMMENT = re.compile(
    r"('(?:[^']|'')*')|--[^\r\n]*|/\*.*?\*/", re.DOTALL
)
_QUOTED_NAME = re.compile(r'"(\w+)"')
_ENDS_WITH_LIKE = re.compile(r"(?i)\bi?like\s*\Z")
_STARTS_WITH_ESCAPE = re.compile(r"(?i)\s*escape\b")
_CONTAINS = re.compile(r"(?i)\bcontains\s*\(\s*(\w+)\s*,")
_LOWER = re.compile(r"(?i)\blower\s*\(\s*(\w+)\s*\)")

# Matches JVM reflection calls, dynamic identifiers, internal helper columns, subqueries without
# SELECT, and stray quote characters.
_FORBIDDEN_SQL = re.compile(
    r"(?i)\b(?:reflect|try_reflect|java_method|identifier|_lower_\w+|table|values)\b"
    r"""|[()]\s*from\b|['"`$]"""
)


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting the query plan or stack trace."""
    return str(error).strip().partition("\n")[0]


class InvalidFilter(ValueError):
    """Raised when a filter is not a valid, permitted predicate on the table."""


class FilterCompiler:
    """Compiles filter strings into predicates on ``rows``.

    ``rows`` is the table plus a lowercase copy of each string column. Predicates reference the
    copies, so each value is lowercased once even with hundreds of filters. Unused copies are
    pruned and cost nothing.
    """

    def __init__(self, table: DataFrame):
        def get_columns_of_type(data_type: type[DataType]) -> set[str]:
            return {
                field.name
                for field in table.schema
                if isinstance(field.dataType, data_type)
            }

        self._texts = get_columns_of_type(StringType)
        self._arrays = get_columns_of_type(ArrayType)
        lowercase_columns = {
            f"_lower_{name}": f"lower({name})" for name in sorted(self._texts)
        }
        self.rows = table.selectExpr("*", *named(**lowercase_columns))
        self._blank = table.sparkSession.createDataFrame([], self.rows.schema)

    def of(self, filter_text: str) -> str:
        """Return the filter as a parenthesized Spark SQL predicate. Validation reads no rows."""
        condition = f"({_to_spark_dialect(filter_text, self._rewritten)})"
        try:
            self._blank.filter(condition)
        except SPARK_ERRORS as error:
            raise InvalidFilter(summarize_error(error)) from None
        return condition

    def of_all(
        self, filter_texts: Sequence[str]
    ) -> tuple[dict[str, str], dict[str, str]]:
        """Return predicates for valid filters and errors for invalid ones, keyed by filter text."""
        conditions, errors = {}, {}

        def compile_batch(batch: Sequence[str]) -> None:
            for text in batch:
                try:
                    conditions[text] = self.of(text)
                except InvalidFilter as error:
                    errors[text] = str(error)

        map_concurrently(
            self.rows.sparkSession,
            compile_batch,
            batched(filter_texts, _FILTERS_PER_THREAD),
        )
        return conditions, errors

    def _rewritten(self, fragment: str) -> str:
        def rewrite_contains(call: re.Match) -> str:
            return (
                f"array_contains({call[1]},"
                if call[1].lower() in self._arrays
                else call[0]
            )

        def rewrite_lower(call: re.Match) -> str:
            return f" _lower_{call[1]} " if call[1].lower() in self._texts else call[0]

        return _LOWER.sub(rewrite_lower, _CONTAINS.sub(rewrite_contains, fragment))


def _to_spark_dialect(filter_text: str, rewrite: Callable[[str], str]) -> str:
    parts = _STRING_LITERAL_OR_COMMENT.split(filter_text)
    fragments, string_literals = parts[::2], parts[1::2]
    unquoted_sql = _QUOTED_NAME.sub(r" \1 ", " ".join(fragments))
    if forbidden_match := _FORBIDDEN_SQL.search(unquoted_sql):
        raise InvalidFilter(
            f"{forbidden_match[0]} is not allowed outside a quoted text"
        )
    depths = list(
        accumulate(
            (character == "(") - (character == ")") for character in unquoted_sql
        )
    )
    if depths and (min(depths) < 0 or depths[-1]):
        raise InvalidFilter("the parentheses do not match")

    fragments = [rewrite(_QUOTED_NAME.sub(r"`\1`", fragment)) for fragment in fragments]
    result = [fragments[0]]
    for before, string_literal, after in zip(fragments, string_literals, fragments[1:]):
        if string_literal is not None:
            value = string_literal[1:-1].replace("''", "'")
            if _ENDS_WITH_LIKE.search(before) and not _STARTS_WITH_ESCAPE.match(after):
                value = value.replace("\\", "\\\\")
            result.append(literal(value))
        result.append(after)
    return " ".join(result)
