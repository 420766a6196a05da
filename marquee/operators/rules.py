"""Data-quality rules, written as text and evaluated as aggregates.

=================================  ==========================================================
``IsComplete "c"``                 violated by a null
``IsUnique "c"``                   violated by every row with a duplicate key;
``Uniqueness "a" "b" = 1``         comparison is null-safe, and all-null keys are exempt
``ColumnValues "c" >= 0``          violated by a failing non-null value; also supports ``<=``
``ColumnValues "c" in ["a", "b"]``
``RowCount > 0``                   fails unless the row count exceeds the threshold
=================================  ==========================================================
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructType

from marquee.functions.sql import columns, literal, named, is_in, quoted, record
from marquee.operators.execution import union_all
from marquee.operators.lookups import salted_join

# Data-quality dimension for each rule prefix.
CATEGORIES = {
    "IsComplete": "Completude",
    "IsUnique": "Unicidade",
    "Uniqueness": "Unicidade",
    "ColumnValues": "Validade",
    "RowCount": "Integridade",
}

_QUOTED = r'"[^"]*"'
_NUMBER = r"-?[0-9]{1,19}(?:\.[0-9]{1,19})?"
_COMPLETENESS_PATTERN = re.compile(rf"IsComplete\s+{_QUOTED}")
_UNIQUENESS_PATTERN = re.compile(
    rf"IsUnique\s+{_QUOTED}|Uniqueness(?:\s+{_QUOTED})+\s*=\s*1"
)
_BOUND_PATTERN = re.compile(rf"ColumnValues\s+{_QUOTED}\s*([<>]=)\s*({_NUMBER})")
_ALLOWED_VALUES_PATTERN = re.compile(
    rf"ColumnValues\s+{_QUOTED}\s+in\s*\[\s*{_QUOTED}(?:\s*,\s*{_QUOTED})*\s*\]"
)
_ROW_COUNT_PATTERN = re.compile(rf"RowCount\s*>\s*({_NUMBER})")


@dataclass(frozen=True)
class Rule:
    """A compiled rule: its text and either a single check or an error message in ``fault``."""

    text: str | None
    broken_by: str | None = None
    unique_key: tuple[str, ...] = ()
    more_rows_than: str | None = None
    fault: str | None = None

    @property
    def category(self) -> str | None:
        text = self.text or ""
        return next(
            (name for prefix, name in CATEGORIES.items() if text.startswith(prefix)),
            None,
        )

    @property
    def has_key(self) -> str:
        """SQL predicate that is true if at least one unique key column is non-null."""
        return f"({' OR '.join(f'{quoted(name)} IS NOT NULL' for name in self.unique_key)})"


def compile_rule(
    text: str | None, schema: StructType, nulls_fail: bool = False
) -> Rule:
    """Compile a rule against a schema. With ``nulls_fail``, nulls also violate value rules."""
    rule_text = text or ""
    if count_match := _ROW_COUNT_PATTERN.fullmatch(rule_text):
        return Rule(text, more_rows_than=count_match[1])
    bound_match = _BOUND_PATTERN.fullmatch(rule_text)
    unique_match = _UNIQUENESS_PATTERN.fullmatch(rule_text)
    if not (
        bound_match
        or unique_match
        or _COMPLETENESS_PATTERN.fullmatch(rule_text)
        or _ALLOWED_VALUES_PATTERN.fullmatch(rule_text)
    ):
        return Rule(text, fault="the rule has none of the known forms")

    col_name, *extra_args = (
        token.strip('"') for token in re.findall(_QUOTED, rule_text)
    )
    rule_cols = (col_name, *extra_args) if unique_match else (col_name,)
    if missing_cols := [column for column in rule_cols if column not in schema.names]:
        return Rule(text, fault=f"the table has no column {missing_cols[0]}")
    if unique_match:
        return Rule(text, unique_key=rule_cols)
    col_expr = quoted(col_name)
    col_type = schema[col_name].dataType
    if not bound_match and not extra_args:
        return Rule(text, broken_by=f"{col_expr} IS NULL")

    if extra_args:
        predicate = is_in(f"CAST({col_expr} AS STRING)", extra_args)
    elif isinstance(col_type, NumericType):
        predicate = f"{col_expr} {bound_match[1]} {bound_match[2]}"
    elif isinstance(col_type, StringType):
        predicate = f"try_cast({col_expr} AS DOUBLE) {bound_match[1]} {bound_match[2]}"
    else:
        return Rule(text, fault=f"column {col_name} holds no numbers")
    is_invalid = f"({predicate}) IS NOT TRUE"
    return Rule(
        text,
        broken_by=(
            is_invalid if nulls_fail else f"{col_expr} IS NOT NULL AND {is_invalid}"
        ),
    )


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per rule and group. Invalid rules have the outcome 'Error'.

    All groups are evaluated together, with one scan per uniqueness rule; counts for the other rules
    are computed in the first scan. Rows are counted per key before any shuffle.
    """
    count_exprs = {
        f"_{i}": f"count_if({r.broken_by})" for i, r in enumerate(rules) if r.broken_by
    }
    count_exprs["row_count"] = "count(*)"
    uniqueness_rules = {
        f"_{i}": rule for i, rule in enumerate(rules) if rule.unique_key
    }
    metric_cols = [*count_exprs, *uniqueness_rules]

    def aggregate_metrics(keys: Sequence[str], aggregates: dict[str, str]) -> DataFrame:
        grouped = df.groupBy(*map(quoted, dict.fromkeys([*keys, *group_cols]))).agg(
            *columns(**aggregates)
        )
        return grouped.selectExpr(
            *group_cols, *(c if c in aggregates else f"0L AS {c}" for c in metric_cols)
        )

    metric_dfs = []
    for name, rule in uniqueness_rules.items():
        duplicate_exprs = {name: f"if(count(*) > 1 AND {rule.has_key}, count(*), 0)"}
        metric_dfs.append(
            aggregate_metrics(
                rule.unique_key,
                duplicate_exprs if metric_dfs else duplicate_exprs | count_exprs,
            )
        )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in metric_cols}
    totals = (
        union_all(metric_dfs or [aggregate_metrics((), count_exprs)])
        .groupBy(*group_cols)
        .agg(*columns(**sum_exprs))
    )

    result_structs = ", ".join(
        _rule_result_struct(rule, f"_{i}") for i, rule in enumerate(rules)
    )
    return totals.selectExpr(
        *group_cols, "row_count", f"inline(array({result_structs}))"
    ).selectExpr(
        *group_cols,
        "rule",
        "category",
        *named(
            outcome="CASE WHEN faulty THEN 'Error' WHEN failed THEN 'Failed' ELSE 'Passed' END"
        ),
        "row_count",
        "violations",
        *named(failure_reason="if(faulty OR failed, reason, NULL)"),
    )


def _rule_result_struct(rule: Rule, violations: str) -> str:
    if rule.fault:
        violations = "bigint(NULL)"
        failed = "false"
        reason = literal(rule.fault)
    elif rule.more_rows_than:
        violations = "0L"
        failed = f"row_count <= {rule.more_rows_than}"
        reason = "concat('there are only ', row_count, ' rows')"
    else:
        failed = f"{violations} > 0"
        reason = f"concat({violations}, ' of ', row_count, ' rows break the rule')"
    return record(
        rule=f"string({literal(rule.text)})",
        category=f"string({literal(rule.category)})",
        faulty=literal(rule.fault is not None),
        failed=failed,
        violations=violations,
        reason=reason,
    )


def find_violating_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    group_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return each row's ``output_cols`` once for every ``rule`` it violates within its group."""
    check_exprs = [
        f"if({r.broken_by}, {literal(r.text)}, NULL)" for r in rules if r.broken_by
    ]
    violations_expr = (
        f"array_compact(CAST(array({', '.join(check_exprs)}) AS ARRAY<STRING>))"
    )
    violation_dfs = [df.selectExpr(*output_cols, f"explode({violations_expr}) AS rule")]
    for rule in rules:
        if rule.unique_key:
            keys = list(dict.fromkeys([*group_cols, *rule.unique_key]))
            keyed = df.filter(rule.has_key).selectExpr(
                *output_cols, f"struct({', '.join(keys)}) AS _key"
            )
            duplicate_keys = keyed.groupBy("_key").count().filter("count > 1")
            duplicate_rows = salted_join(
                keyed, duplicate_keys, ["_key"], output_cols, "left_semi"
            )
            violation_dfs.append(
                duplicate_rows.selectExpr(*output_cols, f"{literal(rule.text)} AS rule")
            )
    return union_all(violation_dfs)
