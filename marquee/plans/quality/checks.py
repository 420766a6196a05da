"""Data quality job. A failed rule is recorded and produces a notice, but never fails the job."""

from collections.abc import Iterable, Mapping
from datetime import UTC

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map, literal, named, is_in, record
from marquee.operators.execution import run_concurrently, union_all
from marquee.operators.rules import Rule, compile_rule, evaluate_rules
from marquee.plans.quality.rule_sets import RULE_SETS
from marquee.plans.run import Run
from marquee.sources.inputs import STORED_TABLES, TableSource
from marquee.sources.partitions import media_year_predicate
from marquee.sources.parts import (
    LOGICAL_TABLES,
    logical_table_name_sql,
    get_logical_tables,
    short_table_name,
)
from marquee.sources.schemas import PARTITION, QUALITY_RESULTS, TableSpec, declare_table
from marquee.sources.scratch import materialize
from marquee.sources.tables import create_empty_df

NO_YEAR = "sem_ano"
LOCAL_ZONE = "America/Sao_Paulo"
WHOLE_TABLE = "true"

RESULT_COLUMNS = [
    "source_table",
    "year",
    "rule",
    "category",
    "outcome",
    "row_count",
    "violations",
    "failure_reason",
]
NOTICES = declare_table(
    "notices",
    """source_table, year, failed_count BIGINT, failed_rules ARRAY<STRING>, subject, processed_at,
    message""",
    ["source_table"],
)
_NOTICE_TEMPLATE = """Ambiente %s, banco %s
Tabela %s, ano %s, verificada em %s
Regras com falha: %d
- %s"""


def evaluate_table(df: DataFrame, table: TableSpec) -> DataFrame:
    """Evaluate a table's rules, either per media type and year or over the whole table.

    An empty input produces no results.
    """
    logical_tables = get_logical_tables(table)
    rule_texts = dict.fromkeys(
        text for name in logical_tables for text in RULE_SETS[name]
    )
    rules = [compile_rule(text, df.schema) for text in rule_texts]
    rule_predicates = [
        f"{logical_table.predicate} AND {is_in('rule', RULE_SETS[name])}"
        for name, logical_table in logical_tables.items()
        if logical_table.media_type
    ]
    if rule_predicates:
        results = evaluate_rules(df, rules, PARTITION).filter(
            " OR ".join(rule_predicates)
        )
    else:
        table_results = evaluate_rules(df, rules).filter("row_count > 0")
        results = table_results.withColumns(to_column_map(year=literal(NO_YEAR)))
    return results.withColumns(
        to_column_map(source_table=logical_table_name_sql(table))
    ).selectExpr(*RESULT_COLUMNS)


def check_tables(run: Run, predicates: Mapping[TableSpec, str]) -> DataFrame:
    """Check the partitions matching each table's predicate, then write and return the results.

    Results overwrite earlier ones for the same table and year. One notice is appended to the
    warehouse for each table and year with a failed rule.
    """
    if not predicates:
        return create_empty_df(run.spark, QUALITY_RESULTS)
    results = union_all(
        evaluate_table(run.warehouse.read(table).filter(predicate), table)
        for table, predicate in predicates.items()
    )
    results = materialize(with_run_metadata(results, run))
    run_concurrently(
        run.spark,
        lambda: run.warehouse.table(QUALITY_RESULTS).replace_partitions(results),
        lambda: write_failure_notices(run, results),
    )
    return results


def check_table(
    run: Run, table_name: str, years: Iterable[int | str] | None = None
) -> DataFrame:
    """Run the quality checks for one table, optionally restricted to ``years``.

    Accepts a short name (``details_tv``) or a full name (``tb_catalog_details_tv_prod``).
    """
    name = short_table_name(table_name, run.environment)
    if name not in RULE_SETS:
        raise KeyError(
            f"no quality rules for table {table_name}; known: {', '.join(RULE_SETS)}"
        )
    logical_table = LOGICAL_TABLES[name]
    predicate = (
        media_year_predicate([logical_table.media_type], years)
        if logical_table.media_type
        else WHOLE_TABLE
    )
    return check_tables(run, {logical_table.table: predicate})


def with_run_metadata(results: DataFrame, run: Run) -> DataFrame:
    """Add the metrics as JSON, the source database and the run's local start time."""
    metrics = record(
        row_count="row_count",
        violations="violations",
        compliance="1 - violations / row_count",
    )
    started_at_utc = (
        f"TIMESTAMP_NTZ '{run.started_at.astimezone(UTC):%Y-%m-%d %H:%M:%S}'"
    )
    return results.withColumns(
        to_column_map(
            evaluated_metrics=f"to_json({metrics})",
            datetime_process=f"convert_timezone('UTC', '{LOCAL_ZONE}', {started_at_utc})",
            source_database=literal(run.database),
        )
    )


def write_failure_notices(run: Run, results: DataFrame) -> DataFrame:
    """Write and return one notice per table and year with a failed rule. Notices are not sent."""
    label_expr = "concat('[', category, '] ', rule)"
    failure = record(
        rule="rule",
        label=label_expr,
        line=f"concat({label_expr}, ': ', failure_reason)",
    )
    processed_at = "date_format(datetime_process, 'dd/MM/yyyy HH:mm:ss')"
    notices = (
        results.filter("outcome = 'Failed'")
        .groupBy("source_table", "year", "source_database", "datetime_process")
        .agg(
            *columns(
                failed_count="count(*)", failures=f"sort_array(collect_list({failure}))"
            )
        )
        .selectExpr(
            "source_table",
            "year",
            "failed_count",
            *named(
                failed_rules="failures.label",
                subject=literal(f"[{run.environment.upper()}] DQ Métrica Falha"),
                processed_at=processed_at,
                message=f"""format_string({literal(_NOTICE_TEMPLATE)}, {literal(run.environment)},
                    source_database, source_table, year, {processed_at}, failed_count,
                    array_join(failures.line, '\\n- '))""",
            ),
        )
    )
    run.warehouse.write_json(NOTICES, notices, append=True)
    return notices


def evaluate_rule_texts(
    tables: TableSource, rules_by_table: Mapping[str, Iterable[str] | None]
) -> DataFrame:
    """Deduplicate the given rule strings and evaluate them against whole tables.

    A rule with unrecognized syntax or an unknown column or table gets the outcome 'Error' and does
    not affect the other rules.
    """
    specs_by_name = {table.name: table for table in STORED_TABLES}
    results = [
        create_empty_df(tables.spark, QUALITY_RESULTS)
        .selectExpr(*RESULT_COLUMNS)
        .drop("year")
    ]
    for name, rule_texts in rules_by_table.items():
        distinct_texts = dict.fromkeys(rule_texts or ())
        if name in specs_by_name:
            df = tables.read(specs_by_name[name])
            rules = [compile_rule(text, df.schema) for text in distinct_texts]
        else:
            df = tables.spark.range(0)
            rules = [
                Rule(text, fault="there is no such table") for text in distinct_texts
            ]
        if rules:
            table_results = evaluate_rules(df, rules)
            results.append(
                table_results.withColumns(to_column_map(source_table=literal(name)))
            )
    return union_all(results)
