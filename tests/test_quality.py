"""Tests for each data quality rule type and for the quality job's results and reports."""

import json
from datetime import datetime

import pytest

from marquee.operators.rules import compile_rule, evaluate_rules
from marquee.plans.quality import checks, queries
from marquee.plans.statements import load_statement
from marquee.sources.schemas import DETAILS, LISTING, QUALITY_RESULTS
from marquee.sources.scratch import create_literal_df
from tests.support import database, fetch_rows, records, values

ROWS = [(1, "a", [1]), (1, "a", None), (1, None, []), (1, None, []), (-2, "7", [])]
ROWS += [(None, None, [])] * 2


def get_rule_outcomes(spark, rules, rows=ROWS, **options) -> dict:
    df = create_literal_df(spark, rows, "n INT, `odd text` STRING, items ARRAY<INT>")
    results_df = evaluate_rules(
        df, [compile_rule(rule, df.schema, **options) for rule in rules]
    )
    return {
        row["rule"]: (row["outcome"], row["violations"]) for row in records(results_df)
    }


def test_evaluates_every_rule_type(spark):
    expected = {
        'IsComplete "odd text"': ("Failed", 4),
        'IsUnique "n"': ("Failed", 4),
        'Uniqueness "n" "odd text" = 1': ("Failed", 4),
        'ColumnValues "n" >= -1.5': ("Failed", 1),
        'ColumnValues "n" <= 1': ("Passed", 0),
        'ColumnValues "odd text" >= 7': ("Failed", 2),
        'ColumnValues "odd text" in ["A", "7", "it\'s"]': ("Failed", 2),
        "RowCount > 6": ("Passed", 0),
        "RowCount > 7": ("Failed", 0),
    }
    invalid_rules = [
        'IsFresh "n"',
        'IsComplete "N"',
        'ColumnValues "items" >= 0',
        'Uniqueness "n" = 0.5',
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_rules, ("Error", None))
    assert get_rule_outcomes(spark, expected) == expected


def test_nulls_violate_value_rules_when_nulls_fail_is_set(spark):
    rule = 'ColumnValues "n" <= 1'
    assert get_rule_outcomes(spark, [rule], nulls_fail=True) == {rule: ("Failed", 2)}


def test_empty_table_fails_only_row_count_rule(spark):
    expected = {'IsUnique "n"': ("Passed", 0), "RowCount > 0": ("Failed", 0)}
    assert get_rule_outcomes(spark, expected, rows=[]) == expected


def test_job_overwrites_results_per_year_and_writes_notifications(scenario):
    scenario.store(
        DETAILS,
        {"id": 1, "runtime": -1},
        {"id": 2, "year": "2024"},
        {"id": 3, "media_type": "tv"},
    )
    run = scenario.run(environment="dev")
    checks.check_table(run, "tb_catalog_details_movie_dev", years=[2025, 1999])
    assert set(values(run.warehouse.read(QUALITY_RESULTS), "source_table", "year")) == {
        ("details_movie", "2025")
    }
    (notification,) = records(run.warehouse.read_json(checks.NOTICES))
    assert notification["subject"] == "[DEV] DQ Métrica Falha"
    assert notification["failed_rules"] == ['[Validade] ColumnValues "runtime" >= 0']
    expected_parts = [
        "dev",
        "details_movie",
        "2025",
        "15/03/2026 08:00:00",
        '"runtime" >= 0',
        "1 of 1 rows",
    ]
    assert all(part in notification["message"] for part in expected_parts)

    checks.check_table(run, "details_movie")
    results_df = run.warehouse.read(QUALITY_RESULTS)
    assert values(results_df, "year") == ["2024"] * 4 + ["2025"] * 4
    (failed_result,) = records(results_df.filter("outcome = 'Failed'"))
    assert (failed_result["datetime_process"], failed_result["source_database"]) == (
        datetime(2026, 3, 15, 8),
        "catalog",
    )
    assert json.loads(failed_result["evaluated_metrics"]) == {
        "row_count": 1,
        "violations": 1,
        "compliance": 0,
    }


def test_unknown_table_is_an_error(scenario):
    with pytest.raises(KeyError, match="no quality rules"):
        checks.check_table(scenario.run(), "tb_catalog_details_movie_dev")


def test_rule_file_reports_invalid_rules_alongside_valid_ones(spark, scenario):
    scenario.store(LISTING, {"id": 1}, {"id": 1, "year": "2024"})
    rules = {
        "discover_titles": ['IsUnique "id"', 'IsUnique "id"', "IsUnique id"],
        "shelf": ["RowCount > 0"],
    }
    scenario.job_file(
        "quality/rules.json", rules | {"watch_offers": None, "title_details": ["Odd"]}
    )
    assert values(queries.quality_rule_file(spark, scenario.folder)) == [
        ("discover_titles", 'IsUnique "id"', "Unicidade", "Failed", 2),
        ("discover_titles", "IsUnique id", "Unicidade", "Error", None),
        ("shelf", "RowCount > 0", "Integridade", "Error", None),
        ("title_details", "Odd", None, "Error", None),
    ]


def test_rule_file_counts_violations_across_all_partitions(spark, rough_dir):
    (expected,) = fetch_rows(
        database(rough_dir),
        """SELECT
            count(*) - count(processed_date) AS 'IsComplete "processed_date"',
            count(*) FILTER (copies > 1) AS 'IsUnique "imdb_id"',
            count(*) FILTER (runtime > 600) AS 'ColumnValues "runtime" <= 600'
        FROM (SELECT *, count(imdb_id) OVER (PARTITION BY imdb_id) AS copies FROM title_details)""",
    )
    actual = dict(
        values(queries.quality_rule_file(spark, rough_dir), "rule", "violations")
    )
    assert {rule: actual[rule] for rule in expected} == expected


def test_failure_report_lists_failed_rules_per_partition(spark, rough_dir):
    expected = database(rough_dir).sql(
        f"""SELECT source_table, year, count(*), list('[' || category || '] ' || rule ORDER BY rule)
        FROM ({load_statement("yearly_rule_results")}) WHERE outcome = 'Failed' GROUP BY ALL"""
    )
    report_df = queries.quality_failure_report(spark, rough_dir)
    assert values(
        report_df, "source_table", "year", "failed_count", "failed_rules"
    ) == sorted(expected.fetchall())


def test_violating_rows_list_every_violated_rule(spark, scenario):
    scenario.store(
        LISTING,
        {"row_id": 1, "id": 1, "title": "", "vote_average": 10.0},
        {"row_id": 2, "id": 1, "title": "a", "vote_average": 10.5},
        {"row_id": 3, "id": 1, "title": "a", "year": "2024"},
        {"row_id": 4, "title": "a"},
    )
    assert values(
        queries.quality_violating_rows(spark, scenario.folder), "row_id", "rule"
    ) == [
        (1, 'IsUnique "id"'),
        (2, 'ColumnValues "vote_average" <= 10'),
        (2, 'IsUnique "id"'),
        (4, 'IsComplete "id"'),
    ]
