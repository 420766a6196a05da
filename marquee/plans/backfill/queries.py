"""Run backfills from an input directory into an isolated warehouse, reporting one row per unit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.sql import columns, literal, named
from marquee.functions.text import empty_to_null, has_text
from marquee.operators.execution import union_all
from marquee.plans.backfill import changes, history, maintenance
from marquee.plans.catalog.unify import REFRESHED_COLUMNS
from marquee.plans.run import DEFAULT_RUN_DATE, FIRST_YEAR, Run
from marquee.sources.parts import logical_table_name_sql
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    CATALOG,
    COUNTRIES,
    GENRES,
    LANGUAGES,
    LISTING,
    PARTITION,
    PROVIDERS,
    TITLE_KEY,
)
from marquee.sources.tables import create_empty_df

ALL_YEARS = range(FIRST_YEAR, DEFAULT_RUN_DATE.year + 1)
RECENT_YEARS = ALL_YEARS[-11:]

# Each reference table's key column and display name column.
_KEY_AND_NAME_COLUMNS = {
    **dict.fromkeys(GENRES.values(), ("id", "name")),
    **dict.fromkeys([LANGUAGES, COUNTRIES], ("code", "name_pt")),
    **dict.fromkeys(PROVIDERS.values(), ("provider_id", "canonical_name")),
}


def _outcome_expr(done_expr: str) -> str:
    return f"if(state = 'done', {done_expr}, state) AS outcome"


def backfill_discover(
    spark: SparkSession, data_dir: str, years: range = ALL_YEARS
) -> DataFrame:
    """Reload the listing's pending years, and count each partition's rows before and after."""
    run = Run.isolated(spark, data_dir)
    report = history.backfill_listing(run, years).report("media_type", "titles")
    counts_before = (
        run.inputs.stored(LISTING)
        .groupBy(*PARTITION)
        .agg(*columns(rows_before="count(*)"))
    )
    return (
        report.join(counts_before, PARTITION, "left")
        .fillna(0, ["rows_before"])
        .selectExpr(
            *PARTITION,
            _outcome_expr("'loaded'"),
            "rows_before",
            "if(titles > 0, titles, rows_before) AS rows_after",
        )
    )


def backfill_enrichment(
    spark: SparkSession, data_dir: str, years: range = ALL_YEARS
) -> DataFrame:
    """Force-refresh details and refresh stale offers for pending years, and report their counts."""
    count_cols = ("requested", "details_written", "stale_titles", "offers_written")
    progress = history.backfill_details(Run.isolated(spark, data_dir), years)
    return progress.report("media_type", *count_cols).withColumnRenamed(
        "state", "outcome"
    )


def backfill_history(
    spark: SparkSession, data_dir: str, years: range = RECENT_YEARS
) -> DataFrame:
    """Reload and enrich ``years``, and report title counts per stage and unit."""
    progress_by_stage = history.rebuild_history(Run.isolated(spark, data_dir), years)
    count_col_by_stage = {"discover": "titles", "enrichment": "details_written"}
    return union_all(
        progress.report("media_type", count_col_by_stage[stage]).selectExpr(
            *named(stage=literal(stage)),
            *PARTITION,
            *named(outcome="state", titles=count_col_by_stage[stage]),
        )
        for stage, progress in progress_by_stage.items()
    )


def backfill_translations(
    spark: SparkSession, data_dir: str, years: range = ALL_YEARS
) -> DataFrame:
    """Retry missing translations for pending years, and report completed and remaining counts."""
    count_cols = ("row_count", "translated", "still_needed")
    progress = maintenance.retry_translations(Run.isolated(spark, data_dir), years)
    outcome = _outcome_expr("if(row_count > 0, 'written', 'empty')")
    return progress.report("media_type", *count_cols).selectExpr(
        *PARTITION, outcome, *count_cols
    )


def backfill_rename_columns(
    spark: SparkSession, data_dir: str, years: range = ALL_YEARS
) -> DataFrame:
    """Migrate the legacy date columns, then profile the new column in each partition."""
    run = Run.isolated(spark, data_dir)
    report = maintenance.rename_columns(run, years).report(
        "table_name", "old_values", "filled"
    )
    dates = union_all(
        run.warehouse.read(table).selectExpr(
            "year", *named(table_name=logical_table_name_sql(table), day=new_col)
        )
        for table, (_, new_col) in maintenance.RENAMED_COLUMNS.items()
    )
    unit_keys = ["table_name", "year"]
    date_stats = dates.groupBy(*unit_keys).agg(
        *columns(
            row_count="count(*)", still_null="count_if(day IS NULL)", oldest="min(day)"
        )
    )
    outcome = _outcome_expr("if(old_values > 0, 'migrated', 'unchanged')")
    report_with_stats = report.join(date_stats, unit_keys, "left").fillna(
        0, ["row_count", "still_null"]
    )
    return report_with_stats.selectExpr(
        *unit_keys, outcome, "row_count", "filled", "still_null", "oldest"
    )


def backfill_quality(
    spark: SparkSession, data_dir: str, years: range = ALL_YEARS
) -> DataFrame:
    """Run quality checks on listing, details and offers for pending years, and count failures."""
    count_cols = ("row_count", "rule_count", "failed_rules")
    progress = maintenance.recheck_quality(Run.isolated(spark, data_dir), years)
    outcome = _outcome_expr("if(row_count > 0, 'evaluated', 'empty')")
    report = progress.report("source_table", *count_cols)
    return report.selectExpr("source_table", "year", outcome, *count_cols)


def backfill_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the six reference tables, publish the catalog, and count keys and names per table."""
    run = Run.isolated(spark, data_dir)
    written_tables = maintenance.reload_references(run)
    return union_all(
        (
            run.warehouse.read(table)
            if table in written_tables
            else create_empty_df(spark, table)
        ).agg(
            *columns(
                table_name=literal(table.name),
                row_count="count(*)",
                key_count=f"count(DISTINCT {key_col})",
                name_count=f"count(DISTINCT {empty_to_null(name_col)})",
                unnamed_rows=f"count_if(NOT {has_text(name_col)})",
            )
        )
        for table, (key_col, name_col) in _KEY_AND_NAME_COLUMNS.items()
    )


def backfill_changes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backfill last week's changes, and return the rebuilt catalog with each title's outcome."""
    run = Run.isolated(spark, data_dir, run_date)
    titles, failures = changes.catch_up_changes(run)
    if failures:
        raise ExceptionGroup("the catalogue was not rebuilt", list(failures.values()))
    outcomes = titles.selectExpr(
        *TITLE_KEY, "if(year IS NULL, 'missing', 'refreshed') AS outcome"
    )
    return (
        run.warehouse.read(CATALOG)
        .join(outcomes, TITLE_KEY_ID_FIRST, "left")
        .selectExpr(
            *TITLE_KEY, "coalesce(outcome, 'unreported') AS outcome", *REFRESHED_COLUMNS
        )
    )
