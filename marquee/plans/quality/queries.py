"""Data quality jobs and reports that run against an input directory."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.execution import union_all
from marquee.operators.rules import compile_rule, find_violating_rows
from marquee.plans.catalog.unify import publish_catalog
from marquee.plans.quality import checks
from marquee.plans.quality.rule_sets import LISTING_RULES
from marquee.plans.run import Run
from marquee.sources.inputs import STORED_TABLES, InputTables
from marquee.sources.schemas import (
    CATALOG,
    DETAILS,
    LISTING_KEY,
    LISTING,
    OFFERS,
    PARTITION,
    TableSpec,
)
from marquee.sources.scratch import materialize


def _check_full_tables(run: Run, *tables: TableSpec) -> DataFrame:
    results = checks.check_tables(run, dict.fromkeys(tables, checks.WHOLE_TABLE))
    return results.selectExpr(*checks.RESULT_COLUMNS)


def quality_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all listing partitions for missing or duplicate ids and out-of-range scores."""
    return _check_full_tables(Run.isolated(spark, data_dir), LISTING)


def quality_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary key, film runtimes and season/episode counts in all details partitions."""
    return _check_full_tables(Run.isolated(spark, data_dir), DETAILS)


def quality_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all offer partitions for missing values, duplicates and unknown provider types."""
    return _check_full_tables(Run.isolated(spark, data_dir), OFFERS)


def quality_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the unpartitioned tables: genres, languages, countries, providers and now playing."""
    unpartitioned = (table for table in STORED_TABLES if not table.partition_by)
    return _check_full_tables(Run.isolated(spark, data_dir), *unpartitioned)


def quality_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog and check the whole published table."""
    run = Run.isolated(spark, data_dir)
    publish_catalog(run.warehouse)
    return _check_full_tables(run, CATALOG)


def quality_rule_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules in ``quality/rules.json``, so new rules need no code changes."""
    inputs = InputTables(spark, data_dir)
    results = checks.evaluate_rule_texts(
        inputs, inputs.setting("quality/rules.json") or {}
    )
    return results.selectExpr(
        "source_table", "rule", "category", "outcome", "violations"
    )


def quality_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a notice for each year of listing, details or offers that fails a rule."""
    run = Run.isolated(spark, data_dir)
    results = union_all(
        checks.evaluate_table(run.inputs.read(table), table)
        for table in (LISTING, DETAILS, OFFERS)
    )
    return checks.write_failure_notices(
        run, materialize(checks.with_run_metadata(results, run))
    )


def quality_violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing rows that violate quality rules, once per violated rule."""
    listing = InputTables(spark, data_dir).read(LISTING)
    rules = [compile_rule(text, listing.schema) for text in LISTING_RULES]
    violations = find_violating_rows(
        listing, rules, PARTITION, ["row_id", *LISTING_KEY]
    )
    return violations.selectExpr("row_id", "rule", *LISTING_KEY)
