"""Queries that run enrichment jobs on an input directory in an isolated warehouse."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.sql import columns, literal, named
from marquee.language.services import FALLBACK_BUDGET
from marquee.operators.execution import union_all
from marquee.operators.merging import null_safe_join
from marquee.plans.details.flatten import OFFER_COLUMNS
from marquee.plans.enrichment import cycles, due, merge
from marquee.plans.enrichment.repair import REPAIR_KEYS, repair
from marquee.plans.ingest.listing import export_changed_titles
from marquee.plans.ingest.pages import get_changed_titles
from marquee.plans.run import DEFAULT_RUN_DATE, Run
from marquee.plans.translation.fields import unpivot_text_fields
from marquee.sources.inputs import InputTables
from marquee.sources.partitions import partition_predicate
from marquee.sources.schemas import (
    LISTING_KEY_ID_FIRST,
    TITLE_KEY_ID_FIRST,
    DETAILS,
    LISTING_KEY,
    LISTING,
    LISTING_PAGES,
    MEDIA_TYPES,
    OFFERS,
    PARTITION,
    TITLE_KEY,
    TableSpec,
)


def details_delta_ids(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    force: bool = False,
) -> DataFrame:
    """Return listed titles with no details refresh this month, with their last refresh date."""
    inputs = InputTables(spark, data_dir)
    return due.find_titles_due_for_details(
        inputs.read(LISTING), inputs.stored(DETAILS), run_date, force
    )


def stale_offer_ids(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return listed titles whose offers are missing, undated or partly older than this month."""
    inputs = InputTables(spark, data_dir)
    return due.find_titles_with_stale_offers(
        inputs.read(LISTING), inputs.stored(OFFERS), run_date
    )


def resolve_changed_ids(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify last week's changed titles as matched, discarded or ambiguous, and write an audit."""
    run = Run.isolated(spark, data_dir, run_date)
    return cycles.audit_changes(
        run, get_changed_titles(run.inputs.read(LISTING_PAGES), run.date)
    )


def enrich_details(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert the details due this month and return all rows, tagged as new or stored."""
    run = Run.isolated(spark, data_dir, run_date)
    upserted_keys = merge.enrich(run).batch.selectExpr(*LISTING_KEY, "'new' AS origin")
    return (
        run.warehouse.read(DETAILS)
        .join(upserted_keys, LISTING_KEY_ID_FIRST, "left")
        .selectExpr(
            *LISTING_KEY,
            "coalesce(origin, 'stored') AS origin",
            "processed_date",
            "status",
            "runtime",
            "number_of_seasons",
            "overview_en",
        )
    )


def enrich_with_fallbacks(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    media_types: Iterable[str] = MEDIA_TYPES,
    years: Iterable[int] | None = None,
    budget: int = FALLBACK_BUDGET,
    paid_first: bool = False,
) -> DataFrame:
    """Upsert due details using a paid fallback translator and report each text field's origin."""
    run = Run.isolated(spark, data_dir, run_date)
    run.use_lexicon_fallback(budget, paid_first)
    return unpivot_text_fields(
        merge.enrich(run, media_types, years).batch,
        TITLE_KEY,
        lambda field: {
            "run_year": "run_year",
            "text_pt": field.target,
            "origin": field.outcome,
            "attempts": field.attempts,
            "remaining": field.trace("remaining"),
            "target_language": field.target_language,
            "needs_translation": field.needs_translation,
        },
    )


def refresh_watch_offers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Replace stale offers and return all rows, tagged as new or stored."""
    run = Run.isolated(spark, data_dir, run_date)
    stale_titles, rewritten_partitions = merge.refresh_offers(run)
    refreshed_keys = stale_titles.filter(
        partition_predicate(rewritten_partitions)
    ).selectExpr(*LISTING_KEY, "'new' AS origin")
    offers = run.warehouse.read(OFFERS).join(
        refreshed_keys, LISTING_KEY_ID_FIRST, "left"
    )
    return offers.selectExpr(
        *LISTING_KEY,
        *OFFER_COLUMNS,
        "updated_date",
        "coalesce(origin, 'stored') AS origin",
    )


def enrichment_cycle(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Enrich all years and return per-partition counts for the listing, details and offers."""
    run = Run.isolated(spark, data_dir, run_date)
    cycles.run_enrichment_cycle(run)
    write_date_exprs = {
        LISTING: "date(NULL)",
        DETAILS: "processed_date",
        OFFERS: "updated_date",
    }
    combined_df = union_all(
        run.warehouse.read(table).selectExpr(
            *LISTING_KEY, *named(table_name=literal(table.name), written_on=date_expr)
        )
        for table, date_expr in write_date_exprs.items()
    )
    return combined_df.groupBy("table_name", *PARTITION).agg(
        *columns(
            row_count="count(*)",
            title_count="count(DISTINCT id)",
            refreshed_rows=f"count_if(written_on = {literal(run.date)})",
        )
    )


def _with_row_counts(
    titles: DataFrame, df: DataFrame, join_keys: list[str], count_col: str
) -> DataFrame:
    counts = df.groupBy(*join_keys).agg(*columns(**{count_col: "count(*)"}))
    return titles.join(counts, join_keys, "left").fillna(0, [count_col])


def changes_cycle(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Refresh listed titles changed last week and count detail and offer rows per title."""
    run = Run.isolated(spark, data_dir, run_date)
    export_changed_titles(run)
    titles = cycles.run_changes_cycle(run)
    titles = _with_row_counts(
        titles, run.warehouse.read(DETAILS), TITLE_KEY_ID_FIRST, "detail_rows"
    )
    titles = _with_row_counts(
        titles, run.warehouse.read(OFFERS), TITLE_KEY_ID_FIRST, "offer_rows"
    )
    outcome_expr = "if(year IS NULL, 'missing', 'refreshed') AS outcome"
    return titles.selectExpr(
        *TITLE_KEY, outcome_expr, "year", "detail_rows", "offer_rows"
    )


def rotation_refresh(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Refresh the next historical year and return its titles with details year and offer count."""
    run = Run.isolated(spark, data_dir, run_date)
    year_predicate, details = cycles.run_rotation(run)
    listed_ids = due.get_listed_ids(run.warehouse.read(LISTING).filter(year_predicate))
    titles = listed_ids.join(
        details.selectExpr(*TITLE_KEY, "year AS details_year"),
        TITLE_KEY_ID_FIRST,
        "left",
    )
    offers = run.warehouse.read(OFFERS).filter(year_predicate)
    titles = _with_row_counts(titles, offers, LISTING_KEY_ID_FIRST, "offer_rows")
    return titles.selectExpr(*TITLE_KEY, "year", "details_year", "offer_rows")


def _repair_and_read(
    spark: SparkSession, data_dir: str, table: TableSpec, *output_cols: str
) -> DataFrame:
    """Deduplicate a whole table and return it with the number of duplicates removed per key."""
    warehouse = Run.isolated(spark, data_dir).warehouse
    removed_counts = repair(warehouse, table)
    deduplicated_df = null_safe_join(
        warehouse.read(table), removed_counts, REPAIR_KEYS[table], "left"
    )
    return deduplicated_df.selectExpr(*output_cols, "coalesce(removed, 0) AS removed")


def repair_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each listing partition, keeping the most popular row per title."""
    return _repair_and_read(
        spark, data_dir, LISTING, "row_id", *LISTING_KEY, "title", "popularity"
    )


def repair_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each details partition, keeping the most recently processed row per title."""
    return _repair_and_read(
        spark, data_dir, DETAILS, "row_id", *LISTING_KEY, "processed_date", "status"
    )


def repair_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest row per offer in each partition, even if its provider was renamed."""
    return _repair_and_read(
        spark, data_dir, OFFERS, *LISTING_KEY, *OFFER_COLUMNS, "updated_date"
    )
