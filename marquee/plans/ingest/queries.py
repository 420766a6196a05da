"""Queries that run ingestion jobs on an input directory in an isolated warehouse."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.sql import literal
from marquee.operators.execution import union_all
from marquee.operators.merging import assign_row_ids
from marquee.plans.ingest import landing, listing, pages
from marquee.plans.ingest.references import ingest_references
from marquee.plans.run import DEFAULT_RUN_DATE, Run
from marquee.sources import schemas
from marquee.sources.partitions import partition_predicate
from marquee.sources.schemas import LISTING_KEY, LISTING, LISTING_PAGES, TableSpec
from marquee.sources.tables import create_empty_df


def land_discover_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each listing page as a raw JSON file, and count saved and failed pages per year."""
    run = Run.isolated(spark, data_dir)
    return landing.land_pages(run.warehouse, run.inputs.read(LISTING_PAGES))


def ingest_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fetched listing pages into a new typed, deduplicated, language-tagged table."""
    run = Run.isolated(spark, data_dir, inherit=False)
    listing.ingest_listing(run)
    return run.warehouse.read(LISTING).drop("row_id")


def replay_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pages, then rebuild the typed listing using only the raw files."""
    run = Run.isolated(spark, data_dir, inherit=False)
    landing.land_pages(run.warehouse, run.inputs.read(LISTING_PAGES))
    listing.ingest_listing(run, pages=landing.landed_pages(run.warehouse))
    return run.warehouse.read(LISTING).drop("row_id")


def replace_discover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the partitioned listing table, then overwrite only partitions with incoming records."""
    run = Run.isolated(spark, data_dir, inherit=False)
    table = run.warehouse.table(LISTING)
    existing_df = run.inputs.read(LISTING)
    table.overwrite(existing_df)
    records = pages.parse_listing_records(
        pages.get_latest_listing_pages(run.inputs.read(LISTING_PAGES))
    )
    replaced_partitions = table.replace_partitions(assign_row_ids(records, existing_df))
    origin_expr = (
        f"if({partition_predicate(replaced_partitions)}, 'new', 'stored') AS origin"
    )
    return table.read().selectExpr(
        *LISTING_KEY, "title", "popularity", "vote_count", origin_expr
    )


def ingest_now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load this week's cinema snapshot as one row per film, with its page's screening dates."""
    run = Run.isolated(spark, data_dir, inherit=False)
    listing.ingest_cinema_snapshot(run)
    return run.warehouse.read(schemas.NOW_PLAYING)


def _reload_and_read(
    run: Run, tag_col: str, tables: Mapping[str, TableSpec]
) -> DataFrame:
    """Reload reference tables and union the new rows, with their ``tables`` key in ``tag_col``."""
    written_tables = ingest_references(run, list(tables.values()))

    def read_new_rows(table: TableSpec) -> DataFrame:
        return (
            run.warehouse.read(table)
            if table in written_tables
            else create_empty_df(run.spark, table)
        )

    return union_all(
        read_new_rows(table).selectExpr(f"{literal(key)} AS {tag_col}", "*")
        for key, table in tables.items()
    )


def ingest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the film and series genre files into typed tables."""
    return _reload_and_read(
        Run.isolated(spark, data_dir), "media_type", schemas.GENRES
    ).drop("code")


def ingest_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the language and country lists, translating only names with no Portuguese version."""
    tables = {"language": schemas.LANGUAGES, "country": schemas.COUNTRIES}
    return _reload_and_read(Run.isolated(spark, data_dir), "kind", tables).drop(
        "row_id"
    )


def ingest_provider_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load providers with their priority in Brazil and a canonical name shared across plans."""
    return _reload_and_read(
        Run.isolated(spark, data_dir), "media_type", schemas.PROVIDERS
    )


def collect_changed_ids(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export and return the distinct titles reported as changed in the week before the run."""
    run = Run.isolated(spark, data_dir, run_date)
    listing.export_changed_titles(run)
    return listing.read_exported_changes(run)
