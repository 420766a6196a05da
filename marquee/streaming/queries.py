"""Run each streaming job on an input directory in an isolated warehouse and return its result."""

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.catalog.unify import REFRESHED_COLUMNS
from marquee.plans.details.flatten import OFFER_COLUMNS
from marquee.plans.run import Run
from marquee.sources import schemas
from marquee.sources.schemas import TITLE_KEY_ID_FIRST, LISTING_KEY, TITLE_KEY
from marquee.streaming import catalog, counters, requests, responses


def stream_discover_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the typed listing as pages arrive. A refetched page replaces its earlier version."""
    run = Run.isolated(spark, data_dir)
    responses.follow_listing(run, run.inputs.stream(schemas.LISTING_PAGES))
    listing_df = run.warehouse.read(responses.LIVE_LISTING)
    return listing_df.selectExpr(
        *LISTING_KEY, "page", "title", "popularity", "vote_count"
    )


def stream_details_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert details as responses arrive. An older response never overwrites a newer one."""
    run = Run.isolated(spark, data_dir)
    responses.follow_details(run, run.inputs.stream(schemas.DETAIL_RESPONSES))
    return responses.live_details(run.warehouse).selectExpr(
        *TITLE_KEY, "year", "processed_date", "status", "overview_en", "response_id"
    )


def stream_offers_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each title's full set of offers as responses arrive, including deletions."""
    run = Run.isolated(spark, data_dir)
    responses.follow_offers(run, run.inputs.stream(schemas.OFFER_RESPONSES))
    offers_df = responses.live_offers(run.warehouse)
    return offers_df.selectExpr(
        *TITLE_KEY, *OFFER_COLUMNS, "updated_date", "response_id"
    )


def stream_served_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the serving catalog as responses arrive, and add each title's latest response ids."""
    run = Run.isolated(spark, data_dir)
    source_specs = (schemas.DETAIL_RESPONSES, schemas.OFFER_RESPONSES)
    catalog.follow_catalog(run, *map(run.inputs.stream, source_specs))
    titles_df = catalog.read_live_catalog(run.warehouse)
    tables_by_id_column = {
        "detail_response_id": responses.STREAMED_DETAILS,
        "offer_response_id": responses.STREAMED_OFFERS,
    }
    for id_column, table in tables_by_id_column.items():
        response_ids_df = table.current(run.warehouse).selectExpr(
            *TITLE_KEY, f"response_id AS {id_column}"
        )
        titles_df = titles_df.join(response_ids_df, TITLE_KEY_ID_FIRST, "left")
    return titles_df.select(*TITLE_KEY, *REFRESHED_COLUMNS, *tables_by_id_column)


def stream_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct changed titles per week as pages arrive, split by whether they are listed."""
    run = Run.isolated(spark, data_dir)
    counters.follow_weekly_changes(run, run.inputs.stream(schemas.LISTING_PAGES))
    return run.warehouse.read(counters.WEEKLY_CHANGES)


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the data quality metrics for each offers partition as rows arrive."""
    run = Run.isolated(spark, data_dir)
    counters.follow_offer_metrics(run, run.inputs.stream(schemas.OFFERS))
    return run.warehouse.read(counters.OFFER_METRICS)


def stream_rate_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's admitted and refused request counts from the request log stream."""
    run = Run.isolated(spark, data_dir)
    requests.follow_rate_limits(run, run.inputs.stream(schemas.APP_REQUESTS))
    return requests.CLIENT_TOTALS.current(run.warehouse).drop("batch")
