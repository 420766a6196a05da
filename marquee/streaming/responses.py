"""Incremental updates to the listing, details and offers from web API responses.

Each table tracks the source response of its rows, so an older response never overwrites them.
Streamed details and offers are appended and merged on read, superseding a title's stored rows.
"""

from pyspark.sql import DataFrame

from marquee.functions.sql import to_column_map
from marquee.language.resolution import (
    DETAIL_TEXTS,
    resolve_translations,
    reuse_translations,
)
from marquee.operators.lookups import KeyFilter, salted_join
from marquee.plans.catalog.titles import get_latest_details
from marquee.plans.details.flatten import (
    flatten_details,
    flatten_offers,
    with_collection_names,
)
from marquee.plans.ingest.pages import IS_LISTING_PAGE, PAGE_KEY, parse_listing_records
from marquee.plans.run import Run
from marquee.sources.partitions import collect_partitions, partition_predicate
from marquee.sources.responses import filter_valid_responses, get_latest_responses
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    DETAILS,
    LISTING,
    OFFERS,
    PARTITION,
    REFERENCE_NAMES,
    TableSpec,
    declare_table,
)
from marquee.sources.warehouse import Warehouse
from marquee.streaming.runner import process_available_batches
from marquee.streaming.versions import VersionedTable

_VERSION_COLUMN_TYPES = {"fetched_at": "TIMESTAMP_NTZ", "response_id": "BIGINT"}
_OFFER_SET_COLUMN_TYPES = {
    "media_type": "STRING",
    "id": "BIGINT",
    "offers": "ARRAY<STRUCT<provider_type STRING, provider_id BIGINT, provider_name STRING>>",
}

LATEST_PAGES = declare_table(
    "live/listing_pages",
    "media_type, year, page INT, fetched_at TIMESTAMP_NTZ, page_id BIGINT, body",
    PARTITION,
)
LIVE_LISTING = TableSpec(
    "live/discover_titles", {**LISTING.types, "page": "INT"}, LISTING.partition_by
)
STREAMED_DETAILS = VersionedTable(
    TableSpec(
        "live/title_details",
        {**DETAILS.types, **_VERSION_COLUMN_TYPES},
        DETAILS.partition_by,
    ),
    TITLE_KEY_ID_FIRST,
    list(_VERSION_COLUMN_TYPES),
)
STREAMED_OFFERS = VersionedTable(
    TableSpec(
        "live/offer_sets",
        _OFFER_SET_COLUMN_TYPES | _VERSION_COLUMN_TYPES,
        ("media_type",),
    ),
    TITLE_KEY_ID_FIRST,
    list(_VERSION_COLUMN_TYPES),
)


def follow_listing(run: Run, pages: DataFrame) -> None:
    """Upsert each page's latest body and rebuild the listing partitions affected by each batch.

    Raw pages are retained because a refetched page may drop a title that a later page still lists.
    """
    pages_table = run.warehouse.table(LATEST_PAGES)
    listing_table = run.warehouse.table(LIVE_LISTING)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_partitions = collect_partitions(batch_df)
        if affected_partitions:
            all_pages_df = (
                pages_table.read()
                .filter(partition_predicate(affected_partitions))
                .unionByName(batch_df)
            )
            pages_table.replace_partitions(
                get_latest_responses(all_pages_df, PAGE_KEY, arrival="page_id")
            )
            records_df = parse_listing_records(
                pages_table.read().filter(partition_predicate(affected_partitions))
            )
            listing_table.replace_partitions(records_df, scope=affected_partitions)

    valid_pages_df = filter_valid_responses(pages.filter(IS_LISTING_PAGE)).selectExpr(
        *LATEST_PAGES.columns
    )
    process_available_batches(run.warehouse, "listing", valid_pages_df, process_batch)


def store_details(run: Run, responses: DataFrame) -> None:
    """Flatten, translate and append the latest dated response for each title in ``responses``."""
    fetched_titles = KeyFilter(
        get_latest_responses(flatten_details(responses, dated_only=True)),
        TITLE_KEY_ID_FIRST,
    )
    stored_df = fetched_titles.narrow(run.warehouse.read(DETAILS), ["row_id"])
    df = reuse_translations(
        fetched_titles.rows, stored_df, TITLE_KEY_ID_FIRST, DETAIL_TEXTS
    )
    df = resolve_translations(df, DETAIL_TEXTS, *run.services(PARTITION, "id"))
    df = with_collection_names(df, run.inputs.stored(REFERENCE_NAMES))
    df = df.withColumns(to_column_map(processed_date="date(fetched_at)"))
    STREAMED_DETAILS.append(run.warehouse, df)


def store_offers(run: Run, responses: DataFrame) -> None:
    """Append each title's latest offer set in ``responses``. An empty set deletes its offers."""
    STREAMED_OFFERS.append(
        run.warehouse, get_latest_responses(flatten_offers(responses))
    )


def follow_details(run: Run, responses: DataFrame) -> None:
    """Ingest a stream of detail responses to keep :func:`live_details` up to date."""
    process_available_batches(
        run.warehouse,
        "details",
        responses,
        lambda batch_df, _: store_details(run, batch_df),
    )


def follow_offers(run: Run, responses: DataFrame) -> None:
    """Ingest a stream of offer responses to keep :func:`live_offers` up to date."""
    process_available_batches(
        run.warehouse,
        "offers",
        responses,
        lambda batch_df, _: store_offers(run, batch_df),
    )


def live_details(warehouse: Warehouse, only: KeyFilter | None = None) -> DataFrame:
    """Return each title's latest streamed row, falling back to its latest stored row.

    If ``only`` is given, the result is limited to those titles.
    """
    stored_df = warehouse.read(DETAILS)
    latest_stored_df = get_latest_details(
        only.narrow(stored_df, ["row_id"]) if only else stored_df
    )
    streamed_df = STREAMED_DETAILS.current(warehouse, only)
    return get_latest_responses(
        streamed_df.unionByName(latest_stored_df, allowMissingColumns=True)
    )


def live_offers(warehouse: Warehouse, only: KeyFilter | None = None) -> DataFrame:
    """Return each title's latest streamed offers, falling back to all of its stored offers.

    If ``only`` is given, the result is limited to those titles. Responses have no year, so the
    year of a streamed offer is derived from ``fetched_at``.
    """
    salt_columns = ["provider_id", "provider_type", "year", "updated_date"]
    stored_df = warehouse.read(OFFERS)
    offer_sets_df = STREAMED_OFFERS.current(warehouse, only)
    if only:
        stored_df = only.narrow(stored_df, salt_columns)
    unchanged_df = salted_join(
        stored_df,
        offer_sets_df.select(TITLE_KEY_ID_FIRST),
        TITLE_KEY_ID_FIRST,
        salt_columns,
        "left_anti",
    )
    date_columns = to_column_map(
        updated_date="date(fetched_at)", year="string(year(fetched_at))"
    )
    streamed_df = offer_sets_df.selectExpr(
        "* EXCEPT (offers)", "inline(offers)"
    ).withColumns(date_columns)
    return unchanged_df.unionByName(streamed_df, allowMissingColumns=True)
