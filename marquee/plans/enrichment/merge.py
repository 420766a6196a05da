"""Merge fetched details and offers into the warehouse tables."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map, literal
from marquee.language.resolution import (
    KEYWORDS,
    OVERVIEW,
    TAGLINE,
    resolve_translations,
    reuse_translations,
)
from marquee.operators.execution import run_concurrently
from marquee.operators.lookups import KeyFilter
from marquee.operators.merging import upsert, replace_rows_by_key
from marquee.plans.details.flatten import (
    get_fetched_details,
    get_fetched_offers,
    with_collection_names,
)
from marquee.plans.enrichment.due import (
    find_titles_due_for_details,
    find_titles_with_stale_offers,
)
from marquee.plans.enrichment.repair import deduplicate_rows
from marquee.plans.run import Run
from marquee.plans.translation.fields import report_untranslated
from marquee.sources import schemas
from marquee.sources.partitions import Partition, media_year_predicate
from marquee.sources.schemas import (
    LISTING_KEY_ID_FIRST,
    TITLE_KEY_ID_FIRST,
    DETAILS,
    LISTING,
    MEDIA_TYPES,
    OFFERS,
)
from marquee.sources.scratch import materialize

_RESPONSE_KEY = ["response_id"]
# Priority order for sending new text to a paid translation service.
_TRANSLATION_PRIORITY = (OVERVIEW, KEYWORDS, TAGLINE)


class MergeResult(NamedTuple):
    """The materialized ``batch`` of a merge and the ``partitions`` it rewrote."""

    batch: DataFrame
    partitions: set[Partition]


def upsert_details(run: Run, titles: DataFrame) -> MergeResult:
    """Flatten, translate and upsert the fetched details for the given titles.

    Titles are partitioned by release or first air year, which may differ from the listing year.
    Titles with no valid response or no date are left unchanged. Fallback services have a budget
    per media type and ``run_year``, the title's minimum ``year`` in ``titles`` if that column exists.
    """
    table = run.warehouse.table(DETAILS)
    run_year_expr = "min(year)" if "year" in titles.columns else "min(string(NULL))"
    key_filter = KeyFilter(
        titles.groupBy(*TITLE_KEY_ID_FIRST).agg(*columns(run_year=run_year_expr)),
        TITLE_KEY_ID_FIRST,
    )
    fetched_details = get_fetched_details(
        key_filter.narrow(run.inputs.read(schemas.DETAIL_RESPONSES), _RESPONSE_KEY)
    )
    batch = fetched_details.filter("year IS NOT NULL").join(
        key_filter.rows, TITLE_KEY_ID_FIRST
    )
    batch = reuse_translations(
        batch,
        key_filter.narrow(table.read(), ["row_id"]),
        TITLE_KEY_ID_FIRST,
        _TRANSLATION_PRIORITY,
    )
    batch = resolve_translations(
        batch, _TRANSLATION_PRIORITY, *run.services(["media_type", "run_year"], "id")
    )
    batch = with_collection_names(batch, run.inputs.read(schemas.REFERENCE_NAMES))
    batch = materialize(
        batch.withColumns(to_column_map(processed_date=literal(run.date)))
    )
    written_partitions, _ = run_concurrently(
        run.spark,
        lambda: upsert(table, batch, TITLE_KEY_ID_FIRST),
        lambda: report_untranslated(run, batch),
    )
    return MergeResult(batch, written_partitions)


def replace_offers(
    run: Run, stale_titles: DataFrame, repaired: bool = False
) -> MergeResult:
    """Replace the stored offers for each given title and year with the latest fetched offers.

    The batch has one row per stale title and year with its ``offers`` array. Set ``repaired`` to
    deduplicate before writing, so a job that then repairs the same partitions writes them only once.
    """
    key_filter = KeyFilter(
        stale_titles.selectExpr(*LISTING_KEY_ID_FIRST), TITLE_KEY_ID_FIRST
    )
    fetched_offers = get_fetched_offers(
        key_filter.narrow(run.inputs.read(schemas.OFFER_RESPONSES), _RESPONSE_KEY)
    )
    titles_with_offers = key_filter.rows.join(
        fetched_offers, TITLE_KEY_ID_FIRST, "left"
    )
    batch = materialize(titles_with_offers.selectExpr(*LISTING_KEY_ID_FIRST, "offers"))
    updated_date_expr = f"{literal(run.date)} AS updated_date"
    new_offers = batch.selectExpr(
        *LISTING_KEY_ID_FIRST, "inline(offers)", updated_date_expr
    )
    table = run.warehouse.table(OFFERS)
    merged_offers = replace_rows_by_key(
        table, new_offers, batch.selectExpr(*LISTING_KEY_ID_FIRST)
    )
    output_rows = deduplicate_rows(merged_offers, OFFERS) if repaired else merged_offers
    return MergeResult(batch, table.replace_partitions(output_rows))


def enrich_listed(run: Run, predicate: str, force: bool = False) -> MergeResult:
    """Upsert details that are due for a refresh in the listing partitions matching ``predicate``."""
    listing = run.warehouse.read(LISTING).filter(predicate)
    details = run.warehouse.read(DETAILS)
    return upsert_details(
        run, find_titles_due_for_details(listing, details, run.date, force)
    )


def refresh_listed_offers(
    run: Run, predicate: str, repaired: bool = False
) -> MergeResult:
    """Replace stale offers for titles in the listing partitions matching ``predicate``."""
    listing, offers = (
        run.warehouse.read(table).filter(predicate) for table in (LISTING, OFFERS)
    )
    return replace_offers(
        run, find_titles_with_stale_offers(listing, offers, run.date), repaired
    )


def refresh_listed(
    run: Run, predicate: str, force: bool = False, repaired: bool = False
) -> tuple[MergeResult, MergeResult]:
    """Refresh stale details and offers concurrently, since neither merge reads the other's output."""
    details_result, offers_result = run_concurrently(
        run.spark,
        lambda: enrich_listed(run, predicate, force),
        lambda: refresh_listed_offers(run, predicate, repaired),
    )
    return details_result, offers_result


def enrich(
    run: Run,
    media_types: Iterable[str] = MEDIA_TYPES,
    years: Iterable[int | str] | None = None,
    force: bool = False,
) -> MergeResult:
    """Upsert details for listed titles not refreshed this month, or for all of them with ``force``."""
    return enrich_listed(run, media_year_predicate(media_types, years), force)


def refresh_offers(
    run: Run,
    media_types: Iterable[str] = MEDIA_TYPES,
    years: Iterable[int | str] | None = None,
) -> MergeResult:
    """Refresh listed titles' offers that are missing or were not updated this month."""
    return refresh_listed_offers(run, media_year_predicate(media_types, years))
