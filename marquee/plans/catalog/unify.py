"""Join the listing, details, offers, theater status and name lookups into the published catalog."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from marquee.operators.execution import run_concurrently
from marquee.operators.lookups import CodeNameLookup, KeyFilter
from marquee.plans.catalog.names import (
    build_genre_lookup,
    build_locale_lookup,
    with_genre_names,
    with_localized_names,
)
from marquee.plans.catalog.providers import build_provider_lookup, build_provider_lists
from marquee.plans.catalog.related import linked_names, with_related_names
from marquee.plans.catalog.titles import (
    get_latest_listing_rows,
    join_titles_with_details,
    with_display_texts,
    with_theater_status,
)
from marquee.sources.inputs import TableSource
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    CATALOG,
    DETAILS,
    LISTING,
    NOW_PLAYING,
    OFFERS,
)
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A representative subset of the columns affected by refreshing details and offers.
REFRESHED_COLUMNS = (
    """year title overview tagline keywords_pt title_status runtime_minutes
    number_of_seasons director certification production_countries recommended_titles
    streaming_providers rent_buy_providers""".split()
)


def build_catalog(tables: TableSource, only: KeyFilter | None = None) -> DataFrame:
    """Build the 65-column catalog with one row per listed title, optionally filtered by ``only``.

    Each input is reduced to one row per title before joining, so there is no join fan-out, no
    final deduplication is needed, and all joins share the same partitioning by title key. Listing
    and details are deduplicated once, and related-title links are read from that result.
    """
    listing = tables.read(LISTING)
    details = tables.read(DETAILS)
    filtered_listing = only.narrow(listing, ["row_id"]) if only else listing
    link_targets = get_latest_listing_rows(listing) if only else None
    return _join_catalog_parts(
        tables,
        lambda: materialize(join_titles_with_details(filtered_listing, details)),
        link_targets,
    )


def build_catalog_lazily(tables: TableSource) -> DataFrame:
    """Return the rows of :func:`build_catalog` without materializing intermediate results.

    Intended for queries that select few columns: Spark prunes the provider, related-title and
    theater joins if none of their columns are used.
    """
    return _join_catalog_parts(
        tables,
        lambda: join_titles_with_details(tables.read(LISTING), tables.read(DETAILS)),
    )


def _join_catalog_parts(
    tables: TableSource,
    build_title_details: Callable[[], DataFrame],
    link_targets: DataFrame | None = None,
) -> DataFrame:
    title_details, providers, name_lookup = run_concurrently(
        tables.spark,
        build_title_details,
        lambda: build_provider_lists(
            tables.read(OFFERS), build_provider_lookup(tables)
        ),
        lambda: CodeNameLookup(
            build_genre_lookup(tables).unionByName(build_locale_lookup(tables))
        ),
    )
    name_maps = linked_names(
        title_details, title_details if link_targets is None else link_targets
    )
    titles = with_related_names(
        title_details.join(providers, TITLE_KEY_ID_FIRST, "left"), name_maps
    )
    titles = with_theater_status(titles, tables.read(NOW_PLAYING))
    titles = with_localized_names(
        with_genre_names(with_display_texts(titles), name_lookup), name_lookup
    )
    return titles.selectExpr(*CATALOG.columns)


def publish_catalog(warehouse: Warehouse) -> bool:
    """Rebuild the catalog and return whether the table was overwritten. Empty results are skipped."""
    published = warehouse.table(CATALOG).overwrite(build_catalog(warehouse))
    if not published:
        log.warning("unification gave no titles; the served catalogue stays as it was")
    return published
