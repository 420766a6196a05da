"""Find titles due for a refresh. Details and offers expire at the end of the calendar month."""

from datetime import date

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map, literal, named
from marquee.sources.schemas import (
    LISTING_KEY_ID_FIRST,
    TITLE_KEY_ID_FIRST,
    LISTING_KEY,
    TITLE_KEY,
)


def get_listed_ids(listing: DataFrame) -> DataFrame:
    """Return the distinct listing keys, one row per title and year."""
    return listing.filter("id IS NOT NULL").selectExpr(*LISTING_KEY_ID_FIRST).distinct()


def find_titles_due_for_details(
    listing: DataFrame, details: DataFrame, run_date: date, force: bool = False
) -> DataFrame:
    """Return listed titles with no details processed this month in any year partition.

    With ``force``, return all listed titles.
    """
    last_processed = details.groupBy(*TITLE_KEY_ID_FIRST).agg(
        *columns(last_processed="max(processed_date)")
    )
    listed_titles = get_listed_ids(listing).join(
        last_processed, TITLE_KEY_ID_FIRST, "left"
    )
    is_fresh = f"last_processed >= {literal(run_date.replace(day=1))}"
    due_titles = (
        listed_titles if force else listed_titles.filter(f"({is_fresh}) IS NOT TRUE")
    )
    return due_titles.selectExpr(*LISTING_KEY, "last_processed")


def find_titles_with_stale_offers(
    listing: DataFrame, offers: DataFrame, run_date: date
) -> DataFrame:
    """Return titles whose offers for the listing year are missing or include an undated or stale row.

    One stale row triggers a refresh even if others are fresh, so an anti join against the fresh
    rows would not be sufficient.
    """
    offer_freshness = offers.groupBy(*LISTING_KEY_ID_FIRST).agg(
        *columns(undated="bool_or(updated_date IS NULL)", oldest="min(updated_date)")
    )
    reason_expr = f"""CASE WHEN undated IS NULL THEN 'missing' WHEN undated THEN 'undated'
        WHEN oldest < {literal(run_date.replace(day=1))} THEN 'old' END"""
    titles_with_freshness = get_listed_ids(listing).join(
        offer_freshness, LISTING_KEY_ID_FIRST, "left"
    )
    return titles_with_freshness.selectExpr(
        *LISTING_KEY, *named(reason=reason_expr)
    ).filter("reason IS NOT NULL")


def resolve_changes(changed_titles: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the listing ``years`` and a match ``outcome`` to already deduplicated changed titles.

    The source's change feed covers all its titles, so most are 'discarded' as not in the catalog.
    The rest are 'matched', or 'ambiguous' if they are listed under multiple years.
    """
    listing_years = listing.groupBy(*TITLE_KEY_ID_FIRST).agg(
        *columns(years="sort_array(collect_set(year))")
    )
    outcome_expr = "CASE size(years) WHEN 0 THEN 'discarded' WHEN 1 THEN 'matched' ELSE 'ambiguous' END"
    return (
        changed_titles.join(listing_years, TITLE_KEY_ID_FIRST, "left")
        .withColumns(to_column_map(years="coalesce(years, array())"))
        .selectExpr(
            *TITLE_KEY,
            *named(outcome=outcome_expr, years="years", year_count="size(years)"),
        )
    )
