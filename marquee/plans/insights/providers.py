"""Reports on offers by provider. The data may be heavily skewed towards a single provider."""

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, is_in
from marquee.operators.ranking import get_latest_cohort, top_n_per_key
from marquee.plans.catalog.titles import get_latest_listing_rows
from marquee.plans.details.flatten import OFFER_TYPES, get_fetched_offers
from marquee.plans.search.pools import BY_POPULARITY, MAX_RESULTS
from marquee.sources.schemas import LISTING_KEY_ID_FIRST, TITLE_KEY_ID_FIRST, TITLE_KEY
from marquee.sources.scratch import materialize

WELL_RATED_THRESHOLD = 6
REACH_STANDARD_ERROR = 0.02

_IS_OFFER = f"provider_id IS NOT NULL AND {is_in('provider_type', OFFER_TYPES)}"
_OFFER_KEY = ["provider_type", "provider_id"]


def get_top_titles(
    offers: DataFrame, listing: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return the most popular well-rated titles and well-rated total per subscription provider."""
    subscription_offers = offers.filter("provider_type = 'flatrate'")
    latest_offers = get_latest_cohort(
        subscription_offers, TITLE_KEY_ID_FIRST, ["provider_id"], "year"
    )
    well_rated = get_latest_listing_rows(listing).filter(
        f"vote_average >= {WELL_RATED_THRESHOLD}"
    )
    candidates = latest_offers.filter("provider_id IS NOT NULL").join(
        well_rated, TITLE_KEY_ID_FIRST
    )
    candidates = materialize(
        candidates.selectExpr("provider_id", *TITLE_KEY, "title", "popularity")
    )
    counts = candidates.groupBy("provider_id").agg(*columns(provider_titles="count(*)"))
    top_titles = top_n_per_key(candidates, ["provider_id"], BY_POPULARITY, limit).join(
        counts, "provider_id"
    )
    return top_titles.selectExpr(
        "provider_id", "rank", *TITLE_KEY, "title", "popularity", "provider_titles"
    )


def estimate_provider_reach(offers: DataFrame) -> DataFrame:
    """Count offer rows and estimate distinct titles per provider, by offer type and overall."""
    title_count_expr = (
        f"approx_count_distinct(xxhash64(media_type, id), {REACH_STANDARD_ERROR})"
    )
    return (
        offers.filter(_IS_OFFER)
        .groupingSets([_OFFER_KEY, ["provider_id"]], *_OFFER_KEY)
        .agg(*columns(offer_rows="count(*)", titles=title_count_expr))
        .selectExpr("provider_id", "provider_type", "offer_rows", "titles")
        .fillna("all", ["provider_type"])
    )


def changes(offers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return offers added or removed for each fetched title, relative to its latest stored year."""
    latest_years = offers.groupBy(*TITLE_KEY_ID_FIRST).agg(*columns(year="max(year)"))
    fetched_titles = materialize(
        get_fetched_offers(responses).join(latest_years, TITLE_KEY_ID_FIRST, "left")
    )
    new_offers = fetched_titles.selectExpr(*TITLE_KEY, "inline(offers)").filter(
        _IS_OFFER
    )
    old_offers = (
        offers.filter(f"{_IS_OFFER} AND provider_name != ''")
        .selectExpr(*LISTING_KEY_ID_FIRST, *_OFFER_KEY)
        .distinct()
        .join(fetched_titles, LISTING_KEY_ID_FIRST)
    )
    combined_offers = new_offers.selectExpr(
        *TITLE_KEY, *_OFFER_KEY, "true AS new"
    ).unionByName(old_offers.selectExpr(*TITLE_KEY, *_OFFER_KEY, "false AS new"))
    return (
        combined_offers.groupBy(*TITLE_KEY, *_OFFER_KEY)
        .agg(*columns(is_new="bool_or(new)", is_old="bool_or(NOT new)"))
        .filter("is_new != is_old")
        .selectExpr(*TITLE_KEY, *_OFFER_KEY, "if(is_new, 'added', 'removed') AS change")
    )
