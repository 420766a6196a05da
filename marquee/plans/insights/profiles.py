"""Profile catalogue completeness and popularity distribution by year."""

from datetime import date

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, literal, named
from marquee.plans.catalog.titles import join_titles_with_details
from marquee.sources.schemas import TITLE_KEY_ID_FIRST, PARTITION

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_coverage(
    listing: DataFrame, details: DataFrame, offers: DataFrame, run_date: date
) -> DataFrame:
    """Compute details, Portuguese overview and subscription coverage per media type and year."""
    subscription_titles = (
        offers.filter("provider_type = 'flatrate'")
        .selectExpr(*TITLE_KEY_ID_FIRST)
        .distinct()
    )
    return (
        join_titles_with_details(listing, details)
        .join(
            subscription_titles.selectExpr("*", "true AS streamed"),
            TITLE_KEY_ID_FIRST,
            "left",
        )
        .groupBy(*PARTITION)
        .agg(
            *columns(
                titles="count(*)",
                with_details="count(details_row_id)",
                fresh_details=f"count_if(processed_date >= {literal(run_date.replace(day=1))})",
                other_year_details="count_if(details_year != year)",
                portuguese_overview="""count_if(
                    overview_detected_language = 'pt' OR overview_detected_language_pt = 'pt')""",
                with_subscription="count(streamed)",
            )
        )
    )


def compute_popularity_quantiles(listing: DataFrame) -> DataFrame:
    """Compute popularity range and approximate quantiles per media type, by year and overall."""
    aggregations = columns(
        row_count="count(*)",
        lowest="min(popularity)",
        highest="max(popularity)",
        quantiles=f"percentile_approx(popularity, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return (
        listing.filter("popularity IS NOT NULL")
        .groupingSets([PARTITION, ["media_type"]], *PARTITION)
        .agg(*aggregations)
        .selectExpr(
            "media_type",
            "coalesce(year, 'all') AS year",
            "row_count",
            "lowest",
            "highest",
            *named(p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"),
        )
    )
