"""Queries that build display cards and their components for every title in an input directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.sql import string_array_literal
from marquee.operators.lookups import CodeNameLookup
from marquee.plans.cards import shaping
from marquee.plans.cards.badges import with_badges
from marquee.plans.catalog import titles
from marquee.plans.catalog.names import build_genre_lookup, with_genre_names
from marquee.plans.catalog.providers import build_provider_lookup, build_provider_lists
from marquee.plans.catalog.unify import build_catalog
from marquee.plans.run import DEFAULT_RUN_DATE
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    DETAILS,
    LISTING,
    NOW_PLAYING,
    OFFERS,
    TITLE_KEY,
)


def title_cards(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the display card fields for every title in the catalog."""
    return shaping.cards(build_catalog(InputTables(spark, data_dir)), today)


def card_labels(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each title's release, theater and next-episode date labels and availability label."""
    inputs = InputTables(spark, data_dir)
    titles_with_details = titles.join_titles_with_details(
        inputs.read(LISTING), inputs.read(DETAILS)
    )
    titles_with_status = titles.with_theater_status(
        titles_with_details, inputs.read(NOW_PLAYING)
    )
    labeled_df = shaping.with_date_labels(titles_with_status, today)
    return labeled_df.selectExpr(*TITLE_KEY, *shaping.DATE_LABELS, "availability")


def card_badges(
    spark: SparkSession,
    data_dir: str,
    genre_terms: Sequence[str] = ("terror", "comédia"),
    provider_terms: Sequence[str] = ("play", "+"),
) -> DataFrame:
    """Return up to six genre and six provider badges per title, with search term matches first."""
    inputs = InputTables(spark, data_dir)
    latest_listing = titles.get_latest_listing_rows(inputs.read(LISTING))
    enriched_df = with_genre_names(
        latest_listing, CodeNameLookup(build_genre_lookup(inputs))
    ).join(
        build_provider_lists(inputs.read(OFFERS), build_provider_lookup(inputs)),
        TITLE_KEY_ID_FIRST,
        "left",
    )
    unpivot_expr = "stack(2, 'genre', genre_badges, 'provider', provider_badges) AS (badge_type, shown)"
    return (
        with_badges(
            enriched_df,
            string_array_literal(genre_terms),
            string_array_literal(provider_terms),
        )
        .selectExpr(*TITLE_KEY, unpivot_expr)
        .selectExpr(*TITLE_KEY, "badge_type", "posexplode(shown) AS (place, badge)")
        .selectExpr(*TITLE_KEY, "badge_type", "place + 1 AS position", "badge.*")
    )


def card_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's labeled credit lines and age rating description."""
    return shaping.credit_lines(
        titles.get_latest_details(InputTables(spark, data_dir).read(DETAILS))
    )
