"""Queries that build the published catalog and its components from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.lookups import CodeNameLookup
from marquee.operators.ranking import max_per_key_with_count
from marquee.plans.catalog import names, titles
from marquee.plans.catalog.providers import build_provider_lookup, build_provider_lists
from marquee.plans.catalog.related import RELATIONS, linked_names, with_related_names
from marquee.plans.catalog.unify import build_catalog
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    DETAILS,
    LISTING,
    NOW_PLAYING,
    OFFERS,
    TITLE_KEY,
)
from marquee.sources.scratch import materialize


def _move_title_key_first(df: DataFrame) -> DataFrame:
    return df.selectExpr(*TITLE_KEY, "* EXCEPT (media_type, id)")


def unified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full denormalized catalog, with one row per film or series."""
    return build_catalog(InputTables(spark, data_dir))


def current_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's latest listing row and total row count, breaking ties by popularity."""
    listing = InputTables(spark, data_dir).read(LISTING).filter("id IS NOT NULL")
    listing = listing.selectExpr(
        *TITLE_KEY,
        "row_id",
        "year",
        "title",
        "original_title",
        "air_date",
        "original_language",
        "adult",
        "genre_ids",
        "popularity",
        "vote_count",
    )
    latest_listing = max_per_key_with_count(
        listing, TITLE_KEY_ID_FIRST, titles.LISTING_PRECEDENCE, count="copies"
    )
    return _move_title_key_first(latest_listing)


def latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's latest details with Portuguese status, type, tagline and collection."""
    details = titles.get_latest_details(InputTables(spark, data_dir).read(DETAILS))
    return titles.localize_details(details).selectExpr(
        *TITLE_KEY,
        "row_id",
        "processed_date",
        "runtime_minutes",
        "episode_runtime_minutes",
        "tagline",
        "collection_name",
        "title_status",
        "tv_type",
    )


def title_display_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's display name, preferred overview, image URLs and rounded rating."""
    inputs = InputTables(spark, data_dir)
    title_details = titles.join_titles_with_details(
        inputs.read(LISTING), inputs.read(DETAILS)
    )
    return titles.with_display_texts(title_details).selectExpr(
        *TITLE_KEY, "title", "overview", "poster_url", "backdrop_url", "vote_average"
    )


def title_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each title's genre IDs to a delimited string of genre names."""
    inputs = InputTables(spark, data_dir)
    genre_lookup = CodeNameLookup(names.build_genre_lookup(inputs))
    latest_listing = titles.get_latest_listing_rows(inputs.read(LISTING))
    return names.with_genre_names(latest_listing, genre_lookup).selectExpr(
        *TITLE_KEY, "genre_names"
    )


def title_provider_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's streaming and rent/buy providers as aligned lists of names and logos."""
    inputs = InputTables(spark, data_dir)
    providers = build_provider_lists(inputs.read(OFFERS), build_provider_lookup(inputs))
    return _move_title_key_first(
        titles.get_listed_titles(inputs.read(LISTING)).join(
            providers, TITLE_KEY_ID_FIRST, "left"
        )
    )


def title_localized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each title's language and country codes to Portuguese names."""
    inputs = InputTables(spark, data_dir)
    title_details = titles.join_titles_with_details(
        inputs.read(LISTING), inputs.read(DETAILS)
    )
    return names.with_localized_names(
        title_details, CodeNameLookup(names.build_locale_lookup(inputs))
    ).selectExpr(
        *TITLE_KEY,
        "language_name",
        "origin_country",
        "origin_country_name",
        "production_countries",
        "spoken_languages",
    )


def title_related_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's recommended and similar titles, using catalog names where available."""
    inputs = InputTables(spark, data_dir)
    related_columns = (
        f"{relation}_{suffix}" for relation in RELATIONS for suffix in ("ids", "titles")
    )
    title_details = titles.join_titles_with_details(
        inputs.read(LISTING), inputs.read(DETAILS)
    )
    title_links = materialize(
        title_details.selectExpr(*TITLE_KEY, "title", *related_columns)
    )
    related = with_related_names(title_links, linked_names(title_links, title_links))
    return related.selectExpr(*TITLE_KEY, "recommended_titles", "similar_titles")


def title_theater_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's in-theaters flag and screening dates."""
    inputs = InputTables(spark, data_dir)
    listed_titles = titles.get_listed_titles(inputs.read(LISTING))
    return _move_title_key_first(
        titles.with_theater_status(listed_titles, inputs.read(NOW_PLAYING))
    )
