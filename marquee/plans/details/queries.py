"""Queries that flatten the newly fetched API responses in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.sql import literal
from marquee.operators.execution import union_all
from marquee.plans.details import flatten, sections
from marquee.plans.details.sections import Section
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import (
    DETAIL_RESPONSES,
    OFFER_RESPONSES,
    REFERENCE_NAMES,
    TITLE_KEY,
)


def _read_fetched_details(
    spark: SparkSession, data_dir: str, *selected_sections: Section
) -> DataFrame:
    return flatten.get_fetched_details(
        InputTables(spark, data_dir).read(DETAIL_RESPONSES), selected_sections
    )


def _only(media_type: str, details: DataFrame) -> DataFrame:
    return details.filter(f"media_type = {literal(media_type)}").drop("media_type")


def flatten_film_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched film's attributes, release year and Portuguese collection name."""
    films = _only(
        "movie", _read_fetched_details(spark, data_dir, sections.BASICS, sections.FILM)
    )
    return flatten.with_collection_names(
        films, InputTables(spark, data_dir).read(REFERENCE_NAMES)
    )


def flatten_series_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched series' attributes, including creators, networks and next episode."""
    series = _only(
        "tv", _read_fetched_details(spark, data_dir, sections.BASICS, sections.SERIES)
    )
    return series.drop("poster_path_en", "backdrop_path_en", "imdb_id")


def extract_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched title's five top-billed actors and main crew roles."""
    return _read_fetched_details(spark, data_dir, sections.CREDITS)


def extract_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched title's companies, countries, languages, keywords and alternative titles."""
    list_sections = (sections.ORIGINS, sections.KEYWORDS, sections.ALTERNATIVE_TITLES)
    return _read_fetched_details(spark, data_dir, *list_sections)


def extract_regional_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched title's Brazilian age rating, preferred trailer and source pt-BR text."""
    return _read_fetched_details(
        spark, data_dir, sections.RATING_AND_TRAILER, sections.NATIVE_TEXTS
    )


def extract_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the IDs and names of each fetched title's first ten recommended and similar titles."""
    return _read_fetched_details(spark, data_dir, sections.RELATED_TITLES)


def extract_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched series' seasons as four lists aligned by position."""
    return _only("tv", _read_fetched_details(spark, data_dir, sections.SEASONS))


def flatten_watch_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Brazilian subscription, rental or purchase offer for each fetched title."""
    offers = flatten.get_fetched_offers(
        InputTables(spark, data_dir).read(OFFER_RESPONSES)
    )
    return offers.selectExpr(*TITLE_KEY, "inline(offers)")


def response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose details or offers failed on every fetch attempt, with the reason."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        flatten.get_failed_titles(inputs.read(table)).selectExpr(
            f"{literal(source)} AS source", "*"
        )
        for source, table in (
            ("details", DETAIL_RESPONSES),
            ("offers", OFFER_RESPONSES),
        )
    )
