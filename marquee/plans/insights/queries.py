"""Reporting queries over the tables in an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.insights import links, profiles, providers, references
from marquee.plans.run import DEFAULT_RUN_DATE
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import (
    DETAILS,
    LISTING,
    NOW_PLAYING,
    OFFER_RESPONSES,
    OFFERS,
)


def catalog_coverage(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report yearly coverage of details, fresh details, Portuguese overviews and subscriptions."""
    read = InputTables(spark, data_dir).read
    return profiles.compute_coverage(
        read(LISTING), read(DETAILS), read(OFFERS), run_date
    )


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate popularity quantiles per listing partition to help set range rules and thresholds."""
    return profiles.compute_popularity_quantiles(
        InputTables(spark, data_dir).read(LISTING)
    )


def provider_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most popular well-rated titles per subscription provider."""
    read = InputTables(spark, data_dir).read
    return providers.get_top_titles(read(OFFERS), read(LISTING))


def approx_provider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct title count, by offer type and overall."""
    return providers.estimate_provider_reach(InputTables(spark, data_dir).read(OFFERS))


def offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which titles an offers refresh would add to or remove from each provider."""
    read = InputTables(spark, data_dir).read
    return providers.changes(read(OFFERS), read(OFFER_RESPONSES))


def similar_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into connected components of the similar-title graph."""
    read = InputTables(spark, data_dir).read
    return links.find_similar_title_components(read(LISTING), read(DETAILS))


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum recommendation hops to each title from any currently showing title."""
    read = InputTables(spark, data_dir).read
    return links.compute_recommendation_distances(
        read(LISTING), read(DETAILS), read(NOW_PLAYING)
    )


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres, languages, countries and providers in use with no reference table match."""
    return references.find_unresolved_references(InputTables(spark, data_dir))
