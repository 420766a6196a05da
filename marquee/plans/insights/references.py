"""Find values missing from reference tables, which unification silently drops or leaves unnamed."""

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, literal, named, is_in
from marquee.operators.execution import union_all
from marquee.operators.ranking import get_latest_cohort
from marquee.plans.catalog.names import build_genre_lookup
from marquee.plans.catalog.providers import build_provider_lookup
from marquee.plans.catalog.titles import get_listed_titles, join_titles_with_details
from marquee.plans.details.flatten import OFFER_TYPES
from marquee.sources.inputs import TableSource
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    COUNTRIES,
    DETAILS,
    LANGUAGES,
    LISTING,
    OFFERS,
)

_USED_CODES = {
    "genre": "CAST(genre_ids AS ARRAY<STRING>)",
    "language": "array_append(coalesce(spoken_languages_iso, array()), original_language)",
    "country": """array_append(coalesce(production_countries_iso, array()),
        get(coalesce(details_origin_country, origin_country), 0))""",
}


def find_unresolved_references(tables: TableSource) -> DataFrame:
    """Count ``titles`` per unmatched genre ID, language code, country code and provider name.

    For providers, ``suggestion`` is the lookup table's name for the same provider ID. Values are
    aggregated before the anti join so that frequent values do not become hot keys.
    """
    provider_lookup = build_provider_lookup(tables)
    lookups = {
        "genre": build_genre_lookup(tables),
        "language": tables.read(LANGUAGES),
        "country": tables.read(COUNTRIES),
        "provider": provider_lookup.withColumnRenamed("provider_name", "code"),
    }
    known_values = union_all(
        lookup.selectExpr(*named(kind=literal(kind), value="code"))
        for kind, lookup in lookups.items()
    )
    used_values = _get_used_codes(tables).unionByName(
        _get_used_providers(tables, provider_lookup), True
    )
    return used_values.filter("value IS NOT NULL").join(
        known_values, ["kind", "value"], "left_anti"
    )


def _get_used_codes(tables: TableSource) -> DataFrame:
    map_args = ", ".join(
        f"{literal(kind)}, {codes_expr}" for kind, codes_expr in _USED_CODES.items()
    )
    return (
        join_titles_with_details(tables.read(LISTING), tables.read(DETAILS))
        .selectExpr(f"explode(map({map_args})) AS (kind, codes)")
        .selectExpr("kind", "explode(array_distinct(codes)) AS value")
        .groupBy("kind", "value")
        .agg(*columns(titles="count(*)"))
    )


def _get_used_providers(tables: TableSource, provider_lookup: DataFrame) -> DataFrame:
    offers = tables.read(OFFERS).filter(is_in("provider_type", OFFER_TYPES))
    flagged_offers = offers.selectExpr("*", "provider_type = 'flatrate' AS streams")
    provider_cols = ["provider_name", "provider_id"]
    latest_offers = get_latest_cohort(
        flagged_offers, [*TITLE_KEY_ID_FIRST, "streams"], provider_cols, "year"
    )
    provider_names = provider_lookup.selectExpr(
        "provider_id", "provider_name AS listed_as"
    )
    return (
        latest_offers.join(get_listed_titles(tables.read(LISTING)), TITLE_KEY_ID_FIRST)
        .join(provider_names, "provider_id", "left")
        .groupBy(*columns(kind="'provider'", value="provider_name"))
        .agg(
            *columns(
                titles="count(DISTINCT id, media_type)", suggestion="min(listed_as)"
            )
        )
    )
