"""Resolve a title's genre ids, language codes and country codes to Portuguese names."""

from pyspark.sql import DataFrame

from marquee.functions.lists import join_list
from marquee.functions.sql import columns, to_column_map, named
from marquee.operators.execution import union_all
from marquee.operators.lookups import CodeNameLookup
from marquee.sources.inputs import TableSource
from marquee.sources.schemas import COUNTRIES, GENRES, LANGUAGES


def build_genre_lookup(tables: TableSource) -> DataFrame:
    """Map each genre id to its distinct names across the film and series genre tables."""
    return (
        union_all(tables.read(table) for table in GENRES.values())
        .filter("code IS NOT NULL AND name IS NOT NULL")
        .groupBy("code")
        .agg(*columns(kind="'genre'", name=join_list("sort_array(collect_set(name))")))
    )


def build_locale_lookup(tables: TableSource) -> DataFrame:
    """Map language and country codes to names, keeping the last stored row for duplicate codes."""
    languages = tables.read(LANGUAGES)
    countries = tables.read(COUNTRIES)
    lookup_sources = [
        (languages, "'original_language'", "coalesce(name_pt, english_name, name)"),
        (languages, "'spoken_language'", "coalesce(name_pt, english_name)"),
        (countries, "'country'", "name_pt"),
    ]
    entries = union_all(
        df.selectExpr("row_id", "code", *named(kind=kind_expr, name=name_expr))
        for df, kind_expr, name_expr in lookup_sources
    )
    valid_entries = entries.filter("code IS NOT NULL")
    return valid_entries.groupBy("kind", "code").agg(
        *columns(name="max_by(name, row_id)")
    )


def with_genre_names(titles: DataFrame, lookup: CodeNameLookup) -> DataFrame:
    """Add ``genre_names``, concatenated in list order: null without ids, empty if none match."""
    resolved_df = lookup.resolve(
        titles, genre_names=("genre", "CAST(genre_ids AS ARRAY<STRING>)")
    )
    return resolved_df.withColumns(to_column_map(genre_names=join_list("genre_names")))


def with_localized_names(titles: DataFrame, lookup: CodeNameLookup) -> DataFrame:
    """Localize original language, first origin country, production countries and spoken languages.

    In the two list columns, an unmatched code falls back to the code itself. Rows without codes
    keep the names from the source.
    """
    origin_expr = "coalesce(details_origin_country, origin_country)"
    lookup_specs = {
        "_language": ("original_language", "array(original_language)"),
        "_origin": ("country", f"slice({origin_expr}, 1, 1)"),
        "_countries": ("country", "production_countries_iso"),
        "_languages": ("spoken_language", "spoken_languages_iso"),
    }

    def build_name_list_expr(resolved_col: str, source_col: str) -> str:
        name_or_code = f"zip_with({resolved_col}, {source_col}_iso, (name, code) -> coalesce(name, code))"
        return f"coalesce({join_list(name_or_code)}, {source_col})"

    localized_cols = to_column_map(
        language_name="get(_language, 0)",
        origin_country=origin_expr,
        origin_country_name="get(_origin, 0)",
        production_countries=build_name_list_expr("_countries", "production_countries"),
        spoken_languages=build_name_list_expr("_languages", "spoken_languages"),
    )
    return (
        lookup.resolve(titles, **lookup_specs)
        .withColumns(localized_cols)
        .drop(*lookup_specs)
    )
