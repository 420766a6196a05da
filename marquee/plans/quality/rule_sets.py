"""Data quality rules, keyed by the logical table name used in results and notices."""


def _completeness_rules(*column_names: str) -> tuple[str, ...]:
    return tuple(f'IsComplete "{name}"' for name in column_names)


def _primary_key_rules(key_column: str) -> tuple[str, ...]:
    return (
        *_completeness_rules(key_column),
        f'IsUnique "{key_column}"',
        "RowCount > 0",
    )


_SCORE_RULES = (
    'ColumnValues "vote_average" >= 0',
    'ColumnValues "vote_average" <= 10',
    'ColumnValues "popularity" >= 0',
)
LISTING_RULES = (
    *_primary_key_rules("id"),
    *_completeness_rules("title"),
    *_SCORE_RULES,
)
_FILM_DETAILS_RULES = (*_primary_key_rules("id"), 'ColumnValues "runtime" >= 0')
_SERIES_DETAILS_RULES = (
    *_primary_key_rules("id"),
    'ColumnValues "number_of_seasons" >= 1',
    'ColumnValues "number_of_episodes" >= 1',
)
_OFFER_RULES = (
    *_completeness_rules("id", "provider_id", "provider_name", "provider_type"),
    'Uniqueness "id" "provider_id" "provider_type" = 1',
    'ColumnValues "provider_type" in ["flatrate", "rent", "buy"]',
    "RowCount > 0",
)
_GENRE_RULES = (*_primary_key_rules("code"), *_completeness_rules("name"))
_LANGUAGE_RULES = (
    *_primary_key_rules("code"),
    *_completeness_rules("english_name", "name_pt"),
)
_COUNTRY_RULES = (*_LANGUAGE_RULES, *_completeness_rules("name"))
_PROVIDER_RULES = (
    *_primary_key_rules("provider_id"),
    *_completeness_rules("provider_name", "canonical_name"),
)
_NOW_PLAYING_RULES = (
    *_primary_key_rules("id"),
    *_completeness_rules("theater_start_date", "theater_end_date"),
)
_CATALOG_RULES = (
    *_completeness_rules("id", "media_type", "title", "year"),
    'Uniqueness "id" "media_type" = 1',
    'ColumnValues "media_type" in ["movie", "tv"]',
    *_SCORE_RULES,
    "RowCount > 0",
)

RULE_SETS = {
    "discover_movie": LISTING_RULES,
    "discover_tv": LISTING_RULES,
    "details_movie": _FILM_DETAILS_RULES,
    "details_tv": _SERIES_DETAILS_RULES,
    "watch_providers_movie": _OFFER_RULES,
    "watch_providers_tv": _OFFER_RULES,
    "genre_movie": _GENRE_RULES,
    "genre_tv": _GENRE_RULES,
    "language": _LANGUAGE_RULES,
    "country": _COUNTRY_RULES,
    "providers_movie": _PROVIDER_RULES,
    "providers_tv": _PROVIDER_RULES,
    "now_playing": _NOW_PLAYING_RULES,
    "discover_unified": _CATALOG_RULES,
}
