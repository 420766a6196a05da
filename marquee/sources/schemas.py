"""Explicit schemas and partitioning for every table. Schemas are never inferred from files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from marquee.functions.sql import quoted

MEDIA_TYPES = ("movie", "tv")

# Movies and TV series have separate id sequences, so an id is only unique within its media type.
TITLE_KEY = ["media_type", "id"]
PARTITION = ["media_type", "year"]
LISTING_KEY = ["media_type", "year", "id"]

# The same keys, reordered for joins, aggregations and windows. Spark sorts on a prefix of the first
# key and compares full rows only on ties, so the highest-cardinality column comes first.
TITLE_KEY_ID_FIRST = ["id", "media_type"]
LISTING_KEY_ID_FIRST = ["id", "media_type", "year"]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, its columns with their SQL types, and its partition columns.

    If ``greatest_first`` is set, rows in each file are sorted by that column in descending order.
    """

    name: str
    types: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    greatest_first: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ddl(self.types)


def ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in types.items())


def declare_table(
    name: str,
    columns: str,
    partition_by: Sequence[str] = (),
    greatest_first: str | None = None,
) -> TableSpec:
    """Build a table spec from comma-separated ``name [type]`` columns. Types default to STRING."""
    column_defs = (column.strip().partition(" ") for column in columns.split(","))
    types = {column: sql_type or "STRING" for column, _, sql_type in column_defs}
    return TableSpec(name, types, tuple(partition_by), greatest_first)


# Input tables produced by the collector and the app.

_FETCH_COLUMNS = "fetched_at TIMESTAMP_NTZ, status INT, body"
_TITLE_FETCH_COLUMNS = f"response_id BIGINT, media_type, id BIGINT, {_FETCH_COLUMNS}"

LISTING_PAGES = declare_table(
    "listing_pages",
    f"page_id BIGINT, feed, media_type, year, change_date DATE, page INT, {_FETCH_COLUMNS}",
)
DETAIL_RESPONSES = declare_table("detail_responses", _TITLE_FETCH_COLUMNS)
OFFER_RESPONSES = declare_table("offer_responses", _TITLE_FETCH_COLUMNS)
APP_REQUESTS = declare_table(
    "app_requests",
    """request_id BIGINT, client_ip, ts TIMESTAMP_NTZ, kind, preference, where_clause,
    max_results INT, reply""",
)
PROVIDER_REFS = declare_table(
    "provider_refs",
    "provider_id BIGINT, media_type, provider_name, logo_path, display_priorities",
)
REFERENCE_NAMES = declare_table(
    "reference_names", "row_id BIGINT, kind, code, name, english_name, name_pt"
)
LEXICON = declare_table("lexicon", "word, lang, primary_pt, fallback_pt")
JOB_FILES = declare_table("job_files", "path, body")

# Tables maintained by the jobs. row_id records write order: later rows have higher values.

LISTING = declare_table(
    "discover_titles",
    """row_id BIGINT, media_type, year, id BIGINT, title, original_title, overview,
    overview_detected_language, overview_translated_pt_br BOOLEAN, air_date, original_language,
    adult BOOLEAN, genre_ids ARRAY<INT>, origin_country ARRAY<STRING>, popularity DOUBLE,
    vote_average DOUBLE, vote_count INT, poster_path, backdrop_path""",
    PARTITION,
)
DETAILS = declare_table(
    "title_details",
    """row_id BIGINT, media_type, year, id BIGINT, processed_date DATE, dt_processamento DATE,
    overview_en, overview_pt, overview_detected_language_en, overview_detected_language_pt,
    overview_translation_attempts INT, overview_needs_translation BOOLEAN,
    tagline, tagline_pt, tagline_detected_language_en, tagline_detected_language_pt,
    tagline_translation_attempts INT, tagline_needs_translation BOOLEAN,
    keywords, keywords_pt, keywords_detected_language_en, keywords_detected_language_pt,
    keywords_translation_attempts INT, keywords_needs_translation BOOLEAN,
    poster_path_en, backdrop_path_en, status, certification, trailer_url, imdb_id,
    production_companies, production_countries, production_countries_iso ARRAY<STRING>,
    spoken_languages, spoken_languages_iso ARRAY<STRING>,
    actor_names, director, screenplay, music_composer, producer, cinematographer, editor,
    recommended_ids, recommended_titles, similar_ids, similar_titles, alternative_titles,
    runtime INT, collection_id BIGINT, collection_name, collection_name_pt, budget BIGINT,
    revenue BIGINT, origin_country ARRAY<STRING>,
    number_of_seasons INT, number_of_episodes INT, episode_run_time ARRAY<INT>, created_by,
    networks, in_production BOOLEAN, last_air_date, tv_type, next_episode_air_date,
    next_episode_number INT, next_episode_season_number INT, next_episode_name,
    season_numbers, season_air_dates, season_episode_counts, season_names""",
    PARTITION,
)
OFFERS = declare_table(
    "watch_offers",
    """media_type, year, id BIGINT, provider_type, provider_id BIGINT, provider_name,
    updated_date DATE, dt_atualizacao DATE""",
    PARTITION,
)
NOW_PLAYING = declare_table(
    "now_playing", "id BIGINT, theater_start_date, theater_end_date"
)

GENRES = {
    media_type: declare_table(f"genre_{media_type}", "id INT, code, name")
    for media_type in MEDIA_TYPES
}
PROVIDERS = {
    media_type: declare_table(
        f"providers_{media_type}",
        "provider_id BIGINT, provider_name, display_priority_br INT, canonical_name, logo_path",
    )
    for media_type in MEDIA_TYPES
}
_TRANSLATED_NAME_COLUMNS = """row_id BIGINT, code, english_name, name, name_pt, name_detected_language_en,
    name_detected_language_pt, name_translation_attempts INT"""
LANGUAGES = declare_table("language", _TRANSLATED_NAME_COLUMNS)
COUNTRIES = declare_table("country", _TRANSLATED_NAME_COLUMNS)

CATALOG = declare_table(
    "discover_unified",
    """id BIGINT, media_type, title, original_title, overview, air_date, original_language,
    language_name, genre_ids ARRAY<INT>, genre_names, poster_url, backdrop_url, popularity DOUBLE,
    vote_average DOUBLE, vote_count INT, origin_country ARRAY<STRING>, origin_country_name,
    adult BOOLEAN, year, runtime_minutes INT, number_of_seasons INT, number_of_episodes INT,
    episode_runtime_minutes INT, tagline, title_status, collection_name, budget BIGINT,
    revenue BIGINT, production_companies, production_countries, spoken_languages,
    actor_names, director, screenplay, music_composer, producer, cinematographer, editor,
    keywords_pt, certification, trailer_url, imdb_id, recommended_titles, similar_titles,
    alternative_titles, created_by, networks, in_production BOOLEAN, last_air_date, tv_type,
    next_episode_air_date, next_episode_number INT, next_episode_season_number INT,
    next_episode_name, season_numbers, season_air_dates, season_episode_counts, season_names,
    streaming_providers, streaming_provider_logos, rent_buy_providers, rent_buy_provider_logos,
    in_theaters BOOLEAN, theater_start_date, theater_end_date""",
    PARTITION,
    greatest_first="popularity",
)
QUALITY_RESULTS = declare_table(
    "data_quality",
    """source_table, year, rule, category, outcome, row_count BIGINT, violations BIGINT,
    failure_reason, evaluated_metrics, datetime_process TIMESTAMP_NTZ, source_database""",
    ["source_table", "year"],
)
