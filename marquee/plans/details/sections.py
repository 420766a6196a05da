"""Schemas and column expressions for flattening a title's nested details.

Each section declares the JSON fields it reads and defines its columns as expressions over the
parsed body ``d``. A job parses only the fields of the sections it needs.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from marquee.functions.lists import (
    join_aligned,
    non_empty_codes,
    find_first,
    join_names,
    filter_non_empty,
)
from marquee.functions.providers import REGION
from marquee.functions.sql import is_in
from marquee.functions.text import empty_to_null, add_prefix, strip

VIDEO_URL = "https://video.example/watch?v="
MAX_CAST_MEMBERS = 5
UNBILLED_ORDER = 999
MAX_PRODUCERS = 3
MAX_RELATED = 10

_NAME_ARRAY_SCHEMA = "ARRAY<STRUCT<name STRING>>"
_TITLE_ARRAY_SCHEMA = "ARRAY<STRUCT<title STRING>>"
_RELATED_SCHEMA = "STRUCT<results ARRAY<STRUCT<id BIGINT, title STRING, name STRING>>>"


@dataclass(frozen=True)
class Section:
    """A DDL schema fragment (``members``) and its derived ``columns``, for one or both media types."""

    members: str
    columns: Mapping[str, str]
    media_type: str | None = None


def _media_type_expr(film_expr: str, series_expr: str) -> str:
    return f"if(media_type = 'tv', {series_expr}, {film_expr})"


BASICS = Section(
    """overview STRING, tagline STRING, status STRING, release_date STRING, first_air_date STRING,
    poster_path STRING, backdrop_path STRING, external_ids STRUCT<imdb_id STRING>""",
    {
        "year": empty_to_null(
            f"left({_media_type_expr('d.release_date', 'd.first_air_date')}, 4)"
        ),
        "overview_en": "d.overview",
        "tagline": empty_to_null("d.tagline"),
        "status": "d.status",
        "poster_path_en": "d.poster_path",
        "backdrop_path_en": "d.backdrop_path",
        "imdb_id": "d.external_ids.imdb_id",
    },
)

# The source uses 0 as a sentinel for an unknown budget or revenue.
FILM = Section(
    """runtime INT, budget BIGINT, revenue BIGINT, origin_country ARRAY<STRING>,
    belongs_to_collection STRUCT<id BIGINT, name STRING>""",
    {
        "runtime": "d.runtime",
        "budget": "nullif(d.budget, 0)",
        "revenue": "nullif(d.revenue, 0)",
        "origin_country": "d.origin_country",
        "collection_id": "d.belongs_to_collection.id",
        "collection_name": "d.belongs_to_collection.name",
    },
    "movie",
)

SERIES = Section(
    f"""number_of_seasons INT, number_of_episodes INT, episode_run_time ARRAY<INT>,
    created_by {_NAME_ARRAY_SCHEMA}, networks {_NAME_ARRAY_SCHEMA},
    in_production BOOLEAN, last_air_date STRING, type STRING,
    next_episode_to_air STRUCT<air_date STRING, episode_number INT, season_number INT, name STRING>
    """,
    {
        "number_of_seasons": "d.number_of_seasons",
        "number_of_episodes": "d.number_of_episodes",
        "episode_run_time": "coalesce(d.episode_run_time, array())",
        "created_by": join_names("d.created_by.name"),
        "networks": join_names("d.networks.name"),
        "in_production": "d.in_production",
        "last_air_date": "d.last_air_date",
        "tv_type": "d.type",
        "next_episode_air_date": "d.next_episode_to_air.air_date",
        "next_episode_number": "d.next_episode_to_air.episode_number",
        "next_episode_season_number": "d.next_episode_to_air.season_number",
        "next_episode_name": "d.next_episode_to_air.name",
    },
    "tv",
)

SEASONS = Section(
    "seasons ARRAY<STRUCT<season_number INT, air_date STRING, episode_count INT, name STRING>>",
    {
        "season_count": "coalesce(array_size(d.seasons), 0)",
        "season_numbers": join_aligned("d.seasons.season_number"),
        "season_air_dates": join_aligned("d.seasons.air_date"),
        "season_episode_counts": join_aligned("d.seasons.episode_count"),
        "season_names": join_aligned("d.seasons.name"),
    },
    "tv",
)


def _crew_names_expr(*jobs: str) -> str:
    return f"filter(d.credits.crew, member -> {is_in('member.job', jobs)}).name"


def _distinct_crew_names_expr(*jobs: str) -> str:
    return f"array_distinct({filter_non_empty(_crew_names_expr(*jobs))})"


_CAST_BY_BILLING = f"""sort_array(transform(d.credits.cast, (actor, place) ->
    struct(coalesce(actor.order, {UNBILLED_ORDER}) AS billing, place, actor.name AS name))).name"""

CREDITS = Section(
    """credits STRUCT<
        cast ARRAY<STRUCT<name STRING, order INT>>, crew ARRAY<STRUCT<name STRING, job STRING>>>""",
    {
        "actor_names": join_names(f"slice({_CAST_BY_BILLING}, 1, {MAX_CAST_MEMBERS})"),
        "director": join_names(_crew_names_expr("Director")),
        "screenplay": join_names(_distinct_crew_names_expr("Screenplay", "Writer")),
        "music_composer": join_names(_crew_names_expr("Original Music Composer")),
        "producer": join_names(
            f"slice({_distinct_crew_names_expr('Producer', 'Executive Producer')}, 1, {MAX_PRODUCERS})"
        ),
        "cinematographer": join_names(_crew_names_expr("Director of Photography")),
        "editor": join_names(_crew_names_expr("Editor")),
    },
)

_LANGUAGE_NAMES = """transform(d.spoken_languages,
    language -> coalesce(nullif(language.name, ''), language.english_name))"""

ORIGINS = Section(
    f"""production_companies {_NAME_ARRAY_SCHEMA},
    production_countries ARRAY<STRUCT<iso_3166_1 STRING, name STRING>>,
    spoken_languages ARRAY<STRUCT<iso_639_1 STRING, name STRING, english_name STRING>>""",
    {
        "production_companies": join_names("d.production_companies.name"),
        "production_countries": join_names("d.production_countries.name"),
        "production_countries_iso": non_empty_codes(
            "d.production_countries.iso_3166_1"
        ),
        "spoken_languages": join_names(_LANGUAGE_NAMES),
        "spoken_languages_iso": non_empty_codes("d.spoken_languages.iso_639_1"),
    },
)

KEYWORDS = Section(
    f"keywords STRUCT<keywords {_NAME_ARRAY_SCHEMA}, results {_NAME_ARRAY_SCHEMA}>",
    {
        "keywords": join_names(
            "if(size(d.keywords.keywords) > 0, d.keywords.keywords, d.keywords.results).name"
        )
    },
)

ALTERNATIVE_TITLES = Section(
    f"alternative_titles STRUCT<titles {_TITLE_ARRAY_SCHEMA}, results {_TITLE_ARRAY_SCHEMA}>",
    {
        "alternative_titles": join_names(
            _media_type_expr(
                "d.alternative_titles.titles.title",
                "d.alternative_titles.results.title",
            )
        )
    },
)

# A film may have several regional releases, any of which can carry the rating; a series has one.
_IS_TARGET_REGION = f"entry -> entry.iso_3166_1 = '{REGION}'"
_RELEASES = f"flatten(array_compact(filter(d.release_dates.results, {_IS_TARGET_REGION}).release_dates))"
_FILM_RATING = f"get({filter_non_empty(f'{_RELEASES}.certification')}, 0)"
_SERIES_RATING = empty_to_null(
    f"{find_first('d.content_ratings.results', _IS_TARGET_REGION)}.rating"
)

_IS_TRAILER = "video -> video.type = 'Trailer' AND video.site = 'YouTube'"
_OFFICIAL_TRAILER = find_first("d.videos.results", f"{_IS_TRAILER} AND video.official")
_ANY_TRAILER = find_first("d.videos.results", _IS_TRAILER)

RATING_AND_TRAILER = Section(
    """release_dates STRUCT<results ARRAY<STRUCT<
        iso_3166_1 STRING, release_dates ARRAY<STRUCT<certification STRING>>>>>,
    content_ratings STRUCT<results ARRAY<STRUCT<iso_3166_1 STRING, rating STRING>>>,
    videos STRUCT<results ARRAY<STRUCT<type STRING, site STRING, key STRING, official BOOLEAN>>>""",
    {
        "certification": _media_type_expr(_FILM_RATING, _SERIES_RATING),
        "trailer_url": add_prefix(
            VIDEO_URL, f"coalesce({_OFFICIAL_TRAILER}, {_ANY_TRAILER}).key"
        ),
    },
)

_PT_BR_TRANSLATION = find_first(
    "d.translations.translations", f"{_IS_TARGET_REGION} AND entry.iso_639_1 = 'pt'"
)

NATIVE_TEXTS = Section(
    """translations STRUCT<translations ARRAY<STRUCT<
        iso_639_1 STRING, iso_3166_1 STRING, data STRUCT<overview STRING, tagline STRING>>>>""",
    {
        "overview_pt": empty_to_null(strip(f"{_PT_BR_TRANSLATION}.data.overview")),
        "tagline_pt": empty_to_null(strip(f"{_PT_BR_TRANSLATION}.data.tagline")),
    },
)


def _build_related_columns(prefix: str, json_field: str) -> dict[str, str]:
    top_results = f"slice(d.{json_field}.results, 1, {MAX_RELATED})"
    return {
        f"{prefix}_ids": join_names(f"CAST({top_results}.id AS ARRAY<STRING>)"),
        f"{prefix}_titles": join_names(
            _media_type_expr(f"{top_results}.title", f"{top_results}.name")
        ),
    }


RELATED_TITLES = Section(
    f"recommendations {_RELATED_SCHEMA}, similar {_RELATED_SCHEMA}",
    _build_related_columns("recommended", "recommendations")
    | _build_related_columns("similar", "similar"),
)

ALL_SECTIONS = (
    BASICS,
    FILM,
    SERIES,
    SEASONS,
    CREDITS,
    ORIGINS,
    KEYWORDS,
    ALTERNATIVE_TITLES,
    RATING_AND_TRAILER,
    NATIVE_TEXTS,
    RELATED_TITLES,
)
