"""Format card fields, date labels and credit lines in Portuguese."""

from datetime import date

from pyspark.sql import DataFrame

from marquee.functions.dates import (
    format_adaptive_date,
    format_month_label,
    format_upcoming_date,
)
from marquee.functions.lists import filter_non_empty, split_stripped
from marquee.functions.sql import to_column_map, named, map_codes_to_labels
from marquee.functions.text import empty_to_null, add_prefix
from marquee.sources.schemas import TITLE_KEY

# User-facing labels for media types, credits (in display order) and age ratings.
TYPE_LABELS = {"movie": "Filme", "tv": "Série"}
CREDIT_LABELS = {
    "director": "Diretor",
    "created_by": "Criador(es)",
    "actor_names": "Elenco",
    "screenplay": "Roteiro",
    "music_composer": "Trilha sonora",
    "producer": "Produção",
    "cinematographer": "Fotografia",
    "editor": "Montagem",
}
AGE_RATINGS = {"L": "Livre para todas as idades"} | {
    age: f"Não recomendado para menores de {age} anos"
    for age in ("10", "12", "14", "16", "18")
}

DATE_LABELS = ["release_date", "upcoming_date", "theater_end_date", "next_episode_date"]

_FILM_DURATION = """CASE
    WHEN runtime_minutes >= 60 THEN concat(
        runtime_minutes DIV 60, 'h ', runtime_minutes % 60, 'min (', runtime_minutes, 'min)')
    WHEN runtime_minutes >= 1 THEN concat(runtime_minutes, 'min') END"""
_SERIES_DURATION = """nullif(concat_ws(' · ',
    if(number_of_seasons >= 1, concat(number_of_seasons, ' temp'), NULL),
    if(number_of_episodes >= 1, concat(number_of_episodes, ' ep'), NULL),
    if(episode_runtime_minutes >= 1, concat('~', episode_runtime_minutes, ' min/ep'), NULL)), '')"""
_AVAILABILITY = """coalesce(
    if(in_theaters, concat_ws(' até ', 'Em cartaz', theater_end_date), NULL),
    concat('T', next_episode_season_number, ' E', next_episode_number,
        ' estreia em ', next_episode_date),
    concat('Em breve · ', upcoming_date))"""


def with_date_labels(titles: DataFrame, today: date) -> DataFrame:
    """Format dates relative to ``today`` and add the highest-priority label as ``availability``."""
    label_cols = to_column_map(
        release_date=format_month_label("air_date"),
        upcoming_date=format_upcoming_date("air_date", today),
        theater_end_date=format_adaptive_date("theater_end_date", today),
        next_episode_date=format_adaptive_date("next_episode_air_date", today),
    )
    return titles.withColumns(label_cols).withColumns(
        to_column_map(availability=_AVAILABILITY)
    )


def _texts(*cols: str, **aliased_cols: str) -> list[str]:
    """Build select expressions for text columns, converting empty strings to null."""
    source_by_alias = dict(zip(cols, cols)) | aliased_cols
    return named(
        **{alias: empty_to_null(source) for alias, source in source_by_alias.items()}
    )


def cards(catalog: DataFrame, today: date, *extra_exprs: str) -> DataFrame:
    """Select the display card fields for each catalog row, plus any SQL ``extra_exprs``."""
    type_label = map_codes_to_labels("media_type", TYPE_LABELS)
    release_label = "coalesce(release_date, concat('(', year, ')'))"
    return with_date_labels(catalog, today).selectExpr(
        *TITLE_KEY,
        "title",
        *named(
            type_label=type_label,
            year="try_cast(year AS INT)",
            genres=filter_non_empty(split_stripped("genre_names")),
            overview="coalesce(overview, '')",
            rating="vote_average",
        ),
        *_texts("poster_url", "backdrop_url"),
        *named(
            duration=f"if(media_type = 'tv', {_SERIES_DURATION}, {_FILM_DURATION})",
            meta_line=f"concat({type_label}, ' · ', {release_label})",
        ),
        "release_date",
        "upcoming_date",
        *_texts("streaming_providers", "streaming_provider_logos"),
        "in_theaters",
        "theater_end_date",
        "next_episode_season_number",
        "next_episode_number",
        "next_episode_date",
        *_texts("tagline", "actor_names", "director"),
        *_texts(
            writers="screenplay", composer="music_composer", keywords="keywords_pt"
        ),
        *_texts("certification", "trailer_url", collection="collection_name"),
        *_texts("production_companies", "production_countries"),
        *_texts(
            "producer", "cinematographer", "editor", "networks", creators="created_by"
        ),
        *_texts("rent_buy_providers", "rent_buy_provider_logos"),
        *_texts("recommended_titles", "similar_titles", "alternative_titles"),
        *extra_exprs,
    )


def credit_lines(details: DataFrame) -> DataFrame:
    """Return each title's non-empty credits as labeled lines, and its age rating description."""
    line_exprs = (
        add_prefix(f"{label}: ", empty_to_null(column))
        for column, label in CREDIT_LABELS.items()
    )
    return details.selectExpr(
        *TITLE_KEY,
        *named(
            credit_lines=f"array_compact(array({', '.join(line_exprs)}))",
            certification_text=map_codes_to_labels("certification", AGE_RATINGS),
        ),
    )
