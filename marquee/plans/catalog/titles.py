"""Select each title's latest listing row and details, and derive its display columns."""

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map, map_codes_to_labels
from marquee.functions.text import add_prefix, trim_or_default
from marquee.operators.ranking import first_per_key
from marquee.sources.schemas import TITLE_KEY_ID_FIRST

IMAGE_HOST = "https://img.example"

# Sort columns for deduplicating a title's listing rows; the row with the highest values is kept.
LISTING_PRECEDENCE = ("year", "popularity", "row_id")

# Portuguese labels for the source's status and series type codes.
STATUS_LABELS = {
    "Released": "Lançado",
    "Post Production": "Pós-Produção",
    "In Production": "Em Produção",
    "Planned": "Planejado",
    "Canceled": "Cancelado",
    "Rumored": "Rumor",
    "Returning Series": "Em Exibição",
    "Ended": "Encerrada",
    "Pilot": "Piloto",
}
SERIES_TYPE_LABELS = {
    "Documentary": "Documentário",
    "Miniseries": "Minissérie",
    "News": "Notícias",
    "Reality": "Reality Show",
    "Scripted": "Roteirizada",
    "Video": "Vídeo",
}


def get_listed_titles(listing: DataFrame) -> DataFrame:
    """Return the distinct title keys in the listing."""
    return listing.filter("id IS NOT NULL").selectExpr(*TITLE_KEY_ID_FIRST).distinct()


def get_latest_listing_rows(listing: DataFrame) -> DataFrame:
    """Return each title's top listing row by descending year, popularity and row ID."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in LISTING_PRECEDENCE)
    return first_per_key(listing.filter("id IS NOT NULL"), TITLE_KEY_ID_FIRST, order_by)


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return each title's most recently processed details row across all years."""
    return first_per_key(
        details, TITLE_KEY_ID_FIRST, "processed_date DESC NULLS LAST, row_id DESC"
    )


def localize_details(details: DataFrame) -> DataFrame:
    """Prefer the Portuguese tagline and collection, map codes to labels and add runtime columns."""
    return details.withColumns(
        to_column_map(
            runtime_minutes="runtime",
            episode_runtime_minutes="get(episode_run_time, 0)",
            tagline="coalesce(tagline_pt, tagline)",
            collection_name="coalesce(collection_name_pt, collection_name)",
            title_status=map_codes_to_labels("status", STATUS_LABELS),
            tv_type=map_codes_to_labels("tv_type", SERIES_TYPE_LABELS),
        )
    )


def join_titles_with_details(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Left join the latest listing rows to details, prefixing conflicting columns with ``details_``.

    Both sides are deduplicated by title key first, and the join reuses those two shuffles.
    """
    column_renames = {
        name: f"details_{name}" for name in ("row_id", "year", "origin_country")
    }
    localized_details = localize_details(
        get_latest_details(details)
    ).withColumnsRenamed(column_renames)
    return get_latest_listing_rows(listing).join(
        localized_details, TITLE_KEY_ID_FIRST, "left"
    )


def with_display_texts(titles: DataFrame) -> DataFrame:
    """Derive the display name, overview and image URLs, and round the rating.

    The source sometimes silently returns text in another language, so the listing's overview
    is used only if it was detected as Portuguese.
    """
    portuguese_overview = "if(overview_detected_language = 'pt', overview, NULL)"
    poster_path = trim_or_default("poster_path", "poster_path_en")
    backdrop_path = trim_or_default("backdrop_path", "backdrop_path_en")
    return titles.withColumns(
        to_column_map(
            title=trim_or_default("title", "original_title"),
            overview=trim_or_default(portuguese_overview, "overview_pt", "overview_en"),
            poster_url=add_prefix(f"{IMAGE_HOST}/w342", poster_path),
            backdrop_url=add_prefix(f"{IMAGE_HOST}/w780", backdrop_path),
            vote_average="round(vote_average, 2)",
        )
    )


def with_theater_status(titles: DataFrame, now_playing: DataFrame) -> DataFrame:
    """Flag films currently in theaters and add the screening period with the latest end date."""
    latest_screenings = (
        now_playing.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*columns(screening="max(struct(theater_end_date, theater_start_date))"))
        .selectExpr("*", "'movie' AS media_type")
    )
    status_columns = to_column_map(
        in_theaters="screening IS NOT NULL",
        theater_start_date="screening.theater_start_date",
        theater_end_date="screening.theater_end_date",
    )
    return (
        titles.join(latest_screenings, TITLE_KEY_ID_FIRST, "left")
        .withColumns(status_columns)
        .drop("screening")
    )
