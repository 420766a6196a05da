"""Parse the three paginated feeds: yearly listings, now-playing films and daily changes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from marquee.functions.sql import literal, named
from marquee.operators.ranking import first_per_key
from marquee.sources.responses import (
    filter_valid_responses,
    parse_valid_responses,
    get_latest_responses,
    parse_body_sql,
)
from marquee.sources.schemas import LISTING_KEY_ID_FIRST, PARTITION, TITLE_KEY

PAGE_KEY = [*PARTITION, "page"]
IS_LISTING_PAGE = "feed = 'discover' AND year IS NOT NULL"

_LISTING_BODY_SCHEMA = """results ARRAY<STRUCT<
    id BIGINT, title STRING, name STRING, original_title STRING, original_name STRING,
    overview STRING, release_date STRING, first_air_date STRING, original_language STRING,
    adult BOOLEAN, genre_ids ARRAY<INT>, origin_country ARRAY<STRING>, popularity DOUBLE,
    vote_average DOUBLE, vote_count INT, poster_path STRING, backdrop_path STRING>>"""
_IDS_BODY_SCHEMA = "results ARRAY<STRUCT<id BIGINT>>"
_CINEMA_BODY_SCHEMA = (
    f"dates STRUCT<minimum STRING, maximum STRING>, {_IDS_BODY_SCHEMA}"
)


def get_latest_listing_pages(pages: DataFrame) -> DataFrame:
    """Return the latest valid response per media type, year and page."""
    return get_latest_responses(
        filter_valid_responses(pages.filter(IS_LISTING_PAGE)),
        PAGE_KEY,
        arrival="page_id",
    )


def parse_listing_records(pages: DataFrame) -> DataFrame:
    """Parse listing records, keeping the first per title and year by page and position.

    Expects one body per page. Series field names are normalized to their film equivalents. The
    year comes from the request, regardless of the record's own date.
    """
    results_expr = f"{parse_body_sql(_LISTING_BODY_SCHEMA)}.results"
    records = pages.selectExpr(
        *PAGE_KEY, f"posexplode({results_expr}) AS (position, record)"
    ).selectExpr(
        *PAGE_KEY,
        "position",
        *named(
            title="if(media_type = 'tv', record.name, record.title)",
            original_title="if(media_type = 'tv', record.original_name, record.original_title)",
            air_date="if(media_type = 'tv', record.first_air_date, record.release_date)",
        ),
        """record.* EXCEPT (
            title, name, original_title, original_name, release_date, first_air_date)""",
    )
    return first_per_key(
        records.filter("id IS NOT NULL"), LISTING_KEY_ID_FIRST, "page, position"
    )


def parse_cinema_snapshot(pages: DataFrame) -> DataFrame:
    """Return one row per now-playing film, with screening dates from the first page listing it."""
    now_playing_pages = pages.filter("feed = 'now_playing' AND media_type = 'movie'")
    parsed_pages = parse_valid_responses(
        now_playing_pages, _CINEMA_BODY_SCHEMA, "content"
    )
    films = get_latest_responses(parsed_pages, ["page"], arrival="page_id").selectExpr(
        "page",
        "explode(content.results.id) AS id",
        "content.dates.minimum AS theater_start_date",
        "content.dates.maximum AS theater_end_date",
    )
    return first_per_key(films.filter("id IS NOT NULL"), ["id"], "page").drop("page")


def parse_change_events(pages: DataFrame) -> DataFrame:
    """Return one row per title change event, with its ``change_date``. Supports streaming input."""
    change_pages = pages.filter("feed = 'changes' AND change_date IS NOT NULL")
    return (
        parse_valid_responses(change_pages, _IDS_BODY_SCHEMA, "content")
        .selectExpr("media_type", "change_date", "explode(content.results.id) AS id")
        .filter("id IS NOT NULL")
    )


def get_previous_week_range(run_date: date) -> tuple[date, date]:
    """Return inclusive bounds for the seven days before the run, so weekly runs leave no gaps."""
    return run_date - timedelta(days=7), run_date - timedelta(days=1)


def get_changed_titles(pages: DataFrame, run_date: date) -> DataFrame:
    """Return distinct titles changed in the seven days before the run, with that date range."""
    start, end = map(literal, get_previous_week_range(run_date))
    change_events = parse_change_events(
        pages.filter(f"change_date BETWEEN {start} AND {end}")
    )
    return change_events.selectExpr(
        *TITLE_KEY, *named(start_date=start, end_date=end)
    ).distinct()
