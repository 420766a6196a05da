"""Tests for card text formatting, using hand-built catalog rows."""

from datetime import date

import pytest

from marquee.functions.sql import string_array_literal
from marquee.plans.cards.badges import with_badges
from marquee.plans.cards.shaping import cards, credit_lines
from marquee.sources.schemas import CATALOG
from tests.support import make_df, values

TODAY = date(2026, 3, 15)
SERIES = {"media_type": "tv"}


@pytest.fixture
def titles(spark):
    def make_titles_df(*rows: dict):
        defaults = {"media_type": "movie", "year": "2020", "in_theaters": False}
        return make_df(
            spark, CATALOG, [defaults | {"id": id} | row for id, row in enumerate(rows)]
        )

    return make_titles_df


def values_ordered_by_id(df, column: str) -> list:
    return [value for _, value in values(df, "id", column)]


def test_duration_omits_missing_values(titles):
    movies = [{"runtime_minutes": minutes} for minutes in (125, 60, 45, 0, None)]
    all_fields = {
        "number_of_seasons": 3,
        "number_of_episodes": 24,
        "episode_runtime_minutes": 45,
    }
    series = [
        SERIES | all_fields,
        SERIES | all_fields | {"number_of_seasons": 0},
        SERIES,
    ]
    assert values_ordered_by_id(cards(titles(*movies, *series), TODAY), "duration") == [
        "2h 5min (125min)",
        "1h 0min (60min)",
        "45min",
        None,
        None,
        "3 temp · 24 ep · ~45 min/ep",
        "24 ep · ~45 min/ep",
        None,
    ]


def test_availability_shows_highest_priority_date(titles):
    upcoming = {"air_date": "2026-12-01"}
    episode = upcoming | {
        "next_episode_season_number": 2,
        "next_episode_air_date": "2026-03-20",
    }
    titles_df = titles(
        upcoming | {"in_theaters": True, "theater_end_date": "2026-04-01"},
        {"in_theaters": True, "theater_end_date": "2026-02-30"},
        episode | {"next_episode_number": 5},
        episode,
        {"air_date": "2026-03-15"},
    )
    assert values_ordered_by_id(
        cards(titles_df, TODAY, "availability"), "availability"
    ) == [
        "Em cartaz até 01/04",
        "Em cartaz",
        "T2 E5 estreia em 20/03",
        "Em breve · Dez de 2026",
        None,
    ]


def test_requested_badges_sort_first_and_providers_are_deduplicated(titles):
    title = {
        "genre_names": "A, B,, C, D, E, F, TERROR, Comedia",
        "streaming_providers": "Rio, Sol",
        "streaming_provider_logos": ", sol.png",
        "rent_buy_providers": "SOL, Mar+",
        "rent_buy_provider_logos": "other.png",
    }
    badges_df = with_badges(
        titles(title),
        string_array_literal(["terror", "comédia"]),
        string_array_literal(["+"]),
    )
    assert values(badges_df, "genre_badges.name") == [
        ["TERROR", "A", "B", "C", "D", "E"]
    ]
    badge_columns = [
        f"provider_badges.{field}" for field in ("name", "logo_url", "highlighted")
    ]
    assert values(badges_df, *badge_columns) == [
        (["Mar+", "Rio", "Sol"], ["", "", "sol.png"], [True, False, False])
    ]


def test_credit_lines_preserve_order_and_skip_empty_values(titles):
    title = {"editor": "Ana", "director": "Bia", "producer": "", "certification": "14"}
    credits_df = credit_lines(titles(title, {"certification": "PG"}))
    assert values_ordered_by_id(credits_df, "credit_lines") == [
        ["Diretor: Bia", "Montagem: Ana"],
        [],
    ]
    assert values_ordered_by_id(credits_df, "certification_text") == [
        "Não recomendado para menores de 14 anos",
        "PG",
    ]
