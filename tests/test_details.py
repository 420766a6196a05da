"""Tests for flattening API responses. All names and response bodies are synthetic."""

import json

import pytest

from marquee.plans.details import queries, sections
from marquee.plans.details.flatten import get_fetched_details
from marquee.sources.schemas import DETAIL_RESPONSES, OFFER_RESPONSES
from tests.support import NOON, make_df, records, values


@pytest.fixture
def flat(spark):
    def flatten_section(
        section: sections.Section, body: dict, media_type: str = "movie"
    ) -> dict:
        response = {"response_id": 1, "id": 1, "fetched_at": NOON, "status": 200}
        response |= {"media_type": media_type, "body": json.dumps(body)}
        (row,) = records(
            get_fetched_details(make_df(spark, DETAIL_RESPONSES, [response]), [section])
        )
        return row

    return flatten_section


def test_cast_limit_is_applied_before_dropping_unnamed_actors(flat):
    cast = [("Late", None), ("B", 1), ("", 0), ("C", 1), ("D", 2), ("E", 998)]
    crew = [
        ("A", "Writer"),
        ("B", "Screenplay"),
        ("A", "Screenplay"),
        *[("C", "Director")] * 2,
    ]
    crew += [(name, "Producer") for name in ("P", "P", None, "Q", "R", "S")]
    credits = {
        "cast": [{"name": name, "order": order} for name, order in cast],
        "crew": [{"name": name, "job": job} for name, job in crew],
    }
    row = flat(sections.CREDITS, {"credits": credits})
    assert (row["actor_names"], row["director"]) == ("B, C, D, E", "C, C")
    assert (row["screenplay"], row["producer"], row["editor"]) == (
        "A, B",
        "P, Q, R",
        None,
    )


def test_movie_uses_any_regional_rating_and_series_uses_only_first(flat):
    ratings = [("US", "R"), ("BR", ""), ("BR", "14")]
    entries = [
        {
            "iso_3166_1": region,
            "rating": rating,
            "release_dates": [{"certification": rating}],
        }
        for region, rating in ratings
    ]
    trailer = {"type": "Trailer", "site": "YouTube"}
    body = {
        "release_dates": {"results": entries},
        "content_ratings": {"results": entries},
        "videos": {
            "results": [
                trailer | {"key": "a"},
                trailer | {"key": "b", "official": True},
            ]
        },
    }
    movie = flat(sections.RATING_AND_TRAILER, body)
    assert (movie["certification"], movie["trailer_url"]) == (
        "14",
        f"{sections.VIDEO_URL}b",
    )
    assert flat(sections.RATING_AND_TRAILER, body, "tv")["certification"] is None


def test_season_lists_stay_aligned(flat):
    seasons = [{"season_number": 0, "air_date": "2021-04-09"}, None, {"name": "Two"}]
    row = flat(sections.SEASONS, {"seasons": seasons}, "tv")
    assert (row["season_count"], row["season_numbers"]) == (3, "0, , ")
    assert (row["season_air_dates"], row["season_names"]) == (
        "2021-04-09, , ",
        ", , Two",
    )


def test_related_titles_are_limited_to_ten_before_filtering(flat):
    results = [{"title": "No id"}, *({"id": id} for id in range(1, 12))]
    row = flat(sections.RELATED_TITLES, {"similar": {"results": results}})
    assert (row["similar_ids"], row["similar_titles"]) == (
        "1, 2, 3, 4, 5, 6, 7, 8, 9",
        "No id",
    )


def test_later_failure_does_not_override_successful_response(spark, scenario):
    scenario.offer(1, 10, 10)
    scenario.respond(OFFER_RESPONSES, '{"results": {}', minute=1, id=1)
    scenario.offer(2, 20)
    scenario.respond(OFFER_RESPONSES, {"results": {"US": {}}}, minute=1, id=2)
    scenario.offer(3, 30, status=500)
    scenario.respond(OFFER_RESPONSES, " ", minute=1, id=3)
    offers_df = queries.flatten_watch_offers(spark, scenario.folder)
    assert values(offers_df, "id", "provider_id") == [(1, 10), (1, 10)]
    failures_df = queries.response_failures(spark, scenario.folder)
    assert values(failures_df, "id", "attempts", "reason") == [(3, 2, "empty_body")]
