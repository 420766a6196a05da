"""Tests comparing graph reports with brute-force results and approximations with exact values."""

from bisect import bisect_left, bisect_right
from datetime import date

from marquee.plans.insights import queries
from marquee.plans.statements import load_statement
from marquee.sources.schemas import (
    DETAILS,
    LISTING,
    OFFERS,
    PROVIDER_REFS,
    REFERENCE_NAMES,
)
from tests import brute_force
from tests.support import database, fetch_rows, records, values


def load_titles_and_links(data_dir: str, column: str) -> tuple[dict, list[tuple]]:
    rows = fetch_rows(
        database(data_dir),
        f"""SELECT media_type, id, in_theaters, next_episode_air_date, {column} AS ids
        FROM ({load_statement("title_theater_status")})
        LEFT JOIN ({load_statement("current_details_rows")}) USING (media_type, id)""",
    )
    titles = {(row["media_type"], row["id"]): row for row in rows}
    edges = [
        (title_key, (title_key[0], int(related_id)))
        for title_key, row in titles.items()
        for related_id in (row["ids"] or "").split(", ")
        if related_id.isdigit() and (title_key[0], int(related_id)) in titles
    ]
    return titles, edges


def test_similar_title_groups_match_brute_force_connected_components(spark, data_dir):
    titles, edges = load_titles_and_links(data_dir, "similar_ids")
    components = {
        title_key: {title_key} for title_key in titles
    } | brute_force.components(edges)
    expected = [
        (*title_key, min(nodes)[1], len(nodes))
        for title_key, nodes in components.items()
    ]
    assert values(queries.similar_title_groups(spark, data_dir)) == sorted(expected)


def test_recommendation_reach_matches_brute_force_shortest_paths(spark, data_dir):
    titles, edges = load_titles_and_links(data_dir, "recommended_ids")
    sources = [
        title_key
        for title_key, row in titles.items()
        if row["in_theaters"]
        or (row["media_type"] == "tv" and row["next_episode_air_date"])
    ]
    nearest_sources = dict.fromkeys(
        titles, (None, (None, None))
    ) | brute_force.find_nearest_sources(edges, sources)
    expected = [
        (*title_key, hops, source[1])
        for title_key, (hops, source) in nearest_sources.items()
    ]
    assert values(queries.recommendation_reach(spark, data_dir)) == sorted(expected)


def test_approx_provider_reach_is_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = database(data_dir).sql("""SELECT
            provider_id, coalesce(provider_type, 'all'), count(*), count(DISTINCT (media_type, id))
        FROM watch_offers
        WHERE provider_id NOT NULL AND provider_type IN ('flatrate', 'rent', 'buy')
        GROUP BY provider_id, ROLLUP (provider_type)""")
    estimates = values(queries.approx_provider_reach(spark, data_dir))
    pairs = list(zip(estimates, sorted(exact_counts.fetchall()), strict=True))
    assert all(estimated[:3] == exact[:3] for estimated, exact in pairs)
    errors = [(abs(estimated[3] - exact[3]), exact[3]) for estimated, exact in pairs]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_approx_popularity_quantiles_are_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    groups = database(data_dir).sql(
        """SELECT media_type, coalesce(year, 'all'), list(popularity ORDER BY popularity)
        FROM discover_titles WHERE popularity NOT NULL GROUP BY media_type, ROLLUP (year)"""
    )
    values_by_group = {
        (media_type, year): sorted_values
        for media_type, year, sorted_values in groups.fetchall()
    }
    for row in records(queries.approx_popularity_quantiles(spark, data_dir)):
        sorted_values = values_by_group.pop((row["media_type"], row["year"]))
        assert (row["row_count"], row["lowest"], row["highest"]) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(sorted_values, row[column]) + 1
            max_rank = bisect_right(sorted_values, row[column])
            tolerance = 0.005 * len(sorted_values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )
    assert not values_by_group


def offer(id: int, provider_id: int, **overrides) -> dict:
    defaults = {"provider_type": "flatrate", "provider_name": f"P{provider_id}"}
    return {"id": id, "provider_id": provider_id} | defaults | overrides


def test_coverage_counts_each_title_once(spark, scenario):
    scenario.store(
        LISTING, {"id": 1}, {"id": 1}, {"id": 2, "overview_detected_language": "pt"}
    )
    scenario.store(
        DETAILS, {"id": 1, "year": "2024", "processed_date": date(2026, 3, 1)}
    )
    scenario.store(OFFERS, offer(1, 7), offer(1, 8), offer(2, 7, provider_type="rent"))
    coverage_df = queries.catalog_coverage(spark, scenario.folder)
    assert values(coverage_df) == [("movie", "2025", 2, 1, 1, 1, 1, 1)]


def test_provider_top_titles_ranks_current_titles_meeting_min_rating(spark, scenario):
    scores = {1: (6.0, 1.0), 2: (9.0, 5.0), 3: (5.99, 9.0)}
    for id, (vote_average, popularity) in scores.items():
        scenario.store(
            LISTING, {"id": id, "vote_average": vote_average, "popularity": popularity}
        )
    scenario.store(
        OFFERS, *(offer(id, 7) for id in (1, 1, 2, 3, 4)), offer(1, 8, year="2020")
    )
    ranked_df = queries.provider_top_titles(spark, scenario.folder)
    assert values(ranked_df, "provider_id", "rank", "id", "provider_titles") == [
        (7, 1, 2, 2),
        (7, 2, 1, 2),
    ]


def test_offer_changes_ignore_provider_renames(spark, scenario):
    scenario.store(OFFERS, offer(1, 7, provider_name="Old"), offer(1, 8), offer(2, 8))
    scenario.offer(1, 7, 9)
    changes_df = queries.offer_changes(spark, scenario.folder)
    assert values(changes_df, "id", "provider_id", "change") == [
        (1, 8, "removed"),
        (1, 9, "added"),
    ]


def test_unresolved_references_are_reported_with_current_provider_name(spark, scenario):
    scenario.store(LISTING, {"id": 1, "genre_ids": [7, 9, 9], "original_language": ""})
    scenario.store(OFFERS, offer(1, 7, provider_name="Old"), offer(1, 7), offer(2, 8))
    scenario.add(
        PROVIDER_REFS, [{"provider_id": 7, "media_type": "tv", "provider_name": "P7"}]
    )
    scenario.add(
        REFERENCE_NAMES,
        [{"row_id": 1, "kind": "genre_tv", "code": "7", "name": "Drama"}],
    )
    assert values(queries.unresolved_references(spark, scenario.folder)) == [
        ("genre", "9", 1, None),
        ("language", "", 1, None),
        ("provider", "Old", 1, "P7"),
    ]
