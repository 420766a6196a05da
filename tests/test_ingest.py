"""Tests for ingest job output, including that failed fetches leave stored tables unchanged."""

import json
from datetime import date

from marquee.plans.ingest import landing, listing, pages, queries
from marquee.plans.ingest.references import ingest_references
from marquee.sources.schemas import (
    GENRES,
    LISTING,
    LISTING_PAGES,
    NOW_PLAYING,
    QUALITY_RESULTS,
    REFERENCE_NAMES,
)
from tests.support import values


def test_landing_overwrites_page_and_reports_failed_years(scenario):
    def run_landing():
        run = scenario.run()
        return values(landing.land_pages(run.warehouse, run.inputs.read(LISTING_PAGES)))

    scenario.list_page(1, None, 1)
    scenario.list_page(2, page=2, status=500)
    scenario.list_page(3, year="2024", status=429)
    assert run_landing() == [
        ("movie", "2024", 0, 1, 0, "failed"),
        ("movie", "2025", 1, 1, 3, "landed"),
    ]

    results = [{"id": 4, "title": "Ação 🍿", "unknown": {"kept": [1.5]}}]
    scenario.respond(
        LISTING_PAGES,
        {"results": results},
        minute=1,
        feed="discover",
        year="2025",
        page=1,
    )
    run_landing()
    (file,) = (
        path for path in (scenario.warehouse_path / "raw").rglob("*") if path.is_file()
    )
    assert file.parts[-3:] == ("media_type=movie", "year=2025", "page_0001.json")
    assert json.loads(file.read_text(encoding="utf-8")) == results


def test_listing_ingest_writes_and_validates_only_requested_years(scenario):
    scenario.store(
        LISTING, {"id": 1}, {"id": 2, "year": "2024"}, {"id": 3, "year": "2023"}
    )
    scenario.list_page(5, 6, 5)
    scenario.list_page(7, year="2024")
    scenario.list_page(None, year="2023")
    run = scenario.run()
    assert listing.ingest_listing(run, ["movie"], [2023, 2025]) == {("movie", "2025")}
    ids_in_storage_order = [
        id for _, id in values(run.warehouse.read(LISTING), "row_id", "id")
    ]
    assert ids_in_storage_order[:2] == [2, 3]
    assert sorted(ids_in_storage_order[2:]) == [5, 6]
    assert set(values(run.warehouse.read(QUALITY_RESULTS), "year")) == {"2025"}


def test_cinema_snapshot_is_unchanged_when_no_page_is_valid(scenario):
    scenario.add(NOW_PLAYING, [{"id": 1}])
    # Simulate a truncated response body.
    scenario.respond(
        LISTING_PAGES, '{"results": [{"id": 2}]', feed="now_playing", page=1
    )
    assert not listing.ingest_cinema_snapshot(scenario.run())
    assert values(scenario.run().warehouse.read(NOW_PLAYING), "id") == [1]

    scenario.respond(
        LISTING_PAGES, {"results": [{"id": 3}]}, feed="now_playing", page=1
    )
    assert listing.ingest_cinema_snapshot(scenario.run())
    assert values(scenario.run().warehouse.read(NOW_PLAYING), "id") == [3]


def test_reference_table_is_unchanged_when_source_file_is_missing(scenario):
    existing_rows = [
        {"row_id": 1, "kind": table.name, "code": "1", "name": "Old"}
        for table in GENRES.values()
    ]
    scenario.add(REFERENCE_NAMES, existing_rows)
    scenario.job_file("genres/tv.json", [{"id": 2, "name": "Sátira"}, None])
    run = scenario.run()
    assert ingest_references(run) == [GENRES["tv"]]
    assert values(run.warehouse.read(GENRES["movie"]), "name") == ["Old"]
    assert values(run.warehouse.read(GENRES["tv"]), "name") == [None, "Sátira"]
    assert set(values(run.warehouse.read(QUALITY_RESULTS), "source_table", "year")) == {
        ("genre_tv", "sem_ano")
    }


def test_weekly_windows_have_no_gaps_or_overlaps():
    assert pages.get_previous_week_range(date(2026, 3, 15)) == (
        date(2026, 3, 8),
        date(2026, 3, 14),
    )
    assert pages.get_previous_week_range(date(2026, 3, 22)) == (
        date(2026, 3, 15),
        date(2026, 3, 21),
    )


def test_replay_returns_titles_from_latest_successful_fetch_per_page(spark, scenario):
    scenario.list_page(1, 2)
    scenario.list_page(2, 3, None, minute=1)
    scenario.list_page(4, minute=2, status=500)
    scenario.list_page(3, 5, page=2)
    assert values(queries.replay_landed_pages(spark, scenario.folder), "id") == [
        2,
        3,
        5,
    ]
