"""Tests for the output and write scope of the details, offers, repair, changes and rotation jobs."""

from datetime import date

from marquee.language.services import SingleTextService
from marquee.plans.enrichment import cycles, merge, queries
from marquee.plans.enrichment.repair import repair
from marquee.plans.ingest.listing import export_changed_titles
from marquee.plans.run import FallbackServices, Run
from marquee.plans.statements import load_statement
from marquee.plans.translation.fields import UNTRANSLATED
from marquee.sources.inputs import InputTables
from marquee.sources.schemas import (
    DETAIL_RESPONSES,
    DETAILS,
    LISTING,
    LISTING_PAGES,
    OFFERS,
    QUALITY_RESULTS,
)
from tests.support import (
    assert_same_rows,
    database,
    fetch_rows,
    list_data_files,
    records,
    values,
)

FRESH, OLD = date(2026, 3, 1), date(2026, 2, 28)


def test_upserted_rows_include_all_flattened_and_translated_columns(spark, rough_dir):
    run = Run.isolated(spark, rough_dir)
    max_existing_row_id = max(values(run.inputs.read(DETAILS), "row_id"))
    merge.upsert_details(run, run.inputs.read(DETAIL_RESPONSES))
    expected = fetch_rows(database(rough_dir), load_statement("fetched_details_rows"))
    upserted_df = run.warehouse.read(DETAILS).filter(f"row_id > {max_existing_row_id}")
    assert_same_rows(records(upserted_df.selectExpr(*expected[0])), expected)


def test_fresh_titles_are_refreshed_only_when_forced(scenario):
    scenario.store(LISTING, {"id": 1})
    scenario.store(DETAILS, {"id": 1, "processed_date": FRESH, "runtime": 80})
    scenario.respond(
        DETAIL_RESPONSES, {"release_date": "2024-12-31", "runtime": 90}, id=1
    )
    assert merge.enrich(scenario.run()).partitions == set()
    assert not list_data_files(scenario.warehouse_path)

    assert merge.enrich(scenario.run(), force=True).partitions == {("movie", "2024")}
    assert values(scenario.run().warehouse.read(DETAILS), "year", "runtime") == [
        ("2024", 90),
        ("2025", 80),
    ]


def test_missing_stored_table_reads_as_empty(spark, tmp_path):
    assert values(InputTables(spark, str(tmp_path)).stored(DETAILS)) == []


def test_stale_offers_are_deleted_only_from_partitions_with_fetched_data(scenario):
    scenario.store(LISTING, {"id": 1}, {"id": 2}, {"id": 3}, {"id": 4, "year": "2024"})
    scenario.store(
        OFFERS,
        {"id": 1, "provider_id": 10, "updated_date": FRESH},
        {"id": 1, "provider_id": 11, "updated_date": OLD},
        {"id": 2, "provider_id": 20, "updated_date": None},
        {"id": 3, "provider_id": 30, "updated_date": FRESH},
        {"id": 4, "provider_id": 40, "updated_date": OLD, "year": "2024"},
    )
    assert merge.refresh_offers(scenario.run()).partitions == set()

    scenario.offer(1, 12)
    scenario.offer(2, 21, status=500)
    scenario.offer(3, 31)
    assert merge.refresh_offers(scenario.run()).partitions == {("movie", "2025")}
    assert values(scenario.run().warehouse.read(OFFERS), "provider_id") == [12, 30, 40]


def test_repair_rewrites_only_partitions_with_duplicates(scenario):
    scenario.store(
        DETAILS,
        {"id": 1, "director": "undated"},
        {"id": 1, "director": "dated", "processed_date": FRESH},
        {"id": 1, "director": "elsewhere", "year": "2024"},
    )
    warehouse = scenario.run().warehouse
    assert values(repair(warehouse, DETAILS), "year", "removed") == [("2025", 1)]
    assert values(warehouse.read(DETAILS), "director") == ["elsewhere", "undated"]
    written_files = list_data_files(scenario.warehouse_path)
    assert all("year=2025" in path for path in written_files)
    assert values(repair(warehouse, DETAILS)) == []
    assert list_data_files(scenario.warehouse_path) == written_files


def test_changes_missing_from_listing_are_only_audited(scenario):
    scenario.store(LISTING, {"id": 1, "media_type": "tv"})
    changes = {"results": [{"id": 1}]}
    scenario.respond(
        LISTING_PAGES, changes, feed="changes", page=1, change_date=date(2026, 3, 8)
    )
    run = scenario.run()
    export_changed_titles(run)
    assert values(cycles.run_changes_cycle(run)) == []
    assert values(run.warehouse.read_json(cycles.DISCARDED_IDS)) == [
        ("movie", run.date, 1)
    ]
    folders = {
        path.split("/media_type")[0]
        for path in list_data_files(scenario.warehouse_path)
    }
    assert folders == {"changed_ids", "audit/discarded_ids"}


def test_audit_records_ambiguous_titles_with_their_years(scenario):
    scenario.store(LISTING, {"id": 1}, {"id": 1, "year": "2024"})
    run = scenario.run()
    cycles.audit_changes(run, run.spark.sql("SELECT 'movie' AS media_type, 1L AS id"))
    assert values(run.warehouse.read_json(cycles.AMBIGUOUS_IDS), "id", "years") == [
        (1, ["2024", "2025"])
    ]


def test_rotation_wraps_around():
    assert cycles.next_rotation_years({"movie": 2022, "tv": 2023}, 2026) == {
        "movie": 2023,
        "tv": 2000,
    }
    assert cycles.next_rotation_years({"tv": None}, 2026) == {"movie": 2000, "tv": 2000}


def test_rotation_refreshes_next_year_checks_quality_and_saves_state(scenario):
    scenario.job_file("state/rotation.json", {"movie": 2009})
    scenario.store(LISTING, {"id": 1, "year": "2010"}, {"id": 1, "year": "2010"})
    scenario.store(DETAILS, {"id": 1, "year": "2010", "processed_date": FRESH})
    scenario.respond(DETAIL_RESPONSES, {"release_date": "2010", "runtime": 90}, id=1)
    cycles.run_rotation(scenario.run())
    warehouse = scenario.run().warehouse
    assert values(warehouse.read(DETAILS), "runtime") == [90]
    assert values(warehouse.read(LISTING), "id") == [1]
    assert set(values(warehouse.read(QUALITY_RESULTS), "year")) == {"2010"}
    assert warehouse.load_state(cycles.ROTATION_STATE) == {"movie": 2010, "tv": 2000}


def test_changes_cycle_writes_details_offers_and_quality_results_to_new_year(scenario):
    scenario.store(LISTING, {"id": 1}, {"id": 2})
    scenario.store(DETAILS, {"id": 1, "processed_date": FRESH, "runtime": 80})
    changes = {"results": [{"id": 1}, {"id": 2}]}
    scenario.respond(
        LISTING_PAGES, changes, feed="changes", page=1, change_date=date(2026, 3, 8)
    )
    scenario.respond(
        DETAIL_RESPONSES, {"release_date": "2024-05-01", "runtime": 90}, id=1
    )
    scenario.offer(1, 10, 10)
    run = scenario.run()
    export_changed_titles(run)
    assert values(cycles.run_changes_cycle(run), "id", "year") == [
        (1, "2024"),
        (2, None),
    ]
    assert values(run.warehouse.read(DETAILS), "year", "runtime") == [
        ("2024", 90),
        ("2025", 80),
    ]
    assert values(run.warehouse.read(OFFERS), "year", "provider_id") == [("2024", 10)]
    checked_partitions = set(
        values(run.warehouse.read(QUALITY_RESULTS), "source_table", "year")
    )
    assert checked_partitions == {
        ("details_movie", "2024"),
        ("watch_providers_movie", "2024"),
    }


def test_enrichment_cycle_refreshes_and_checks_quality_but_repairs_only_last_year(
    scenario,
):
    scenario.store(LISTING, *[{"id": 1}, {"id": 2, "year": "2026"}] * 2)
    scenario.respond(DETAIL_RESPONSES, {"release_date": "2025", "runtime": -1}, id=1)
    scenario.offer(2, 10, 10)
    run = scenario.run()
    cycles.run_enrichment_cycle(run)
    assert values(run.warehouse.read(LISTING), "id") == [1, 1, 2]
    assert values(run.warehouse.read(OFFERS), "id", "updated_date") == [(2, run.date)]
    assert values(
        run.warehouse.read(QUALITY_RESULTS).filter("outcome = 'Failed'"), "rule"
    ) == [
        'ColumnValues "runtime" >= 0',
        'Uniqueness "id" "provider_id" "provider_type" = 1',
    ]


def test_fallback_budget_per_listing_year_prioritizes_overviews_then_keywords(
    spark, scenario
):
    scenario.store(LISTING, {"id": 1}, {"id": 2}, {"id": 3}, {"id": 3, "year": "2020"})
    text_fields = {"tagline": "dog", "keywords": {"keywords": [{"name": "dog"}]}}
    bodies = {
        1: text_fields,
        2: {"overview": "dog dog"},
        3: text_fields | {"overview": "cat"},
    }
    for id, body in bodies.items():
        scenario.respond(DETAIL_RESPONSES, {"release_date": "1999", **body}, id=id)
    attempted_df = queries.enrich_with_fallbacks(
        spark, scenario.folder, budget=11
    ).filter("attempts > 0")
    assert values(
        attempted_df, "id", "field", "run_year", "text_pt", "origin", "remaining"
    ) == [
        (1, "keywords", "2025", "cão", "fallback", 1),
        (1, "tagline", "2025", "dog", "over_budget", 1),
        (2, "overview", "2025", "cão cão", "fallback", 4),
        (3, "keywords", "2020", "cão", "fallback", 8),
        (3, "overview", "2020", "gato", "primary", None),
        (3, "tagline", "2020", "cão", "fallback", 5),
    ]


def test_enrich_with_both_fallbacks_distinguishes_errors_from_failed_translations(
    scenario,
):
    overviews = {1: "xx", 2: "dog", 3: "zebra", 4: "dog dog dog"}
    for id, overview in overviews.items():
        scenario.store(LISTING, {"id": id})
        scenario.respond(
            DETAIL_RESPONSES, {"release_date": "2025", "overview": overview}, id=id
        )
    # Stub services; the translator raises KeyError for any unmapped text.
    detector = SingleTextService(lambda text: {"xx": "eo", "yy": "pt"}[text])
    translator = SingleTextService(lambda text: {"xx": "yy", "zebra": "zebra"}[text])
    run = scenario.run(fallbacks=FallbackServices(detector, translator, budget=12))
    merge.enrich(run)
    state_columns = ("overview_detected_language_en", "overview_translation_attempts")
    assert values(
        run.warehouse.read(DETAILS), "id", *state_columns, "overview_needs_translation"
    ) == [
        (1, "eo", 1, False),
        (2, "en", 0, True),
        (3, "en", 1, True),
        (4, "en", 1, True),
    ]
    assert values(run.warehouse.read_json(UNTRANSLATED), "id", "outcome", "error") == [
        (2, "error", "KeyError: 'dog'"),
        (3, "failed", None),
        (4, "over_budget", None),
    ]
