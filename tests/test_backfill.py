"""Tests for backfill checkpoint recovery and per-unit failure isolation."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from marquee.plans.backfill import changes, history, maintenance
from marquee.plans.backfill.units import Checkpoint, run_units
from marquee.sources.schemas import (
    CATALOG,
    DETAIL_RESPONSES,
    DETAILS,
    LISTING,
    LISTING_PAGES,
    OFFERS,
    QUALITY_RESULTS,
)
from marquee.sources.tables import Table
from tests.support import list_data_files, values

YEARS = range(2024, 2026)


def completed(scenario, name: str, years: range = YEARS) -> set[str]:
    return Checkpoint(scenario.run().warehouse, name, years).completed


def test_checkpoint_for_different_year_range_is_ignored(scenario):
    scenario.job_file(
        "checkpoints/x.json",
        {"start_year": 2024, "end_year": 2025, "completed": ["a:2024"]},
    )
    assert completed(scenario, "x") == {"a:2024"}
    assert completed(scenario, "x", range(2023, 2026)) == set()


def test_restart_runs_only_failed_and_pending_units(spark, scenario):
    processed_units = []

    def run_backfill(errors: dict, units_per_step=None):
        def process_units(units):
            for unit in units:
                if unit in errors:
                    raise errors[unit]
            processed_units.extend(units)
            return spark.range(0)

        return run_units(
            Checkpoint(scenario.run().warehouse, "x", YEARS),
            "ab",
            process_units,
            units_per_step,
        )

    with pytest.raises(KeyboardInterrupt):
        run_backfill({("b", "2024"): KeyboardInterrupt}, units_per_step=1)
    progress = run_backfill({("b", "2024"): OSError})
    assert list(progress.states.values()) == ["skipped", "failed", "done", "done"]
    assert run_backfill({}).succeeded
    assert processed_units == [
        ("a", "2024"),
        ("a", "2025"),
        ("b", "2025"),
        ("b", "2024"),
    ]


def test_history_rebuild_is_blocked_by_failed_year_and_resumes(scenario):
    years = range(2025, 2026)
    scenario.list_page(1)
    scenario.respond(
        DETAIL_RESPONSES, {"release_date": "2025-01-01", "runtime": 90}, id=1
    )
    stages = history.rebuild_history(scenario.run(), years)
    assert [list(progress.states.values()) for progress in stages.values()] == [
        ["done", "failed"],
        ["blocked", "blocked"],
    ]
    assert {
        path.split("/")[0] for path in list_data_files(scenario.warehouse_path)
    } == {LISTING.name}

    scenario.list_page(2, media_type="tv")
    stages = history.rebuild_history(scenario.run(), years)
    assert list(stages["discover"].states.values()) == ["skipped", "done"]
    warehouse = scenario.run().warehouse
    assert values(warehouse.read(CATALOG), "id", "runtime_minutes") == [
        (1, 90),
        (2, None),
    ]
    checked_tables = set(values(warehouse.read(QUALITY_RESULTS), "source_table"))
    assert checked_tables == {"discover_movie", "discover_tv", "details_movie"}
    for name in ("history", "history_discover", "history_enrichment"):
        assert completed(scenario, name, years) == set()


def test_migration_drops_old_column_only_from_migrated_partitions(scenario):
    old_date = date(2020, 1, 1)
    new_date = date(2026, 1, 1)
    scenario.store(
        DETAILS,
        {"id": 1, "dt_processamento": old_date},
        {"id": 2, "dt_processamento": old_date, "processed_date": new_date},
        {"id": 3, "year": "2024"},
    )
    table = scenario.run().warehouse.table(DETAILS)
    table.overwrite(table.read())
    maintenance.migrate_column(table, "dt_processamento", "processed_date")
    assert values(table.read(), "id", "processed_date") == [
        (1, old_date),
        (2, new_date),
        (3, None),
    ]
    files = [
        scenario.warehouse_path / path
        for path in list_data_files(scenario.warehouse_path)
    ]
    has_old_column = {
        file.parent.name: "dt_processamento" in pq.read_schema(file).names
        for file in files
    }
    assert has_old_column == {"year=2024": True, "year=2025": False}


def test_translation_backfill_saves_state_publishes_catalog_and_clears_checkpoint(
    scenario,
):
    scenario.store(LISTING, {"id": 1})
    scenario.store(DETAILS, {"id": 1, "overview_en": "the cat", "tagline": "zebra"})
    assert maintenance.retry_translations(scenario.run(), YEARS).succeeded
    warehouse = scenario.run().warehouse
    state_columns = (
        "overview_translation_attempts",
        "overview_needs_translation",
        "tagline_needs_translation",
    )
    assert values(warehouse.read(DETAILS), *state_columns) == [(1, False, True)]
    assert values(warehouse.read(CATALOG), "overview") == ["o gato"]
    assert completed(scenario, "translation") == set()


def test_quality_backfill_writes_results_only_for_pending_units(scenario):
    scenario.store(LISTING, {"id": 1}, {"id": 2, "year": "2024"})
    checkpoint = {
        "start_year": 2024,
        "end_year": 2025,
        "completed": ["discover_movie:2024"],
    }
    scenario.job_file("checkpoints/quality.json", checkpoint)
    maintenance.recheck_quality(scenario.run(), YEARS)
    warehouse = scenario.run().warehouse
    assert set(values(warehouse.read(QUALITY_RESULTS), "year")) == {"2025"}
    assert not warehouse.table(LISTING).exists()
    assert completed(scenario, "quality") == set()


def test_interrupted_run_checkpoints_completed_steps_by_default(spark, scenario):
    def process_units(units):
        if ("a", "2015") in units:
            raise KeyboardInterrupt
        return spark.range(0)

    years = range(2000, 2027)
    with pytest.raises(KeyboardInterrupt):
        run_units(Checkpoint(scenario.run().warehouse, "x", years), "a", process_units)
    assert completed(scenario, "x", years) == {
        f"a:{year}" for year in range(2000, 2010)
    }


@pytest.mark.parametrize(("error", "calls"), [(PermissionError, 1), (RuntimeError, 2)])
def test_run_fails_fast_when_error_is_not_unit_specific(scenario, error, calls):
    attempts = []

    def process_units(units):
        attempts.append(units)
        raise error

    with pytest.raises(error):
        run_units(Checkpoint(scenario.run().warehouse, "x", YEARS), "ab", process_units)
    assert len(attempts) == calls


def fail_once(
    monkeypatch, method: str, after: bool, error: type[BaseException]
) -> None:
    """Patch ``method`` to raise ``error`` on its first call on the details table.

    If ``after`` is true, the original method runs before the error is raised.
    """
    original_method = getattr(Table, method)
    pending_errors = [error]

    def patched_method(table, *args, **kwargs):
        if table.spec is not DETAILS or not pending_errors:
            return original_method(table, *args, **kwargs)
        if after:
            original_method(table, *args, **kwargs)
        raise pending_errors.pop()

    monkeypatch.setattr(Table, method, patched_method)


@pytest.mark.parametrize(
    ("method", "after"), [("replace_partitions", True), ("_publish", False)]
)
def test_transient_error_does_not_affect_tables_or_counts(
    scenario, monkeypatch, method, after
):
    scenario.store(LISTING, {"id": 1})
    scenario.respond(
        DETAIL_RESPONSES, {"release_date": "2025-01-01", "runtime": 90}, id=1
    )
    scenario.offer(1, 10, 11)
    fail_once(monkeypatch, method, after, RuntimeError)
    progress = history.backfill_details(scenario.run(), range(2025, 2026))
    report_df = progress.report(
        "media_type", "details_written", "stale_titles", "offers_written"
    )
    assert values(report_df) == [
        ("movie", "2025", "done", 1, 1, 2),
        ("tv", "2025", "done", 0, 0, 0),
    ]
    warehouse = scenario.run().warehouse
    assert values(warehouse.read(OFFERS), "provider_id") == [10, 11]
    assert values(warehouse.read(CATALOG), "runtime_minutes") == [90]
    checked_tables = set(values(warehouse.read(QUALITY_RESULTS), "source_table"))
    assert checked_tables == {"details_movie", "watch_providers_movie"}


@pytest.mark.parametrize("method", ["replace_partitions", "_publish"])
def test_interrupt_after_write_does_not_repeat_translation(
    scenario, monkeypatch, method
):
    scenario.store(DETAILS, {"id": 1, "tagline": "zebra"})
    fail_once(monkeypatch, method, True, KeyboardInterrupt)
    with pytest.raises(KeyboardInterrupt):
        maintenance.retry_translations(scenario.run(), YEARS)
    assert maintenance.retry_translations(scenario.run(), YEARS).succeeded
    assert values(
        scenario.run().warehouse.read(DETAILS), "tagline_translation_attempts"
    ) == [1]


def test_reference_reload_runs_quality_checks_and_updates_catalog(scenario):
    scenario.store(LISTING, {"id": 1, "genre_ids": [7]})
    scenario.job_file("genres/movie.json", [{"id": 7, "name": "Drama"}])
    maintenance.reload_references(scenario.run())
    warehouse = scenario.run().warehouse
    assert values(warehouse.read(CATALOG), "genre_names") == ["Drama"]
    assert set(values(warehouse.read(QUALITY_RESULTS), "source_table")) == {
        "genre_movie"
    }


def test_changes_are_published_only_when_all_media_types_succeed(scenario, monkeypatch):
    for media_type in ("movie", "tv"):
        scenario.store(LISTING, {"id": 1, "media_type": media_type})
        page = {"feed": "changes", "page": 1, "change_date": date(2026, 3, 8)}
        scenario.respond(
            LISTING_PAGES, {"results": [{"id": 1}]}, media_type=media_type, **page
        )
    scenario.respond(
        DETAIL_RESPONSES, {"release_date": "2024-01-01", "runtime": 90}, id=1
    )
    original_refresh = changes.refresh_changed

    def refresh_movies_only(run, changed_df):
        if "tv" in values(changed_df, "media_type"):
            raise ValueError("no series today")
        return original_refresh(run, changed_df)

    run = scenario.run()
    with monkeypatch.context() as patch:
        patch.setattr(changes, "refresh_changed", refresh_movies_only)
        assert list(changes.catch_up_changes(run).failures) == ["tv"]
    assert values(run.warehouse.read(DETAILS), "runtime") == [90]
    assert not any(
        run.warehouse.table(table).exists() for table in (CATALOG, QUALITY_RESULTS)
    )
    assert values(run.warehouse.read_json(changes.RUN_NOTICES), "error") == [
        "no series today"
    ]

    run = scenario.run()
    assert not changes.catch_up_changes(run).failures
    assert values(run.warehouse.read(CATALOG), "runtime_minutes") == [None, 90]
    checked_tables = set(values(run.warehouse.read(QUALITY_RESULTS), "source_table"))
    assert checked_tables == {"details_movie", "discover_unified"}
    assert values(run.warehouse.read_json(changes.RUN_NOTICES), "outcome") == [
        "succeeded"
    ]
