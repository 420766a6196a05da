"""End-to-end tests for the scheduled runs, through both the library API and the CLI."""

import json

import pytest

from marquee.cli import main
from marquee.plans.refresh import schedule
from marquee.plans.run import Run
from marquee.plans.statements import load_statement
from marquee.sources.schemas import (
    CATALOG,
    DETAIL_RESPONSES,
    LISTING,
    OFFERS,
    QUALITY_RESULTS,
)
from marquee.sources.tables import Table
from marquee.sources.warehouse import Warehouse
from tests.support import assert_same_rows, database, fetch_rows, records, values


def test_interrupted_weekly_run_publishes_nothing_and_completes_on_restart(
    spark, rough_dir, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    run = Run.isolated(spark, rough_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(schedule, "repair_tables", raise_connection_error)
        schedule.run_weekly(run)
    assert not run.warehouse.table(CATALOG).exists()

    restarted_run = Run(
        run.inputs, Warehouse(spark, run.warehouse.root, run.inputs), run.date
    )
    schedule.run_weekly(restarted_run)
    expected = fetch_rows(database(rough_dir), load_statement("weekly_catalog"))
    assert_same_rows(records(restarted_run.warehouse.read(CATALOG)), expected)
    checked_tables = set(
        values(restarted_run.warehouse.read(QUALITY_RESULTS), "source_table")
    )
    yearly_tables = {
        f"{table}_{media_type}"
        for table in ("discover", "details", "watch_providers")
        for media_type in ("movie", "tv")
    }
    assert checked_tables == yearly_tables | {"now_playing", "discover_unified"}


@pytest.mark.parametrize(
    ("mode", "years"), [("daily", None), ("year_range", None), ("next_year", [2020])]
)
def test_rejects_invalid_mode_and_years_combinations(scenario, mode, years):
    with pytest.raises(ValueError, match="mode"):
        schedule.run_weekly(scenario.run(), mode, years)


def test_cli_ingests_next_year_pages_and_searches_catalog(scenario, capsys):
    scenario.store(
        LISTING, {"id": 1, "title": "Old", "popularity": 1.0, "vote_average": 8.0}
    )
    scenario.list_page(2, year="2026")
    scenario.list_page(3, year="2027")
    common_args = [
        "--inputs",
        scenario.folder,
        "--warehouse",
        str(scenario.warehouse_path),
        "--run-date",
        "2026-03-15",
    ]
    assert main([*common_args, "weekly", "--mode", "next_year"]) == 0
    assert main([*common_args, "search", "media_type = 'movie'"]) == 0
    cards = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(card["title"], card["meta_line"]) for card in cards] == [
        ("Old", "Filme · (2025)"),
        ("Film 3", "Filme · (2027)"),
    ]
    assert main([*common_args, "wish", "algo sem terror"]) == 0
    assert [
        json.loads(line)["title"] for line in capsys.readouterr().out.splitlines()
    ] == ["Old"]
    assert main([*common_args, "compact"]) == 0
    # Synthetic SQL injection attempt.
    assert main([*common_args, "search", "1 = 1; DROP TABLE shelf"]) == 1
    assert main([*common_args, "cinemas"]) == 1


def test_monthly_run_refreshes_previous_year_and_writes_each_table_once(
    scenario, monkeypatch
):
    scenario.job_file("genres/tv.json", [{"id": 7, "name": "Drama"}])
    scenario.list_page(1, year="2025")
    scenario.list_page(2, year="2026")
    scenario.respond(DETAIL_RESPONSES, {"release_date": "2025", "runtime": 90}, id=1)
    scenario.offer(1, 10, 10)
    original_replace = Table.replace_partitions
    written_tables = []

    def replace_partitions_spy(table, df):
        written_tables.append(table.spec.name)
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace_partitions", replace_partitions_spy)
    run = scenario.run()
    schedule.run_monthly(run)
    assert sorted(written_tables) == [
        "data_quality",
        "discover_titles",
        "title_details",
        "watch_offers",
    ]
    assert values(run.warehouse.read(OFFERS), "provider_id") == [10]
    assert values(run.warehouse.read(CATALOG), "id", "runtime_minutes") == [(1, 90)]
    assert set(values(run.warehouse.read(QUALITY_RESULTS), "source_table")) == {
        "genre_tv",
        "discover_movie",
        "details_movie",
        "watch_providers_movie",
        "discover_unified",
    }
