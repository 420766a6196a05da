"""Weekly and monthly refresh pipelines.

The stages are load, enrich, repair, publish and check. Each reads the tables as written by the
previous stage, and an error in any stage aborts the run. Every stage overwrites whole partitions
with data derived from the inputs and the stored rows, so a failed run can be restarted without
losing or duplicating rows.
"""

from collections.abc import Iterable, Sequence

from marquee.operators.execution import run_concurrently
from marquee.plans.catalog.unify import publish_catalog
from marquee.plans.enrichment.merge import refresh_listed
from marquee.plans.enrichment.repair import repair_tables
from marquee.plans.ingest.listing import load_cinema_snapshot, load_listing
from marquee.plans.ingest.references import load_references
from marquee.plans.quality.checks import WHOLE_TABLE, check_tables
from marquee.plans.run import Run
from marquee.sources.partitions import media_year_predicate, partition_predicate
from marquee.sources.schemas import (
    CATALOG,
    DETAILS,
    LISTING,
    NOW_PLAYING,
    OFFERS,
    TableSpec,
)

MODES = ("current_year", "next_year", "year_range")


def run_weekly(
    run: Run, mode: str = "current_year", years: Sequence[int] | None = None
) -> None:
    """Reload and enrich the listing for the current year, next year or ``years``, then publish.

    The cinema snapshot is refreshed only in 'current_year' mode.
    """
    if mode not in MODES or (mode == "year_range") != bool(years):
        raise ValueError(
            f"mode must be one of {MODES}, and years go with 'year_range' only"
        )
    where = media_year_predicate(years=years or [run.date.year + (mode == "next_year")])
    _, snapshot_refreshed = run_concurrently(
        run.spark,
        lambda: load_listing(run, where),
        lambda: mode == "current_year" and load_cinema_snapshot(run),
    )
    _enrich_and_publish(run, where, [NOW_PLAYING] if snapshot_refreshed else [])


def run_monthly(run: Run) -> None:
    """Reload the reference tables, reload and enrich the previous year's listing, then publish."""
    where = media_year_predicate(years=[run.date.year - 1])
    reloaded_tables, _ = run_concurrently(
        run.spark, lambda: load_references(run), lambda: load_listing(run, where)
    )
    _enrich_and_publish(run, where, reloaded_tables)


def _enrich_and_publish(
    run: Run, where: str, overwritten_tables: Iterable[TableSpec]
) -> None:
    details, _ = refresh_listed(run, where, repaired=True)
    repair_tables(run.warehouse, where)
    publish_catalog(run.warehouse)
    predicates = {
        LISTING: where,
        DETAILS: f"{where} OR {partition_predicate(details.partitions)}",
        OFFERS: where,
    }
    check_tables(
        run, predicates | dict.fromkeys([*overwritten_tables, CATALOG], WHOLE_TABLE)
    )
