"""Reload and enrich historical years. The serving catalog is rebuilt only if no unit failed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.functions.sql import columns
from marquee.plans.backfill.units import (
    Checkpoint,
    Progress,
    Unit,
    run_units,
    build_units,
)
from marquee.plans.catalog.unify import publish_catalog
from marquee.plans.enrichment.due import get_listed_ids
from marquee.plans.enrichment.merge import refresh_listed
from marquee.plans.enrichment.repair import repair_tables
from marquee.plans.ingest.listing import load_listing
from marquee.plans.ingest.pages import IS_LISTING_PAGE
from marquee.plans.quality.checks import check_tables
from marquee.plans.run import Run
from marquee.sources.partitions import (
    collect_partitions,
    media_year_predicate,
    partition_predicate,
)
from marquee.sources.responses import filter_valid_responses
from marquee.sources.schemas import (
    LISTING_KEY_ID_FIRST,
    TITLE_KEY_ID_FIRST,
    DETAILS,
    LISTING,
    LISTING_PAGES,
    MEDIA_TYPES,
    OFFERS,
    PARTITION,
)


def _run_listing_stage(
    run: Run, checkpoint: Checkpoint, units_per_step: int | None
) -> Progress:
    """Reload each unit that has a valid page and count its ``titles``, then run quality checks."""

    def reload_units(units: Sequence[Unit]) -> DataFrame:
        written_partitions = load_listing(run, partition_predicate(units))
        loaded_df = run.warehouse.read(LISTING).filter(
            partition_predicate(written_partitions)
        )
        return loaded_df.groupBy(*PARTITION).agg(*columns(titles="count(*)"))

    year_predicate = media_year_predicate(years=checkpoint.years)
    pages = (
        run.inputs.read(LISTING_PAGES).filter(IS_LISTING_PAGE).filter(year_predicate)
    )
    available_partitions = collect_partitions(filter_valid_responses(pages))
    progress = run_units(
        checkpoint,
        MEDIA_TYPES,
        reload_units,
        units_per_step,
        available=lambda unit: unit in available_partitions,
    )
    if progress.succeeded:
        check_tables(run, {LISTING: year_predicate})
    return progress


def _run_enrichment_stage(
    run: Run, checkpoint: Checkpoint, units_per_step: int | None
) -> Progress:
    """Refresh each unit's details and stale offers, then repair tables and run quality checks."""

    def enrich_units(units: Sequence[Unit]) -> DataFrame:
        predicate = partition_predicate(units)
        details_result, offers_result = refresh_listed(run, predicate, force=True)
        written_details = details_result.batch.selectExpr(
            *TITLE_KEY_ID_FIRST, "true AS written"
        )
        stale_titles = offers_result.batch.selectExpr("*", "true AS stale")
        count_exprs = columns(
            requested="count(*)",
            details_written="count(written)",
            stale_titles="count(stale)",
            offers_written="sum(array_size(offers))",
        )
        listed_ids = get_listed_ids(run.warehouse.read(LISTING).filter(predicate))
        outcomes = listed_ids.join(stale_titles, LISTING_KEY_ID_FIRST, "left").join(
            written_details, TITLE_KEY_ID_FIRST, "left"
        )
        return outcomes.groupBy(*PARTITION).agg(*count_exprs)

    progress = run_units(checkpoint, MEDIA_TYPES, enrich_units, units_per_step)
    repair_tables(run.warehouse, media_year_predicate(years=checkpoint.years[-1:]))
    if progress.succeeded:
        check_tables(
            run,
            dict.fromkeys(
                [DETAILS, OFFERS], media_year_predicate(years=checkpoint.years)
            ),
        )
    return progress


_STAGES = {"discover": _run_listing_stage, "enrichment": _run_enrichment_stage}


def finalize_backfill(progress: Progress) -> Progress:
    """Rebuild the serving catalog and clear the checkpoint if no unit failed."""
    if progress.succeeded:
        publish_catalog(progress.checkpoint.warehouse)
        progress.checkpoint.clear()
    return progress


def backfill_listing(
    run: Run, years: range, units_per_step: int | None = None
) -> Progress:
    """Reload the listing for ``years``. Units with no valid page are marked as failed."""
    return finalize_backfill(
        _run_listing_stage(
            run, Checkpoint(run.warehouse, "discover", years), units_per_step
        )
    )


def backfill_details(
    run: Run, years: range, units_per_step: int | None = None
) -> Progress:
    """Refresh the details and stale offers of every title listed under ``years``."""
    checkpoint = Checkpoint(run.warehouse, "enrichment", years)
    return finalize_backfill(_run_enrichment_stage(run, checkpoint, units_per_step))


def rebuild_history(
    run: Run, years: range, units_per_step: int | None = None
) -> dict[str, Progress]:
    """Reload and enrich the listing for ``years``, and return each stage's progress.

    If any unit of a stage fails, the next stage is marked 'blocked' to avoid enriching an
    incomplete listing.
    """
    pipeline_checkpoint = Checkpoint(run.warehouse, "history", years)
    results: dict[str, Progress] = {}
    for stage_name, run_stage in _STAGES.items():
        checkpoint = Checkpoint(run.warehouse, f"history_{stage_name}", years)
        is_blocked = not all(upstream.succeeded for upstream in results.values())
        if is_blocked or stage_name in pipeline_checkpoint.completed:
            state = "blocked" if is_blocked else "skipped"
            results[stage_name] = Progress(
                checkpoint, dict.fromkeys(build_units(MEDIA_TYPES, years), state)
            )
            continue
        results[stage_name] = run_stage(run, checkpoint, units_per_step)
        if results[stage_name].succeeded:
            pipeline_checkpoint.record([stage_name])
    if all(progress.succeeded for progress in results.values()):
        publish_catalog(run.warehouse)
        for checkpoint in [
            *(progress.checkpoint for progress in results.values()),
            pipeline_checkpoint,
        ]:
            checkpoint.clear()
    return results
