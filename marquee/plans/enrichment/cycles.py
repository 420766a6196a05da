"""The three title refresh cycles: monthly incremental, change feed and year rotation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from marquee.functions.sql import to_column_map, literal
from marquee.plans.enrichment import merge
from marquee.plans.enrichment.due import resolve_changes
from marquee.plans.enrichment.repair import repair_tables
from marquee.plans.ingest.listing import read_exported_changes
from marquee.plans.quality.checks import check_tables
from marquee.plans.run import FIRST_YEAR, Run
from marquee.sources.partitions import (
    Partition,
    media_year_predicate,
    partition_predicate,
)
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    DETAILS,
    LISTING,
    MEDIA_TYPES,
    OFFERS,
    TITLE_KEY,
    declare_table,
)
from marquee.sources.scratch import materialize

ROTATION_STATE = "state/rotation"
# Rotation skips recent years because the weekly and monthly runs already re-ingest their listings.
ROTATION_MIN_AGE = 3

_AUDIT_PARTITION_COLUMNS = ["media_type", "run_date"]
DISCARDED_IDS = declare_table(
    "audit/discarded_ids",
    "media_type, run_date DATE, id BIGINT",
    _AUDIT_PARTITION_COLUMNS,
)
AMBIGUOUS_IDS = declare_table(
    "audit/ambiguous_ids",
    "media_type, run_date DATE, id BIGINT, years ARRAY<STRING>",
    _AUDIT_PARTITION_COLUMNS,
)


def _refresh_and_check(run: Run, predicate: str, force: bool) -> merge.MergeResult:
    details_result, _ = merge.refresh_listed(run, predicate, force)
    check_tables(
        run,
        {
            DETAILS: f"{predicate} OR {partition_predicate(details_result.partitions)}",
            OFFERS: predicate,
        },
    )
    return details_result


def run_enrichment_cycle(
    run: Run,
    years: Iterable[int | str] | None = None,
    end_year: int | None = None,
    force: bool = False,
) -> None:
    """Refresh stale details and offers, run quality checks, and repair the ``end_year`` partitions.

    ``end_year`` is the last year of the cycle and defaults to the year of the run date.
    """
    _refresh_and_check(run, media_year_predicate(years=years), force)
    repair_tables(
        run.warehouse, media_year_predicate(years=[end_year or run.date.year])
    )


def audit_changes(run: Run, changed: DataFrame) -> DataFrame:
    """Match changed titles to the listing and write discarded and ambiguous IDs to audit tables."""
    resolved_changes = materialize(
        resolve_changes(changed, run.warehouse.read(LISTING))
    )
    audit_rows = resolved_changes.withColumns(to_column_map(run_date=literal(run.date)))
    run.warehouse.write_json(DISCARDED_IDS, audit_rows.filter("outcome = 'discarded'"))
    run.warehouse.write_json(AMBIGUOUS_IDS, audit_rows.filter("outcome = 'ambiguous'"))
    return resolved_changes


def refresh_changed(run: Run, changed: DataFrame) -> merge.MergeResult:
    """Audit the changed titles, then refresh and repair the listed ones regardless of freshness.

    Offers are partitioned by the year of the new details, not the listing year. Returns the listed
    titles with that ``year`` (null if no details could be stored) and the affected partitions.
    """
    matched_titles = (
        audit_changes(run, changed)
        .filter("outcome != 'discarded'")
        .selectExpr(*TITLE_KEY)
    )
    if matched_titles.isEmpty():
        return merge.MergeResult(
            matched_titles.withColumns(to_column_map(year="string(NULL)")), set()
        )
    details_result = merge.upsert_details(run, matched_titles)
    refreshed_titles = details_result.batch.selectExpr(*TITLE_KEY, "year")
    if details_result.partitions:
        merge.replace_offers(run, refreshed_titles, repaired=True)
        repair_tables(
            run.warehouse,
            partition_predicate(details_result.partitions),
            [DETAILS, OFFERS],
        )
    return merge.MergeResult(
        matched_titles.join(refreshed_titles, TITLE_KEY_ID_FIRST, "left"),
        details_result.partitions,
    )


def check_refreshed(run: Run, partitions: set[Partition]) -> None:
    """Run quality checks on details and offers in the given partitions, if any."""
    if partitions:
        check_tables(
            run, dict.fromkeys([DETAILS, OFFERS], partition_predicate(partitions))
        )


def run_changes_cycle(run: Run) -> DataFrame:
    """Refresh and check the titles in the exported change feed, and return the listed ones."""
    titles, affected_partitions = refresh_changed(run, read_exported_changes(run))
    check_refreshed(run, affected_partitions)
    return titles


def next_rotation_years(
    last_refreshed_years: Mapping[str, int | None], run_year: int
) -> dict[str, int]:
    """Return the next year to refresh for each media type, wrapping around to ``FIRST_YEAR``."""
    next_years = {}
    for media_type in MEDIA_TYPES:
        last_year = last_refreshed_years.get(media_type)
        should_wrap = last_year is None or last_year + 1 > run_year - ROTATION_MIN_AGE
        next_years[media_type] = FIRST_YEAR if should_wrap else last_year + 1
    return next_years


def run_rotation(run: Run) -> tuple[str, DataFrame]:
    """Refresh all details and any stale offers in each media type's next rotation year.

    The rotation state is saved last, so an interrupted run retries the same year. Returns a
    partition predicate for the refreshed years and the upserted details.
    """
    next_years = next_rotation_years(
        run.warehouse.load_state(ROTATION_STATE) or {}, run.date.year
    )
    predicate = partition_predicate(
        (media_type, str(year)) for media_type, year in next_years.items()
    )
    details_result = _refresh_and_check(run, predicate, force=True)
    repair_tables(run.warehouse, predicate)
    run.warehouse.save_state(ROTATION_STATE, next_years)
    return predicate, details_result.batch
