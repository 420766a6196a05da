"""Backfill a missed week of changes. There is no checkpoint, so a restart reprocesses them all."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from marquee.operators.execution import (
    is_infrastructure_failure,
    run_with_failure_isolation,
    union_all,
)
from marquee.plans.catalog.unify import publish_catalog
from marquee.plans.enrichment.cycles import check_refreshed, refresh_changed
from marquee.plans.enrichment.merge import MergeResult
from marquee.plans.ingest.listing import export_changed_titles, read_exported_changes
from marquee.plans.quality.checks import WHOLE_TABLE, check_tables
from marquee.plans.run import Run
from marquee.sources.partitions import media_year_predicate
from marquee.sources.schemas import (
    CATALOG,
    LISTING_KEY,
    LISTING,
    MEDIA_TYPES,
    declare_table,
)
from marquee.sources.scratch import create_literal_df
from marquee.sources.tables import create_empty_df

log = logging.getLogger(__name__)

RUN_NOTICES = declare_table(
    "run_notices", "job, run_date DATE, part, outcome, error", ["job", "run_date"]
)


class CatchUpResult(NamedTuple):
    """Changed ``titles`` in the listing with their refreshed details' year, and errors by part."""

    titles: DataFrame
    failures: dict[str, Exception]


def catch_up_changes(run: Run) -> CatchUpResult:
    """Refresh titles changed in the week before the run, and publish the catalog on success.

    A failure in one media type does not stop the other, and a failed rebuild does not roll back
    the refresh. Both failures and success are recorded in ``RUN_NOTICES``. An infrastructure
    failure aborts the run immediately.
    """
    export_changed_titles(run)

    def refresh_media_types(media_types: Sequence[str]) -> MergeResult:
        return refresh_changed(
            run, read_exported_changes(run).filter(media_year_predicate(media_types))
        )

    merge_results, failures = run_with_failure_isolation(
        refresh_media_types, MEDIA_TYPES
    )
    if not failures:
        check_refreshed(
            run, set().union(*(result.partitions for result in merge_results))
        )
        try:
            publish_catalog(run.warehouse)
            check_tables(run, {CATALOG: WHOLE_TABLE})
        except Exception as error:
            if is_infrastructure_failure(error):
                raise
            failures["rebuild"] = error

    for part, error in failures.items():
        log.error("catching up on changes failed for %s", part, exc_info=error)
    outcomes = [(part, "failed", str(error)) for part, error in failures.items()]
    notices = [
        ("changes", run.date, *outcome)
        for outcome in outcomes or [("all", "succeeded", None)]
    ]
    run.warehouse.write_json(
        RUN_NOTICES, create_literal_df(run.spark, notices, RUN_NOTICES.ddl)
    )
    empty_df = create_empty_df(run.spark, LISTING).select(LISTING_KEY)
    return CatchUpResult(
        union_all([empty_df, *(result.batch for result in merge_results)]), failures
    )
