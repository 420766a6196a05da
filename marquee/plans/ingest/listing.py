"""Jobs that load the listing and cinema snapshot and export weekly title changes."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from marquee.functions.sql import to_column_map, literal
from marquee.language.resolution import detect_languages
from marquee.operators.merging import assign_row_ids
from marquee.plans.ingest import pages as feeds
from marquee.plans.quality.checks import WHOLE_TABLE, check_tables
from marquee.plans.run import Run
from marquee.sources.partitions import (
    Partition,
    media_year_predicate,
    partition_predicate,
)
from marquee.sources.schemas import (
    LISTING,
    LISTING_PAGES,
    MEDIA_TYPES,
    NOW_PLAYING,
    PARTITION,
    declare_table,
)

log = logging.getLogger(__name__)

CHANGED_IDS = declare_table(
    "changed_ids",
    "media_type, id BIGINT, start_date DATE, end_date DATE",
    ["media_type", "end_date"],
)


def load_listing(
    run: Run, predicate: str, pages: DataFrame | None = None
) -> set[Partition]:
    """Overwrite matching listing partitions that have incoming titles and return those partitions.

    ``pages`` has one body per page and defaults to the latest valid responses in the run's inputs.
    """
    if pages is None:
        pages = feeds.get_latest_listing_pages(run.inputs.read(LISTING_PAGES))
    records = feeds.parse_listing_records(pages.filter(predicate))
    detector, _ = run.services(PARTITION, "id")
    tagged_records = detect_languages(
        records, {"overview_detected_language": "overview"}, detector
    )
    portuguese_flag = to_column_map(
        overview_translated_pt_br="overview_detected_language <=> 'pt'"
    )
    table = run.warehouse.table(LISTING)
    return table.replace_partitions(
        assign_row_ids(tagged_records.withColumns(portuguese_flag), table.read())
    )


def ingest_listing(
    run: Run,
    media_types: Iterable[str] = MEDIA_TYPES,
    years: Iterable[int | str] | None = None,
    pages: DataFrame | None = None,
) -> set[Partition]:
    """Load the listing for the given media types and years and validate the written partitions."""
    written_partitions = load_listing(
        run, media_year_predicate(media_types, years), pages
    )
    check_tables(run, {LISTING: partition_predicate(written_partitions)})
    return written_partitions


def load_cinema_snapshot(run: Run) -> bool:
    """Overwrite the cinema snapshot unless the new one is empty. Return whether it was written."""
    snapshot = feeds.parse_cinema_snapshot(run.inputs.read(LISTING_PAGES))
    loaded = run.warehouse.table(NOW_PLAYING).overwrite(snapshot)
    if not loaded:
        log.error("no good cinema page holds a film; the old snapshot stays")
    return loaded


def ingest_cinema_snapshot(run: Run) -> bool:
    """Load and validate the cinema snapshot. Return whether a snapshot was loaded."""
    loaded = load_cinema_snapshot(run)
    if loaded:
        check_tables(run, {NOW_PLAYING: WHOLE_TABLE})
    return loaded


def export_changed_titles(run: Run) -> None:
    """Export titles changed in the week before the run as JSON for the changes job."""
    changed_titles = feeds.get_changed_titles(run.inputs.read(LISTING_PAGES), run.date)
    run.warehouse.write_json(CHANGED_IDS, changed_titles)


def read_exported_changes(run: Run) -> DataFrame:
    """Read the changed titles exported for the week before the run."""
    _, end_date = feeds.get_previous_week_range(run.date)
    return run.warehouse.read_json(CHANGED_IDS).filter(
        f"end_date = {literal(end_date)}"
    )
