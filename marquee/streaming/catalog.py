"""Incremental updates to the serving catalog from detail and offer responses."""

from pyspark.sql import DataFrame

from marquee.functions.sql import to_column_map
from marquee.operators.execution import run_concurrently
from marquee.operators.lookups import KeyFilter
from marquee.plans.catalog.unify import build_catalog
from marquee.plans.run import Run
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    CATALOG,
    DETAILS,
    OFFERS,
    TableSpec,
)
from marquee.sources.scratch import scratch_scope
from marquee.sources.warehouse import Warehouse
from marquee.streaming import responses
from marquee.streaming.runner import process_available_batches
from marquee.streaming.versions import VersionedTable

# The batch column is null for rows from the last full rebuild.
LIVE_CATALOG = VersionedTable(
    TableSpec(
        "live/discover_unified",
        {**CATALOG.types, "batch": "BIGINT"},
        CATALOG.partition_by,
        CATALOG.greatest_first,
    ),
    TITLE_KEY_ID_FIRST,
    ["batch"],
)


class _LiveTables:
    """A warehouse reader that merges in streamed details and offers, optionally filtered by title."""

    def __init__(self, warehouse: Warehouse, only: KeyFilter | None = None):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._only = only

    def read(self, spec: TableSpec) -> DataFrame:
        read_live = {
            DETAILS: responses.live_details,
            OFFERS: responses.live_offers,
        }.get(spec)
        return (
            read_live(self._warehouse, self._only)
            if read_live
            else self._warehouse.read(spec)
        )


def rebuild_live_catalog(warehouse: Warehouse) -> None:
    """Rebuild the full catalog, picking up listing changes and dropping superseded rows."""
    warehouse.table(LIVE_CATALOG.spec).overwrite(build_catalog(_LiveTables(warehouse)))


def follow_catalog(run: Run, details: DataFrame, offers: DataFrame) -> None:
    """Bootstrap the catalog from stored titles, then rebuild only the titles in each batch."""
    warehouse = run.warehouse
    if not warehouse.table(LIVE_CATALOG.spec).exists():
        with scratch_scope(run.spark):
            rebuild_live_catalog(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        title_filter, _, _ = run_concurrently(
            run.spark,
            lambda: KeyFilter(
                batch_df.selectExpr(*TITLE_KEY_ID_FIRST).distinct(), TITLE_KEY_ID_FIRST
            ),
            lambda: responses.store_details(run, batch_df.filter("is_detail")),
            lambda: responses.store_offers(run, batch_df.filter("NOT is_detail")),
        )
        updates_df = build_catalog(
            _LiveTables(warehouse, title_filter), only=title_filter
        )
        LIVE_CATALOG.append(
            warehouse, updates_df.withColumns(to_column_map(batch=str(batch_id)))
        )

    responses_df = details.selectExpr("*", "true AS is_detail").union(
        offers.selectExpr("*", "false")
    )
    process_available_batches(
        warehouse, "catalog", responses_df.filter("status = 200"), process_batch
    )


def read_live_catalog(warehouse: Warehouse) -> DataFrame:
    """Return the current catalog for searches. Only updated titles are ranked by version."""
    updates_df = LIVE_CATALOG.current(warehouse, where="batch IS NOT NULL")
    base_df = warehouse.read(LIVE_CATALOG.spec).filter("batch IS NULL")
    return (
        base_df.join(updates_df, TITLE_KEY_ID_FIRST, "left_anti")
        .unionByName(updates_df)
        .select(CATALOG.columns)
    )
