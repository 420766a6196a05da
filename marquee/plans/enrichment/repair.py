"""Remove duplicate rows left within a partition by overlapping runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.operators.execution import map_concurrently
from marquee.operators.merging import deduplicate_table
from marquee.operators.ranking import first_per_key
from marquee.sources.schemas import (
    LISTING_KEY_ID_FIRST,
    DETAILS,
    LISTING,
    OFFERS,
    TableSpec,
)
from marquee.sources.warehouse import Warehouse

# Offers are keyed by provider ID so that a renamed provider is not counted twice.
REPAIR_KEYS = {
    LISTING: LISTING_KEY_ID_FIRST,
    DETAILS: LISTING_KEY_ID_FIRST,
    OFFERS: [*LISTING_KEY_ID_FIRST, "provider_type", "provider_id"],
}

# The first row per key in this order is kept. A null popularity or date ranks highest.
_DEDUP_ORDER = {
    LISTING: "popularity DESC NULLS FIRST, row_id DESC",
    DETAILS: "processed_date DESC NULLS FIRST, row_id DESC",
    OFFERS: "updated_date DESC NULLS FIRST, provider_name DESC NULLS LAST, dt_atualizacao DESC",
}


def deduplicate_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Deduplicate a DataFrame using the table's repair keys and sort order."""
    return first_per_key(df, REPAIR_KEYS[table], _DEDUP_ORDER[table])


def repair(
    warehouse: Warehouse, table: TableSpec, predicate: str = "true"
) -> DataFrame:
    """Deduplicate matching partitions and return each duplicate key with its ``removed`` count."""
    return deduplicate_table(
        warehouse.table(table), REPAIR_KEYS[table], _DEDUP_ORDER[table], predicate
    )


def repair_tables(
    warehouse: Warehouse,
    predicate: str,
    tables: Sequence[TableSpec] = tuple(REPAIR_KEYS),
) -> None:
    """Deduplicate matching partitions in multiple tables concurrently."""
    map_concurrently(
        warehouse.spark, lambda table: repair(warehouse, table, predicate), tables
    )
