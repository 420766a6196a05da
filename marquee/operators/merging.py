"""Partition-level upserts and deduplication for stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marquee.functions.sql import columns, to_column_map
from marquee.operators.lookups import join_stored_table
from marquee.operators.ranking import first_per_key
from marquee.sources.partitions import (
    Partition,
    collect_partitions,
    partition_predicate,
)
from marquee.sources.scratch import materialize
from marquee.sources.tables import Table


def assign_row_ids(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign each new row a ``row_id`` above the existing maximum, without a global sort."""
    max_id = existing.selectExpr("coalesce(max(row_id), -1)").first()[0]
    return df.withColumns(
        to_column_map(row_id=f"monotonically_increasing_id() + {max_id + 1}")
    )


def upsert(table: Table, batch: DataFrame, keys: Sequence[str]) -> set[Partition]:
    """Upsert a batch with one row per key and return the affected partitions.

    Within those partitions, existing rows that match any batch key are removed, and every other key
    keeps its latest row. Other partitions are not read. The batch is used three times, so it should
    be materialized.
    """
    partition_cols = table.spec.partition_by
    partitions = collect_partitions(batch, partition_cols)
    if not partitions:
        return partitions
    existing = table.read()
    dedup_keys = list(dict.fromkeys([*keys, *partition_cols]))
    latest = first_per_key(
        existing.filter(partition_predicate(partitions, partition_cols)),
        dedup_keys,
        "row_id DESC",
    )
    # Spark would push an anti join below the ranking and shuffle every duplicate of a hot key.
    flagged = latest.join(
        batch.selectExpr(*keys, "true AS _replaced"), list(keys), "left"
    )
    unmatched_rows = flagged.filter("_replaced IS NULL")
    new_rows = assign_row_ids(batch, existing)
    return table.replace_partitions(
        unmatched_rows.unionByName(new_rows, allowMissingColumns=True)
    )


def replace_rows_by_key(
    table: Table, new_rows: DataFrame, requested_keys: DataFrame
) -> DataFrame:
    """Return the affected partitions' rows, with ``new_rows`` replacing those of ``requested_keys``.

    Only partitions that receive new rows are affected. Within them, a requested key's existing rows
    are dropped even if it has no new rows.
    """
    partition_cols = table.spec.partition_by
    existing = table.read().filter(
        partition_predicate(
            collect_partitions(new_rows, partition_cols), partition_cols
        )
    )
    unmatched_rows = _filter_by_keys(
        existing, requested_keys, requested_keys.columns, "left_anti"
    )
    return unmatched_rows.unionByName(new_rows, allowMissingColumns=True)


def _filter_by_keys(
    existing: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join that can distribute even identical rows across tasks.

    Row IDs are assigned directly after the file scan, so they are stable across task retries.
    """
    key_expr = f"struct({', '.join(keys)}) AS _key"
    with_ids = existing.selectExpr(
        "*", key_expr, "monotonically_increasing_id() AS _row"
    )
    joined = join_stored_table(
        with_ids, keys_df.selectExpr(key_expr), ["_key"], ["_row"], how
    )
    return joined.drop("_key", "_row")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(join_condition), how)
    return joined.drop(*key_aliases.values())


def deduplicate_table(
    table: Table, keys: Sequence[str], order_by: str, where: str = "true"
) -> DataFrame:
    """Keep each key's first row by ``order_by``, rewriting only partitions with duplicates.

    ``keys`` must include the partition columns, and ``where`` selects partitions. Duplicate keys
    are rare, so only their rows are ranked. Returns those keys with the number of rows ``removed``.
    """
    partition_cols = table.spec.partition_by
    counts = (
        table.read().filter(where).groupBy(*keys).agg(*columns(removed="count(*) - 1"))
    )
    duplicate_keys = materialize(counts.filter("removed > 0"))
    if partitions := collect_partitions(duplicate_keys, partition_cols):
        existing = table.read().filter(partition_predicate(partitions, partition_cols))
        unique_rows = _filter_by_keys(existing, duplicate_keys, keys, "left_anti")
        duplicate_rows = _filter_by_keys(existing, duplicate_keys, keys, "left_semi")
        table.replace_partitions(
            unique_rows.unionByName(first_per_key(duplicate_rows, keys, order_by))
        )
    return duplicate_keys
