"""Maintain stored partitions without refetching: translation, column renames and quality checks."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map
from marquee.language.resolution import DETAIL_TEXTS, resolve_translations
from marquee.operators.execution import map_concurrently, union_all
from marquee.plans.backfill.history import finalize_backfill
from marquee.plans.backfill.units import Checkpoint, Progress, Unit, run_units
from marquee.plans.catalog.unify import publish_catalog
from marquee.plans.ingest.references import ingest_references
from marquee.plans.quality.checks import check_tables
from marquee.plans.run import Run
from marquee.plans.translation.fields import report_untranslated
from marquee.sources.partitions import collect_partitions, partition_predicate
from marquee.sources.parts import (
    LOGICAL_TABLES,
    logical_table_name_sql,
    get_logical_tables,
)
from marquee.sources.schemas import (
    DETAILS,
    LISTING,
    MEDIA_TYPES,
    OFFERS,
    PARTITION,
    TableSpec,
)
from marquee.sources.scratch import materialize
from marquee.sources.tables import Table

# Each table's legacy date column and its replacement.
RENAMED_COLUMNS = {
    DETAILS: ("dt_processamento", "processed_date"),
    OFFERS: ("dt_atualizacao", "updated_date"),
}


def _build_table_predicates(units: Sequence[Unit]) -> dict[TableSpec, str]:
    """Build a partition predicate per physical table from units such as (details_tv, 2020)."""
    partitions_by_table = defaultdict(list)
    for logical_name, year in units:
        partitions_by_table[LOGICAL_TABLES[logical_name].table].append(
            (LOGICAL_TABLES[logical_name].media_type, year)
        )
    return {
        table: partition_predicate(partitions)
        for table, partitions in partitions_by_table.items()
    }


def retry_translations(
    run: Run, years: range, units_per_step: int | None = None
) -> Progress:
    """Retry translation of the stored details for ``years`` without adding or removing rows."""
    table = run.warehouse.table(DETAILS)
    count_exprs = columns(
        row_count="count(*)",
        translated=" + ".join(
            f"count_if({field.was_translated})" for field in DETAIL_TEXTS
        ),
        still_needed=" + ".join(
            f"count_if({field.needs_translation})" for field in DETAIL_TEXTS
        ),
    )

    def translate_units(units: Sequence[Unit]) -> DataFrame:
        stored_df = table.read().filter(partition_predicate(units))
        services = run.services(PARTITION, "row_id")
        translated_df = materialize(
            resolve_translations(stored_df, DETAIL_TEXTS, *services)
        )
        table.replace_partitions(translated_df)
        report_untranslated(run, translated_df)
        return translated_df.groupBy(*PARTITION).agg(*count_exprs)

    checkpoint = Checkpoint(run.warehouse, "translation", years)
    return finalize_backfill(
        run_units(checkpoint, MEDIA_TYPES, translate_units, units_per_step)
    )


def migrate_column(
    table: Table, old_col: str, new_col: str, predicate: str = "true"
) -> DataFrame:
    """Fill nulls in ``new_col`` from ``old_col``, then drop ``old_col`` from the data files.

    Only partitions with a non-null old value are rewritten. Returns the counts of ``old_values``
    and ``filled`` rows for each selected partition.
    """
    stored_df = table.read().filter(predicate)
    count_exprs = columns(
        old_values=f"count({old_col})",
        filled=f"count({old_col}) FILTER (WHERE {new_col} IS NULL)",
    )
    partition_counts = materialize(stored_df.groupBy(*PARTITION).agg(*count_exprs))
    if affected_partitions := collect_partitions(
        partition_counts.filter("old_values > 0")
    ):
        column_updates = to_column_map(**{new_col: f"coalesce({new_col}, {old_col})"})
        table.replace_partitions(
            stored_df.filter(partition_predicate(affected_partitions))
            .withColumns(column_updates)
            .drop(old_col)
        )
    return partition_counts


def rename_columns(
    run: Run, years: range, units_per_step: int | None = None
) -> Progress:
    """Migrate the legacy date columns in the details and offers tables to their new names."""

    def migrate_table(table_and_predicate: tuple[TableSpec, str]) -> DataFrame:
        table, predicate = table_and_predicate
        partition_counts = migrate_column(
            run.warehouse.table(table), *RENAMED_COLUMNS[table], predicate
        )
        return partition_counts.withColumns(
            to_column_map(table_name=logical_table_name_sql(table))
        )

    def migrate_units(units: Sequence[Unit]) -> DataFrame:
        table_predicates = dict.fromkeys(
            RENAMED_COLUMNS, "false"
        ) | _build_table_predicates(units)
        return union_all(
            map_concurrently(run.spark, migrate_table, table_predicates.items())
        )

    checkpoint = Checkpoint(run.warehouse, "rename", years)
    return finalize_backfill(
        run_units(
            checkpoint,
            get_logical_tables(*RENAMED_COLUMNS),
            migrate_units,
            units_per_step,
        )
    )


def recheck_quality(
    run: Run, years: range, units_per_step: int | None = None
) -> Progress:
    """Rerun quality checks on listing, details and offers. A failed rule does not fail its unit."""
    count_exprs = columns(
        row_count="max(row_count)",
        rule_count="count(*)",
        failed_rules="count_if(outcome = 'Failed')",
    )

    def check_units(units: Sequence[Unit]) -> DataFrame:
        return (
            check_tables(run, _build_table_predicates(units))
            .groupBy("source_table", "year")
            .agg(*count_exprs)
        )

    checkpoint = Checkpoint(run.warehouse, "quality", years)
    progress = run_units(
        checkpoint,
        get_logical_tables(LISTING, DETAILS, OFFERS),
        check_units,
        units_per_step,
    )
    if progress.succeeded:
        checkpoint.clear()
    return progress


def reload_references(run: Run) -> list[TableSpec]:
    """Reload and check all reference tables, publish the catalog, and return the tables written."""
    written_tables = ingest_references(run)
    publish_catalog(run.warehouse)
    return written_tables
