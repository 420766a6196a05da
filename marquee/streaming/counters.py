"""Stateful streaming counts whose cost per batch depends only on the size of that batch.

Both jobs compute exact distinct counts, so they keep every key seen in Spark's state store,
partitioned across executors by that key. Each result row is stored in its own table partition.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map, named, is_in
from marquee.plans.catalog.titles import get_listed_titles
from marquee.plans.details.flatten import OFFER_COLUMNS, OFFER_TYPES
from marquee.plans.enrichment.repair import REPAIR_KEYS
from marquee.plans.ingest.pages import parse_change_events
from marquee.plans.run import Run
from marquee.sources.schemas import (
    TITLE_KEY_ID_FIRST,
    LISTING,
    OFFERS,
    PARTITION,
    TITLE_KEY,
    TableSpec,
    declare_table,
)
from marquee.sources.scratch import materialize
from marquee.streaming.runner import process_available_batches

WEEKLY_CHANGES = declare_table(
    "live/weekly_changes",
    "media_type, week_start DATE, week_end DATE, changed BIGINT, matched BIGINT, discarded BIGINT",
    ["media_type", "week_start"],
)
OFFER_METRICS = declare_table(
    "live/offer_metrics",
    """media_type, year, row_count BIGINT, incomplete_rows BIGINT, invalid_types BIGINT,
    surplus_rows BIGINT, outcome""",
    PARTITION,
)


def _deduplicate_stream(keys_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first arrives.

    Spark shuffles every row before deduplicating a stream, so a hot key would overload one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.to_batches()

    return keys_df.mapInArrow(deduplicate_batches, keys_df.schema).dropDuplicates()


def _write_stream_aggregates(
    run: Run, name: str, aggregates_df: DataFrame, spec: TableSpec
) -> None:
    table = run.warehouse.table(spec)
    process_available_batches(
        run.warehouse,
        name,
        aggregates_df,
        lambda batch_df, _: table.replace_partitions(batch_df),
    )


def follow_weekly_changes(run: Run, pages: DataFrame) -> None:
    """Count distinct changed titles per week (Sunday to Saturday), both listed and unlisted."""
    week_start_expr = "date_sub(change_date, dayofweek(change_date) - 1) AS week_start"
    listed_df = materialize(get_listed_titles(run.warehouse.read(LISTING)))
    counts_df = (
        _deduplicate_stream(
            parse_change_events(pages).selectExpr(*TITLE_KEY, week_start_expr)
        )
        .join(listed_df.selectExpr("*", "true AS listed"), TITLE_KEY_ID_FIRST, "left")
        .groupBy("media_type", "week_start")
        .agg(*columns(changed="count(*)", matched="count(listed)"))
        .withColumns(
            to_column_map(
                week_end="date_add(week_start, 6)", discarded="changed - matched"
            )
        )
    )
    _write_stream_aggregates(run, "weekly_changes", counts_df, WEEKLY_CHANGES)


def follow_offer_metrics(run: Run, offers: DataFrame) -> None:
    """Count total, incomplete, invalid-type and duplicate rows for each offers partition."""
    flags_df = offers.selectExpr(
        *PARTITION,
        *named(
            arrived="true",
            incomplete=" OR ".join(f"{name} IS NULL" for name in OFFER_COLUMNS),
            invalid=f"NOT {is_in('provider_type', OFFER_TYPES)}",
        ),
    )
    distinct_keys_df = _deduplicate_stream(offers.selectExpr(*REPAIR_KEYS[OFFERS]))
    new_offers_df = distinct_keys_df.selectExpr(*PARTITION, "true AS is_new")
    count_aggs = columns(
        row_count="count(arrived)",
        incomplete_rows="count_if(incomplete)",
        invalid_types="count_if(invalid)",
        surplus_rows="count(arrived) - count(is_new)",
    )
    outcome_expr = (
        "if(incomplete_rows + invalid_types + surplus_rows = 0, 'Passed', 'Failed')"
    )
    metrics_df = (
        flags_df.unionByName(new_offers_df, allowMissingColumns=True)
        .groupBy(*PARTITION)
        .agg(*count_aggs)
        .withColumns(to_column_map(outcome=outcome_expr))
    )
    _write_stream_aggregates(run, "offer_metrics", metrics_df, OFFER_METRICS)
