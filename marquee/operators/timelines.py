"""Trailing-window event counts per key that avoid sending a skewed key to a single task.

Events have a timestamp ``at`` in microseconds and a unique ``event_id`` that breaks ties.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map
from marquee.sources.scratch import materialize

BLOCK_ROWS = 1024


def assign_sorted_blocks(
    df: DataFrame, sort_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Sort by ``sort_cols`` and assign a ``block`` id to each run of up to ``block_rows`` rows.

    ``sort_cols`` must define a total order. Range partitioning spreads a hot key, and any burst
    within it, across many tasks. Block ids increase with the sort order but depend on the sampled
    range boundaries, so materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumns(
        to_column_map(block=f"monotonically_increasing_id() DIV {block_rows}")
    )


def trailing_counts(
    events: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For each event, count earlier events with the same key that are less than ``span`` older.

    Returns the keys, ``event_id``, ``at``, the count as ``recent``, and the timestamp of the oldest
    counted event as ``oldest_at`` (null if there is none).

    Each event emits a probe row at the start of its window, ``at - span``. The count is the number
    of events before the event minus the number before its probe, and the oldest counted event is
    the first one after the probe. Both are running aggregates, computed within each block and then
    adjusted using a per-block summary.
    """
    keys_sql = ", ".join(keys)
    timeline = events.selectExpr(
        *keys, "event_id", "stack(2, at, false, at - span, true) AS (at, probe)"
    )
    timeline = materialize(
        assign_sorted_blocks(timeline, [*keys, "at", "probe", "event_id"], block_rows)
    )
    timeline = timeline.withColumns(to_column_map(event_at="if(probe, NULL, at)"))

    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    earlier_blocks_window = f"PARTITION BY {keys_sql} ORDER BY block {preceding_frame}"
    later_blocks_window = (
        f"PARTITION BY {keys_sql} ORDER BY block DESC {preceding_frame}"
    )
    block_offsets = (
        timeline.groupBy(*keys, "block")
        .agg(*columns(events="count(event_at)", first_at="min(event_at)"))
        .selectExpr(
            *keys,
            "block",
            f"sum(events) OVER ({earlier_blocks_window}) AS events_before_block",
            f"min(first_at) OVER ({later_blocks_window}) AS first_after_block",
        )
        .filter("events_before_block > 0 OR first_after_block IS NOT NULL")
    )
    earlier_rows_window = (
        f"PARTITION BY block, {keys_sql} ORDER BY at, probe, event_id {preceding_frame}"
    )
    later_rows_window = (
        f"PARTITION BY block, {keys_sql} ORDER BY at DESC, probe DESC {preceding_frame}"
    )
    running_counts = timeline.selectExpr(
        "*",
        f"count(event_at) OVER ({earlier_rows_window}) AS seen",
        f"min(event_at) OVER ({later_rows_window}) AS next_at",
    )
    return (
        running_counts.join(block_offsets, ["block", *keys], "left")
        .groupBy(*keys, "event_id")
        .agg(
            *columns(
                at="max(event_at)",
                recent="sum(if(probe, -1, 1) * (seen + coalesce(events_before_block, 0)))",
                oldest_at="max(if(probe, coalesce(next_at, first_after_block), NULL))",
            )
        )
        .withColumns(to_column_map(oldest_at="if(recent > 0, oldest_at, NULL)"))
    )
