"""Exact replay of a sliding-window rate limit that counts only admitted events.

Each decision depends on earlier ones, but the only state needed is the last few admissions. The
timeline is therefore split into blocks of bounded size, a sequential scan computes each block's
initial state, and all blocks are then evaluated in parallel.

The scan avoids reading all events of a hot key. Almost every event in a burst is rejected, and a
block that ends before the next slot frees up leaves the state unchanged, so it can be skipped using
only its first and last timestamps. Dense blocks start with their events unloaded. When the scan
needs one, it assumes evenly spaced events and is then rerun with that block and its neighbours
loaded, until no estimates remain. The amount loaded grows with the time range of the log, not with
its event count.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marquee.functions.sql import columns, to_column_map, named
from marquee.operators.timelines import BLOCK_ROWS, assign_sorted_blocks
from marquee.sources.scratch import materialize

# A full block is dense if more than this many blocks of its duration would fit into one span.
_DENSE_BLOCKS_PER_SPAN = 8
_BLOCKS_PER_RESULT_BATCH = 256

_BLOCK_SCAN_SCHEMA = """block BIGINT, next_block BIGINT, held_at ARRAY<BIGINT>, held_id ARRAY<BIGINT>,
    assumed BOOLEAN, wanted BOOLEAN"""
_DECISION_COLUMNS = ("event_id", "at", "admitted", "held", "oldest_at", "oldest_id")
_DECISION_SCHEMA = """event_id BIGINT, at BIGINT, admitted BOOLEAN, held INT, oldest_at BIGINT,
    oldest_id BIGINT"""


def apply_rate_limit(
    events: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Admit or reject each key's events, ordered by ``at`` and then ``event_id``.

    An ``eligible`` event is admitted if fewer than ``slots`` events with its key were admitted less
    than ``span`` microseconds earlier. ``slots`` and ``span`` must be constant within a key, and
    keys must not be null. Returns the keys, ``event_id``, ``at``, ``admitted``, the number of slots
    ``held`` just before the decision, and ``oldest_at`` and ``oldest_id`` for the oldest admission
    in the window, which are null if no slot is held.
    """
    blocks = materialize(
        assign_sorted_blocks(events, [*keys, "at", "event_id"], block_rows)
        .groupBy("block", *keys, "slots", "span")
        .agg(
            *columns(
                events="sort_array(collect_list(struct(at, event_id, eligible)))",
                candidates="count_if(eligible)",
                first_at="min(at)",
                last_at="max(at)",
            )
        )
        .withColumns(
            to_column_map(
                times="events.at", ids="events.event_id", eligible="events.eligible"
            )
        )
        .drop("events")
    )
    prior_admissions = _get_prior_admissions(blocks, keys, block_rows)
    decisions = blocks.join(prior_admissions, ["block", *keys], "left").mapInPandas(
        partial(_decide_blocks, list(keys)),
        f"{_key_schema_ddl(blocks, keys)}, {_DECISION_SCHEMA}",
    )
    oldest_exprs = {
        name: f"if(held > 0, {name}, NULL)" for name in ("oldest_at", "oldest_id")
    }
    return decisions.withColumns(to_column_map(**oldest_exprs))


def _key_schema_ddl(rows: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(
        f"{key} {rows.schema[key].dataType.simpleString()}" for key in keys
    )


def _get_prior_admissions(
    blocks: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Return the most recent admissions before each block, except each key's first block."""
    should_load = f"""wanted OR size(times) < {block_rows}
        OR (last_at - first_at) * {_DENSE_BLOCKS_PER_SPAN} >= span"""
    next_block_expr = (
        f"lead(block) OVER (PARTITION BY {', '.join(keys)} ORDER BY block)"
    )
    event_exprs = {
        name: f"if({should_load}, {name}, NULL)"
        for name in ("times", "ids", "eligible")
    }
    result_schema = f"{_key_schema_ddl(blocks, keys)}, {_BLOCK_SCAN_SCHEMA}"
    flagged_blocks = blocks.withColumns(to_column_map(wanted="false"))
    for attempt in count():
        scanned = materialize(
            flagged_blocks.withColumns(to_column_map(**event_exprs))
            .withColumns(to_column_map(next_block=next_block_expr))
            .where("next_block IS NOT NULL")
            .sortWithinPartitions(*keys, "block")
            .mapInPandas(partial(_scan_blocks, list(keys), 4**attempt), result_schema)
        )
        if scanned.where("assumed").isEmpty():
            return scanned.selectExpr(
                *keys, *named(block="next_block"), "held_at", "held_id"
            )
        blocks_to_load = scanned.where("wanted").selectExpr(*keys, "block", "wanted")
        flagged_blocks = blocks.join(blocks_to_load, ["block", *keys], "left")


def _scan_blocks(
    keys: list[str], reach: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Propagate the most recent admissions through each key's blocks, which must be sorted.

    An unloaded block is flagged ``wanted`` if it lies within ``reach`` times its own duration of
    an admission.
    """
    current_key, admissions = None, deque()
    for batch in batches:
        states = []
        for key, block in zip(batch[keys].itertuples(index=False), batch.itertuples()):
            if key != current_key:
                current_key, admissions = key, deque(maxlen=block.slots)
            margin = reach * (block.last_at - block.first_at + 1)
            free_at = (
                admissions[0][0] + block.span
                if len(admissions) == block.slots
                else block.first_at
            )
            can_admit = block.candidates > 0 and block.last_at >= free_at
            is_loaded = block.times is not None
            near_admission = (
                block.last_at + margin >= free_at
                or block.first_at - margin <= admissions[-1][0]
            )
            if can_admit and is_loaded:
                times = block.times[block.eligible]
                ids = block.ids[block.eligible]
                _acquire_slots(admissions, times, ids, block.span)
            elif can_admit:
                estimated_times = np.linspace(
                    block.first_at, block.last_at, block.candidates, dtype=np.int64
                )
                _acquire_slots(admissions, estimated_times, estimated_times, block.span)
            held_at = [at for at, _ in admissions]
            held_id = [event_id for _, event_id in admissions]
            states.append(
                (
                    held_at,
                    held_id,
                    can_admit and not is_loaded,
                    is_loaded or near_admission,
                )
            )
        result = pd.DataFrame(
            states, batch.index, ["held_at", "held_id", "assumed", "wanted"]
        )
        yield batch[[*keys, "block", "next_block"]].join(result)


def _acquire_slots(
    admissions: deque, times: np.ndarray, ids: np.ndarray, span: int
) -> None:
    """Admit sorted events up to the limit, using binary search to skip to the next free slot."""
    index = 0
    while True:
        if len(admissions) == admissions.maxlen:
            index = bisect_left(times, admissions[0][0] + span, index)
        if index == len(times):
            return
        admissions.append((int(times[index]), int(ids[index])))
        index += 1


def _decide_blocks(
    keys: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCKS_PER_RESULT_BATCH):
            blocks = batch.iloc[start : start + _BLOCKS_PER_RESULT_BATCH]
            rows = [
                decision
                for block in blocks.itertuples()
                for decision in _decide_block(block)
            ]
            decisions = pd.DataFrame(
                np.array(rows, dtype=np.int64), columns=_DECISION_COLUMNS
            )
            block_sizes = blocks["times"].map(len)
            repeated_keys = {
                key: blocks[key].repeat(block_sizes).to_numpy() for key in keys
            }
            yield decisions.astype({"admitted": bool, "held": np.int32}).assign(
                **repeated_keys
            )


def _decide_block(block) -> Iterator[tuple]:
    admissions = deque(
        () if block.held_at is None else zip(block.held_at, block.held_id)
    )
    for at, event_id, eligible in zip(
        block.times.tolist(), block.ids.tolist(), block.eligible
    ):
        while admissions and admissions[0][0] <= at - block.span:
            admissions.popleft()
        admitted = eligible and len(admissions) < block.slots
        yield event_id, at, admitted, len(admissions), *(
            admissions[0] if admissions else (0, 0)
        )
        if admitted:
            admissions.append((at, event_id))
