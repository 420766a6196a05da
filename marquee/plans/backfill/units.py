"""Checkpointed processing of backfill units, each a (media type or table, year) pair."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import DataFrame

from marquee.functions.sql import to_column_map
from marquee.operators.execution import (
    is_infrastructure_failure,
    run_with_failure_isolation,
    union_all,
)
from marquee.sources.scratch import materialize, create_literal_df
from marquee.sources.tables import Transaction
from marquee.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Unit = tuple[str, str]

YEARS_PER_STEP = 10
_COMMIT_ATTEMPTS = 3


class Checkpoint:
    """Persisted backfill progress for a year range. State saved for another range is ignored."""

    def __init__(self, warehouse: Warehouse, name: str, years: range):
        if not years:
            raise ValueError("the range of years is empty")
        self.warehouse = warehouse
        self.years = years
        self._name = f"checkpoints/{name}"
        self._range = {"start_year": years[0], "end_year": years[-1]}
        saved_state = warehouse.load_state(self._name) or {}
        is_same_range = all(
            saved_state.get(bound) == year for bound, year in self._range.items()
        )
        self.completed = (
            set(filter(None, saved_state.get("completed") or ()))
            if is_same_range
            else set()
        )
        staged_commit = saved_state.get("staged")
        if (
            is_same_range
            and staged_commit
            and warehouse.has_committed(staged_commit["mark"])
        ):
            self.completed.update(staged_commit["units"])

    def record(self, completed_ids: Iterable[str]) -> None:
        """Mark units or stages as completed so that a resumed run skips them."""
        self._save(self.completed | set(completed_ids))

    def commit(self, transaction: Transaction, unit_ids: Sequence[str]) -> None:
        """Commit a step. Its units count as completed if and only if its writes are committed."""
        staged_state = {"staged": {"mark": transaction.mark, "units": unit_ids}}
        self._save(self.completed, staged_state)
        transaction.commit()
        self.record(unit_ids)

    def clear(self) -> None:
        """Reset the checkpoint so that the next run starts from the beginning."""
        self._save(set())

    def _save(self, completed: set[str], extra_state: dict | None = None) -> None:
        state = self._range | {"completed": sorted(completed)} | (extra_state or {})
        self.warehouse.save_state(self._name, state)
        self.completed = completed


@dataclass
class Progress:
    """Each unit's state ('skipped', 'failed' or 'done') and the counts from completed steps."""

    checkpoint: Checkpoint
    states: dict[Unit, str]
    counts: list[DataFrame] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return "failed" not in self.states.values()

    def report(self, label_col: str, *count_cols: str) -> DataFrame:
        """Return one row per unit with its ``state`` and ``count_cols``; missing counts are 0."""
        state_rows = [(*unit, state) for unit, state in self.states.items()]
        spark = self.checkpoint.warehouse.spark
        units_df = create_literal_df(
            spark, state_rows, f"{label_col} STRING, year STRING, state STRING"
        )
        if not self.counts:
            return units_df.withColumns(
                to_column_map(**dict.fromkeys(count_cols, "0L"))
            )
        counts_df = union_all(self.counts).selectExpr(label_col, "year", *count_cols)
        return units_df.join(counts_df, [label_col, "year"], "left").fillna(
            0, count_cols
        )


def build_units(labels: Iterable[str], years: range) -> list[Unit]:
    """Return every (label, year) combination, oldest year first."""
    return [(label, str(year)) for year in years for label in labels]


def run_units(
    checkpoint: Checkpoint,
    labels: Iterable[str],
    process_units: Callable[[Sequence[Unit]], DataFrame],
    units_per_step: int | None = None,
    available: Callable[[Unit], bool] = lambda unit: True,
) -> Progress:
    """Process all pending units and record the completed ones in the checkpoint.

    ``process_units`` handles one step of ``units_per_step`` units (ten years' worth by default) and
    returns their counts. Its writes are staged and then committed with the checkpoint, so a failed
    step leaves the tables unchanged and is bisected and retried. A unit that is not ``available``,
    or that fails in isolation, stays pending without blocking the others. An infrastructure
    failure, or an error that also occurs on an empty batch, aborts the run.
    """
    states = {
        unit: "skipped" if ":".join(unit) in checkpoint.completed else "failed"
        for unit in build_units(labels, checkpoint.years)
    }
    progress = Progress(checkpoint, states)

    def run_step(units: Sequence[Unit]) -> None:
        transaction = checkpoint.warehouse.transaction()
        with transaction.staging():
            counts_df = materialize(process_units(units))
        _commit_with_retry(
            lambda: checkpoint.commit(transaction, list(map(":".join, units)))
        )
        progress.counts.append(counts_df)
        states.update(dict.fromkeys(units, "done"))

    def is_unit_failure(error: Exception) -> bool:
        if is_infrastructure_failure(error):
            return False
        process_units(())
        return True

    pending_units = [
        unit for unit, state in states.items() if state != "skipped" and available(unit)
    ]
    log.info("%d of %d units are to be done", len(pending_units), len(states))
    default_step_size = YEARS_PER_STEP * len(states) // len(checkpoint.years)
    for units in batched(pending_units, units_per_step or default_step_size):
        _, failures = run_with_failure_isolation(run_step, units, is_unit_failure)
        for unit, error in failures.items():
            log.error(
                "unit %s failed and stays pending", ":".join(unit), exc_info=error
            )
    return progress


def _commit_with_retry(commit: Callable[[], None]) -> None:
    """Commit with retries to tolerate transient errors. Staged rows are not recomputed."""
    for _ in range(_COMMIT_ATTEMPTS - 1):
        try:
            return commit()
        except Exception:
            log.warning("a commit failed and is tried again", exc_info=True)
    return commit()
