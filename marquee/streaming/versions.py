"""Append-only versioned tables for streaming, so each micro-batch writes only changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marquee.operators.lookups import KeyFilter
from marquee.operators.ranking import first_per_key
from marquee.sources.schemas import TableSpec
from marquee.sources.warehouse import Warehouse


@dataclass(frozen=True)
class VersionedTable:
    """A table where the row with the highest ``version`` is current for each value of ``keys``.

    Rows may therefore arrive out of order, and duplicate appends do not change the result.
    """

    spec: TableSpec
    keys: Sequence[str]
    version: Sequence[str]

    def append(self, warehouse: Warehouse, df: DataFrame) -> None:
        warehouse.table(self.spec).append(df)

    def current(
        self,
        warehouse: Warehouse,
        key_filter: KeyFilter | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Return the latest row per key, optionally filtered by key and partition predicate."""
        df = warehouse.read(self.spec).filter(where)
        if key_filter:
            df = key_filter.narrow(df, [*self.keys, *self.version])
        return first_per_key(
            df, self.keys, ", ".join(f"{name} DESC" for name in self.version)
        )

    def compact(self, warehouse: Warehouse) -> None:
        """Drop superseded rows. Run this periodically, while the stream is stopped."""
        warehouse.table(self.spec).overwrite(self.current(warehouse))
