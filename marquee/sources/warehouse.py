"""The output directory for all jobs: tables, JSON exports and small state files."""

import json
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.files import HadoopFileSystem
from marquee.sources.inputs import STORED_TABLES, InputTables
from marquee.sources.parts import LOGICAL_TABLES, full_table_name
from marquee.sources.schemas import TableSpec
from marquee.sources.tables import (
    Table,
    Transaction,
    conform_to_schema,
    create_empty_df,
)


class Warehouse:
    """The tables and state maintained by the jobs, under one root shared by all executors.

    If a ``snapshot`` is given, reads fall back to it for data that has not been written yet.
    """

    def __init__(
        self, spark: SparkSession, root: str, snapshot: InputTables | None = None
    ):
        self.spark = spark
        self._files = HadoopFileSystem(spark, str(root))
        self.root = self._files.qualified(str(root))
        self._snapshot = snapshot
        self._tables: dict[TableSpec, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the single table handle shared by all jobs and threads in a run."""
        if spec not in self._tables:
            has_snapshot = self._snapshot is not None and spec in STORED_TABLES
            snapshot = partial(self._snapshot.stored, spec) if has_snapshot else None
            self._tables.setdefault(spec, Table(self.spark, self.root, spec, snapshot))
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the current rows of a table."""
        return self.table(spec).read()

    def transaction(self) -> Transaction:
        """Create a transaction for writes to this warehouse's tables."""
        return Transaction(self.spark, self.root)

    def has_committed(self, marker_path: str) -> bool:
        """Return whether the transaction with this commit marker has committed."""
        return self._files.exists(marker_path)

    def register_views(self, environment: str = "prod") -> list[str]:
        """Register each logical table's current data as a temp view and return the view names."""
        views = {
            full_table_name(name, environment): logical_table
            for name, logical_table in LOGICAL_TABLES.items()
        }
        for view_name, logical_table in views.items():
            self.read(logical_table.table).filter(
                logical_table.predicate
            ).createOrReplaceTempView(view_name)
        return list(views)

    def write_json(self, spec: TableSpec, df: DataFrame, append: bool = False) -> None:
        """Write JSON Lines, overwriting the affected partitions unless ``append`` is set.

        An empty DataFrame writes no files.
        """
        writer = conform_to_schema(df, spec).write.partitionBy(*spec.partition_by)
        writer = writer.mode("append" if append else "overwrite")
        writer.option("partitionOverwriteMode", "dynamic").json(
            f"{self.root}/{spec.name}"
        )

    def read_json(self, spec: TableSpec) -> DataFrame:
        """Read the output of ``write_json``, or return an empty DataFrame if there is none."""
        path = f"{self.root}/{spec.name}"
        if not self._files.exists(path):
            return create_empty_df(self.spark, spec)
        return conform_to_schema(self.spark.read.schema(spec.ddl).json(path), spec)

    def load_state(self, name: str) -> Any:
        """Return the latest value saved under a name like ``state/rotation``, or None if absent."""
        versions = self._state_versions(name)
        if versions:
            return json.loads(
                self._files.read_text(f"{self.root}/{name}/{max(versions)}.json")
            )
        return self._snapshot.setting(f"{name}.json") if self._snapshot else None

    def save_state(self, name: str, value: Any) -> None:
        """Save a small value to a new versioned file, so a crash cannot corrupt the last version."""
        version = max(self._state_versions(name), default=0) + 1
        self._files.write_text(f"{self.root}/{name}/{version}.json", json.dumps(value))

    def _state_versions(self, name: str) -> list[int]:
        files = self._files.glob(f"{self.root}/{name}", "[0-9]*.json")
        return [int(file.removesuffix(".json")) for file in files]
